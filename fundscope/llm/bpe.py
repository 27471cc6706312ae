"""Byte-level BPE encoding and decoding with batched merge rounds.

The words of many texts are encoded together: their bytes form one flat array of
symbols, and each round merges the lowest-ranked pair of every word at once.
Pairs are found by binary search over the sorted keys of all merges. In a very long
word, a round touches only the places of its pair, which are kept by rank.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fundscope.llm.common import read_documents, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"

#: How this vocabulary cuts a text into words before any merge.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters of text that are encoded or decoded at a time.
CHUNK_CHARS = 400_000

#: Distinct words that a task remembers before it starts afresh.
KNOWN_WORDS = 100_000

#: Words of more characters are merged one by one, with their pairs kept by rank.
LONG_WORD = 5_000

NO_RANK = np.iinfo("i4").max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, and the others take the
    characters from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes texts to the ids of a byte-level BPE vocabulary, and ids to texts."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, of_char = model["model"]["vocab"], byte_symbols()
        self.pieces = {i: bytes(of_char[c] for c in piece) for piece, i in vocabulary.items()
                       if all(c in of_char for c in piece)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = np.zeros(256, "i8")
        for char, byte in of_char.items():
            self.byte_ids[byte] = vocabulary[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], "i8")
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype("i4")
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], "i8")[order]
        self.words = regex.compile(WORD_PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.known = {text: i for i, text in enumerate(self.special)}
        self.flat = np.array(list(self.special.values()), "i4")
        self.sizes = np.ones(len(self.special), "i8")

    def split(self, text: str) -> list[str]:
        """The words of a text; control strings of the vocabulary are words of their own."""
        if not self.special or not self.cut.search(text):
            return self.words.findall(text)
        return [w for part in self.cut.split(text)
                for w in ([part] if part in self.special else self.words.findall(part))]

    def pairs(self, symbols: np.ndarray, word: np.ndarray,
              at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that start at the places ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[place] == key) & (word[after] == word[at]) & (after > at)
        return np.where(known, self.ranks[place], NO_RANK), self.merged[place]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        data = [w.encode() for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(data), "u1")]
        word = np.repeat(np.arange(len(data)), [len(d) for d in data])
        done = []
        rank, merged = self.pairs(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            finished = lowest == NO_RANK
            done.append((word[finished], symbols[finished]))
            chosen = (rank == lowest) & ~finished
            if (chosen[1:] & chosen[:-1]).any():  # of pairs that overlap, every second is merged
                place = np.arange(len(symbols))
                begins = chosen & ~np.r_[False, chosen[:-1]]
                chosen &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            symbols[chosen] = merged[chosen]
            keep = ~finished & ~np.r_[False, chosen[:-1]]
            symbols, word, rank, merged, chosen = (
                x[keep] for x in (symbols, word, rank, merged, chosen))
            # Only pairs with a new symbol have changed.
            at = np.flatnonzero(chosen | np.r_[chosen[1:], False])
            rank[at], merged[at] = self.pairs(symbols, word, at)
        word = np.concatenate([w for w, _ in done] or [np.zeros(0, "i8")])
        ids = np.concatenate([s for _, s in done] or [np.zeros(0, "i8")])
        return (ids[np.argsort(word, kind="stable")].astype("i4"),
                np.bincount(word, minlength=len(words)))

    def merge_long(self, text: str) -> np.ndarray:
        """Ids of one long word: its symbols are linked, and each round merges one pair."""
        symbols = self.byte_ids[np.frombuffer(text.encode(), "u1")]
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n)  # the last one ends the word
        rank, merged = np.full(n, NO_RANK), np.zeros(n, "i8")
        places, ranks = defaultdict(list), []

        def look_up(at: np.ndarray) -> None:
            """Find the pairs that start at the given places, and note the places by rank."""
            rank[at] = NO_RANK
            at = at[after[at] < n]
            key = symbols[at] << 32 | symbols[after[at]]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            at, place = at[known], place[known]
            rank[at], merged[at] = self.ranks[place], self.merged[place]
            order = np.argsort(rank[at], kind="stable")
            at = at[order]
            starts = np.flatnonzero(np.diff(rank[at], prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(at)]):
                r = int(rank[at[start]])
                if r not in places:
                    heapq.heappush(ranks, r)
                places[r].append(at[start:end])

        look_up(np.arange(n))
        while ranks:
            lowest = heapq.heappop(ranks)
            at = np.unique(np.concatenate(places.pop(lowest)))
            at = at[rank[at] == lowest]
            if not len(at):
                continue
            # Of pairs that overlap, every second is merged.
            place = np.arange(len(at))
            begins = np.r_[True, after[at[:-1]] != at[1:]]
            at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], rank[gone], symbols[gone] = merged[at], NO_RANK, -1
            after[at] = after[gone]
            before[after[at]] = at
            look_up(np.unique(np.r_[at, before[at][before[at] >= 0]]))
        return symbols[symbols >= 0].astype("i4")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        split = [self.split(t) for t in texts]
        every = list(chain.from_iterable(split))
        new = [w for w in dict.fromkeys(every) if w not in self.known]
        if new:
            new.sort(key=lambda w: len(w) > LONG_WORD)  # the long ones last
            long = [self.merge_long(w) for w in new if len(w) > LONG_WORD]
            ids, sizes = self.merge(new[:len(new) - len(long)])
            ids, sizes = np.concatenate([ids, *long]), np.r_[sizes, [len(x) for x in long]].astype("i8")
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.flat, self.sizes = np.r_[self.flat, ids], np.r_[self.sizes, sizes]
        counts = np.array([len(words) for words in split], "i8")
        word = np.fromiter(map(self.known.__getitem__, every), "i8", len(every))
        size = self.sizes[word]
        ends = np.cumsum(size)
        source = np.repeat((np.cumsum(self.sizes) - self.sizes)[word] - (ends - size), size)
        per_text = np.diff(np.r_[0, np.r_[0, ends][np.cumsum(counts)]])
        return self.flat[source + np.arange(len(source))], per_text

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """One codec for each vocabulary and Python process."""
    return BytePairCodec(definition)


def chunks(sizes: list[int]) -> Iterator[slice]:
    """Runs of neighbouring rows of about ``CHUNK_CHARS`` each, one row at least."""
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > CHUNK_CHARS:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if sizes:
        yield slice(start, len(sizes))


def with_column(df: DataFrame, name: str, kind) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text",
           output: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, read by the driver. Control strings of the vocabulary that
    stand in a text become their reserved ids. Null and empty texts have no ids.
    Other columns pass through; a column named ``output`` may not exist yet.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            texts = batch.column(text_col)
            for part in chunks(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, sizes = own.encode([t or "" for t in rows.column(text_col).to_pylist()])
                offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
                column = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, column],
                                                 [*rows.schema.names, output])

    return docs.mapInArrow(run, with_column(docs, output, ArrayType(IntegerType())))


def decode(tokens: DataFrame, vocabulary: str, ids_col: str = "ids",
           output: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for, control strings included.

    Null lists give the empty text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(ids_col)).fill_null(0).to_pylist()
            for part in chunks(sizes):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = [own.decode(x or []) for x in rows.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*rows.schema.names, output])

    return tokens.mapInArrow(run, with_column(tokens, output, StringType()))


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Ids of each document, their number, and digests of the ids and of the decoded text.

    Texts are encoded and decoded in one pass, so each core holds one codec.
    """
    with open(vocabulary or tokenizer_file(VOCABULARY), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            texts = batch.column("text")
            for part in chunks(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, sizes = own.encode([t or "" for t in rows.column("text").to_pylist()])
                ends = np.r_[0, np.cumsum(sizes)]
                decoded = [own.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kept = docs.select("doc_id", "text")
    schema = StructType([kept.schema["doc_id"], StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return kept.mapInArrow(run, schema).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again."""
    return round_trip(read_documents(spark, root)).drop("ids")
