"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A trigram is the product of its
letters' vectors, each rotated by its place, and a text is the sum of its trigrams.
A language's prototype is the sum of its training texts, and a text is given the
language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import read_documents, text_sample
from fundscope.llm.letters import OTHER, SPACE, SYMBOLS, letter_numbers

DIMENSIONS = 1024
UNKNOWN = "und"

#: Distinct labelled texts that the prototypes are made from, about.
TRAINING_ROWS = 10_000

#: Characters that are turned into vectors at a time, and texts.
CHUNK_CHARS = 1_000_000
CHUNK_TEXTS = 1_000

#: Trigrams whose vectors are held at a time.
CHUNK_TRIGRAMS = 8_192


def letter_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    """A fixed random vector of signs for each letter; word ends have one too."""
    return np.random.default_rng(7).choice(np.array([-1, 1], "f4"), (SYMBOLS, dimensions))


def text_vectors(texts: list[str], letters: np.ndarray) -> np.ndarray:
    """The unit vector of each text, or zeros for a text without letters."""
    numbers = [letter_numbers(f" {t} ") for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
    flat = np.concatenate(numbers)
    flat = np.where(flat == OTHER, SPACE, flat).astype("i8")
    keep = np.r_[True, (flat[1:] != SPACE) | (flat[:-1] != SPACE) | (text[1:] != text[:-1])]
    flat, text = flat[keep], text[keep]
    code = (flat[:-2] * SYMBOLS + flat[1:-1]) * SYMBOLS + flat[2:]
    whole = (text[2:] == text[:-2]) & (flat[1:-1] != SPACE)
    code, text = code[whole], text[2:][whole]
    present = np.bincount(code, minlength=SYMBOLS ** 3) > 0
    trigrams = np.flatnonzero(present)
    column = np.cumsum(present) - 1
    number = column[code]
    bundled = np.zeros((len(texts), letters.shape[1]), "f4")
    for start in range(0, len(trigrams), CHUNK_TRIGRAMS):
        own = trigrams[start:start + CHUNK_TRIGRAMS]
        within = (number >= start) & (number < start + len(own))
        counts = np.bincount(text[within] * len(own) + number[within] - start,
                             minlength=len(texts) * len(own))
        first, second, third = own // SYMBOLS ** 2, own // SYMBOLS % SYMBOLS, own % SYMBOLS
        bound = (np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second]
                 * letters[third])
        bundled += counts.reshape(len(texts), len(own)).astype("f4") @ bound
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def vector_chunks(texts: pd.Series, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Vectors of neighbouring texts, in chunks of bounded length and number."""
    part, size = [], 0
    for text in texts:
        if part and (size + len(text) > CHUNK_CHARS or len(part) == CHUNK_TEXTS):
            yield text_vectors(part, letters)
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield text_vectors(part, letters)


@dataclass
class LanguageModel:
    """Languages and their unit prototypes, with the mean of all languages taken out."""

    languages: list[str]
    prototypes: np.ndarray
    mean: np.ndarray


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Sum the vectors of about ``max_rows`` labelled texts for each language.

    Distinct texts are chosen by their hash. Rows without a label or text are left
    out. Tasks return one partial sum per language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = text_sample(rows, text_col, lang_col, max_rows)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, total = letter_vectors(), {}
        for batch in batches:
            vectors = np.concatenate([*vector_chunks(batch[text_col], letters),
                                      np.zeros((0, DIMENSIONS), "f4")])
            for lang in batch[lang_col].unique():
                total[lang] = total.get(lang, 0) + vectors[(batch[lang_col] == lang).values].sum(0)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "place": range(DIMENSIONS),
                                "value": vector.astype("f8")})

    found = (chosen.mapInPandas(
        sums, "lang STRING, place INT, value DOUBLE").groupBy("lang", "place").agg(F.sum("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "sum(value)")))
                             .getField("sum(value)").alias("vector")).orderBy("lang").collect())
    vectors = np.array([r.vector for r in found], "f4").reshape(-1, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    mean = vectors.mean(axis=0) if len(found) > 1 else np.zeros(DIMENSIONS, "f4")
    own = vectors - mean
    return LanguageModel([r.lang for r in found],
                         own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9), mean)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             output: str = "language") -> DataFrame:
    """Add a struct with the predicted language of each whole text and its cosine.

    Texts that are null, empty or without a letter get ``und`` with score 0, as do
    all texts if the model knows no language. Ties go to the first language in
    order. Repeated rows and other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred STRING, score DOUBLE")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, letters = shared.value, letter_vectors()
        for texts in batches:
            names, scores = [], []
            for vectors in vector_chunks(texts, letters):
                known = vectors.any(axis=1) & bool(own.languages)
                if own.languages:
                    centred = vectors - own.mean
                    cosines = centred @ own.prototypes.T / np.maximum(
                        np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
                    best = cosines.argmax(axis=1)
                    value = np.clip(cosines.max(axis=1), 0, 1)
                else:
                    best, value = np.zeros(len(vectors), int), np.zeros(len(vectors))
                names += [own.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, value, 0).tolist()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.withColumn(output, language(F.coalesce(F.col(text_col), F.lit(""))))


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: one of ``parts`` by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read_documents(spark, root).withColumn("held_out", held_out("doc_id", 3, 1))
    model = train(docs.where("doc_id IS NOT NULL AND NOT held_out"))
    return (identify(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "language.*"))
