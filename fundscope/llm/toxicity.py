"""Toxic texts found by a support vector machine over a subsequence string kernel.

Two words are similar as far as they share letter subsequences, each weighted less
the more letters are skipped. An insult with letters inserted or left out, or with
signs and blanks between its letters, therefore stays close to the plain one. The
kernel is approximated by its values with a few landmark words (Nyström), and a
linear machine is trained on those. As the kernel is a sum over subsequences, the
trained machine folds into one weight per subsequence, so whole texts are cheap to
score. Labels mark whole texts, so the sentences of a toxic text are searched for
the words that chance would not put there; those are the toxic examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import read_documents, text_sample
from fundscope.llm.language_id import held_out
from fundscope.llm.letters import OTHER, SYMBOLS, letter_numbers

#: Places of the second and third letter of a subsequence after the first.
PLACES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
#: Weight of each letter that is skipped.
DECAY = 0.6

#: Distinct labelled texts that are used for training, about.
TRAINING_ROWS = 5_000
LANDMARKS = 300
#: Clean words that one training round compares with the toxic ones.
CLEAN_WORDS = 20_000
ROUNDS = 4
THRESHOLD = 0.3

#: A toxic word is in this many times as many toxic texts as clean ones.
PRECISION = 5
#: So many words may pass for toxic by chance, as measured by shuffling the labels so often.
FALSE_WORDS = 0.5
SHUFFLES = 20

#: Margins are kept between this and its opposite.
LOWEST = -2.0

#: Distinct words whose scores a task remembers before it starts afresh.
KNOWN_WORDS = 100_000

#: Single letters with blanks or signs between them are read as one word.
SPACED_OUT = regex.compile(r"(?<!\S)(?:\p{L}[^\p{L}\n]{1,3}){3,}\p{L}(?!\p{L})")
BETWEEN = regex.compile(r"\P{L}+")


def words_of(text: str) -> list[str]:
    """The words of a text, lower-cased, in order."""
    text = SPACED_OUT.sub(lambda m: BETWEEN.sub("", m.group()), text)
    return text.lower().split()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, subsequence number and weight of all subsequences, each word having length 1.

    Signs inside a word are skipped; its start and end count as letters.
    """
    numbers = letter_numbers("".join(f"\n{w} " for w in words))
    word = np.repeat(np.arange(len(words)), [len(w.lower()) + 2 for w in words])
    letters = numbers != OTHER
    numbers, word = numbers[letters].astype("i8"), word[letters]
    keys, weights = [], []
    for second, third in PLACES:
        n = len(numbers) - third
        if n <= 0:
            continue
        same = word[:n] == word[third:]
        code = ((numbers[:n] * SYMBOLS + numbers[second:second + n]) * SYMBOLS + numbers[third:])
        keys.append((word[:n] * SYMBOLS ** 3 + code)[same])
        weights.append(np.full(same.sum(), DECAY ** (third - 2)))
    key, place = np.unique(np.concatenate([*keys, np.zeros(0, "i8")]), return_inverse=True)
    weight = np.bincount(place, np.concatenate([*weights, np.zeros(0)]), minlength=len(key))
    word, code = key // SYMBOLS ** 3, key % SYMBOLS ** 3
    length = np.sqrt(np.bincount(word, weight ** 2, minlength=len(words)))
    return word, code, weight / length[word]


def kernel(words: list[str], others: list[str]) -> np.ndarray:
    """Subsequence kernel between two lists of words; a word has 1 with itself."""
    word, code, weight = subsequences(others)
    row = np.zeros(SYMBOLS ** 3, "i4")  # row 0 is for subsequences that no other word has
    present = np.unique(code)
    row[present] = np.arange(1, len(present) + 1)
    table = np.zeros((len(present) + 1, len(others)), "f4")
    table[row[code], word] = weight
    out = np.zeros((len(words), len(others)), "f4")
    for start in range(0, len(words), 500):
        word, code, weight = subsequences(words[start:start + 500])
        if len(word):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            out[start + word[first]] = np.add.reduceat(
                table[row[code]] * weight[:, None].astype("f4"), first)
    return out


def evidence(margins: np.ndarray) -> np.ndarray:
    """What the distinct words of a text say together.

    The two highest margins count, and the number of words: in a long text, one word
    that resembles an insult may be there by chance.
    """
    top = np.r_[np.sort(np.clip(margins, LOWEST, -LOWEST))[-2:][::-1], LOWEST, LOWEST][:2]
    return np.r_[top, np.log1p(len(margins))]


@dataclass
class ToxicityModel:
    """A weight per subsequence, an offset, and the curve from a text's evidence to its score."""

    weights: np.ndarray
    offset: float
    slopes: np.ndarray
    level: float

    def margins(self, words: list[str]) -> np.ndarray:
        word, code, weight = subsequences(words)
        return np.bincount(word, weight * self.weights[code], minlength=len(words)) + self.offset

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.slopes + self.level, -30, 30)))


def constant_model(toxic: bool) -> ToxicityModel:
    """For labels of one kind only."""
    return ToxicityModel(np.zeros(SYMBOLS ** 3), 0.0, np.zeros(3), 5.0 if toxic else -5.0)


def surprise(inside: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of words' being more frequent in toxic texts than chance has it.

    ``inside`` of the ``n`` texts with a word are toxic. A word that clean texts hold
    about as often has none.
    """
    outside = n - inside
    ratio = inside * np.log(np.maximum(inside, 1) / n / share) + outside * np.log(
        np.maximum(outside, 1) / n / (1 - share))
    return np.where(inside > np.maximum(PRECISION * outside, share * n), ratio, 0.0)


def telling_words(texts: list[list[str]], toxic: np.ndarray) -> dict[str, float]:
    """Words that toxic texts hold more often than chance would put there, with their surprise.

    What chance can do is measured on the same texts with their labels shuffled.
    """
    places: dict[str, int] = {}
    word = np.array([places.setdefault(w, len(places)) for words in texts for w in words], int)
    text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    n = np.bincount(word, minlength=len(places))

    def surprises(labels: np.ndarray) -> np.ndarray:
        inside = np.bincount(word, labels[text], minlength=len(places))
        return surprise(inside, n, toxic.mean())

    rng = np.random.default_rng(2)
    shuffled = (surprises(rng.permutation(toxic)) for _ in range(SHUFFLES))
    by_chance = np.sort(np.concatenate([s[s > 0] for s in shuffled]))
    found = surprises(toxic)
    false = (len(by_chance) - np.searchsorted(by_chance, found)) / SHUFFLES
    telling = (found > 0) & (false <= FALSE_WORDS)
    return {w: found[i] for w, i in places.items() if telling[i]}


def fit_machine(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss; classes weigh the same."""
    x = np.c_[features, np.ones(len(features))].astype("f8")
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * penalty
    for _ in range(20):  # Newton steps; the set of rows inside the margin settles in a few
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_curve(found: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and level of the logistic curve from evidence to the share of toxic texts."""
    x = np.c_[found, np.ones(len(found))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)),
                             x.T @ (p - toxic) + w)
    return w[:-1], w[-1]


def unlike(texts: list[list[str]]) -> np.ndarray:
    """Places of texts that share under about 40 % of their words with every one before.

    Without this, any word of an often copied toxic text would pass for an insult.
    """
    factors = np.random.default_rng(1).integers(1, 1 << 62, 64, dtype="u8") * 2 + 1
    marks = np.zeros((len(texts), 64), "u4")
    kept: list[int] = []
    for i, words in enumerate(texts):
        hashes = np.array([crc32(w.encode()) for w in words] or [0], "u8")
        marks[i] = (hashes[:, None] * factors >> np.uint64(32)).min(axis=0)
        if not kept or (marks[kept] == marks[i]).mean(axis=1).max() < 0.25:
            kept.append(i)
    return np.array(kept, int)


def fit(texts: list[list[str]], toxic: np.ndarray) -> ToxicityModel:
    """Train on texts, given as their distinct words, and their labels."""
    kept = unlike(texts)
    texts, toxic = [texts[i] for i in kept], toxic[kept]
    if not toxic.any() or toxic.all():
        return constant_model(toxic.any())
    outside = Counter(w for words, t in zip(texts, toxic) if not t for w in words)
    every = np.array(sorted(outside), object)
    seen = np.array([outside[w] for w in every])
    hard = np.random.default_rng(3).permutation(len(every))[:CLEAN_WORDS]
    telling = telling_words(texts, toxic)
    if not telling:
        return constant_model(False)
    examples = sorted(telling, key=lambda w: (-telling[w], w))
    for _ in range(ROUNDS):
        clean = [w for w in every[hard] if w not in telling]
        landmarks = [*examples[:LANDMARKS // 2], *clean[:LANDMARKS // 2]]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype("f8"))
        useful = values > 1e-4
        root = vectors[:, useful] / np.sqrt(values[useful])
        w = fit_machine(kernel(examples + clean, landmarks) @ root,
                        np.arange(len(examples) + len(clean)) < len(examples))
        weights = np.zeros(SYMBOLS ** 3)
        word, code, weight = subsequences(landmarks)
        np.add.at(weights, code, weight * (root @ w[:-1])[word])
        model = ToxicityModel(weights, float(w[-1]), np.zeros(3), 0.0)
        # The clean words that are mistaken most often come first in the next round.
        margin = np.concatenate([model.margins(list(every[i:i + CLEAN_WORDS]))
                                 for i in range(0, len(every), CLEAN_WORDS)] or [np.zeros(0)])
        hard = np.r_[np.argsort(-np.maximum(margin + 1, 0) * seen, kind="stable")[:CLEAN_WORDS // 2],
                     hard[:CLEAN_WORDS // 2]]
    found = np.array([evidence(model.margins(sorted(words))) for words in texts])
    model.slopes, model.level = fit_curve(found, toxic)
    return model


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          max_rows: int = TRAINING_ROWS, hash_col: str | None = None) -> ToxicityModel:
    """Train on about ``max_rows`` distinct labelled texts, chosen by their hash.

    The driver receives their distinct words. Rows without a label or text are
    left out; with one class only, every text gets the same score. ``hash_col`` is
    that of ``text_sample``.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = (text_sample(rows, text_col, label_col, max_rows, hash_col)
              .orderBy(F.xxhash64(text_col), label_col))
    distinct = F.pandas_udf(lambda texts: texts.map(lambda t: " ".join(sorted(set(words_of(t))))),
                            "string")
    found = chosen.select(distinct(text_col).alias("words"), label_col).toPandas()
    known: dict[str, str] = {}  # one object per distinct word
    return fit([[known.setdefault(w, w) for w in words.split()] for words in found["words"]],
               found[label_col].to_numpy("i8") == 1)


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                output: str = "toxicity", threshold: float = THRESHOLD) -> DataFrame:
    """Add a struct with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A text scores by its two most toxic words. Null and empty texts score as a text
    without any. Repeated rows and other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score DOUBLE, predicted INT")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, known = shared.value, {}
        for texts in batches:
            found = []
            for text in texts:
                words = set(words_of(text))
                new = [w for w in words if w not in known]
                if new:
                    if len(known) > KNOWN_WORDS:
                        known, new = {}, list(words)
                    known.update(zip(new, own.margins(new).tolist()))
                found.append(evidence(np.fromiter(map(known.__getitem__, words), "f8", len(words))))
            score = own.score(np.reshape(found, (-1, 3)))
            yield pd.DataFrame({"score": score, "predicted": (score >= threshold).astype("i4")})

    return docs.withColumn(output, toxicity(F.coalesce(F.col(text_col), F.lit(""))))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    return (score_texts(docs, model, text_col, "__toxicity")
            .where("__toxicity.predicted = 0").drop("__toxicity"))


def corpus_model(spark: SparkSession, root: str) -> ToxicityModel:
    """A model learnt from three quarters of the labelled documents."""
    labels = (read_documents(spark, root, "labels").select("doc_id", "toxic")
              .where(F.col("doc_id").isNotNull() & ~held_out("doc_id", 4, 2)))
    docs = read_documents(spark, root).select("doc_id", "text",
                                              F.xxhash64("text").alias("text_hash"))
    return train(docs.join(labels, "doc_id"), hash_col="text_hash")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return (score_texts(docs, corpus_model(spark, root))
            .select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "toxicity.*"))
