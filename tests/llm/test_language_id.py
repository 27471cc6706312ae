"""Language profiles: the vector algebra, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np

from fundscope.llm import language_id as li
from fundscope.llm.common import text_sample


def test_vector_is_the_bundle_of_bound_trigrams():
    letters = li.letter_vectors()
    a, b, c, end = letters[1], letters[2], letters[3], letters[0]
    want = (np.roll(end, 2) * np.roll(a, 1) * b + np.roll(a, 2) * np.roll(b, 1) * c
            + np.roll(b, 2) * np.roll(c, 1) * end)
    got = li.text_vectors(["", "!Abc 12", "..."], letters)
    assert np.allclose(got[1], want / np.linalg.norm(want), atol=1e-5)
    assert not got[0].any() and not got[2].any()


def test_many_letters_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 100))) for _ in range(300)]
    whole = li.text_vectors(texts, li.letter_vectors())
    monkeypatch.setattr(li, "CHUNK_TRIGRAMS", 1_000)
    assert np.allclose(li.text_vectors(texts, li.letter_vectors()), whole, atol=1e-5)


def test_small_sample_of_a_much_copied_text(spark):
    rows = [(f"text {i}", "en") for i in range(400)] + [("copied", "de")] * 400
    found = text_sample(spark.createDataFrame(rows, "text STRING, lang STRING"), "text", "lang", 50)
    assert 20 <= found.count() == found.distinct().count() <= 90


def test_held_out_accuracy(spark, mid_root):
    found = li.document_languages(spark, mid_root).collect()
    lang = {r.doc_id: r.lang for r in li.read_documents(spark, mid_root).collect()}
    tested = [r for r in found if r.held_out and lang[r.doc_id]]
    assert len(found) == len(lang) and len(tested) > 200
    assert sum(r.lang_pred == lang[r.doc_id] for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "de"),
         (4, "", None), (5, "12 !?", None), (6, "漢字", None), (1, "the cat and the dog", "en"),
         (7, "und die katze " * 40_000, None)], "doc_id BIGINT, text STRING, lang STRING")
    found = li.identify(docs, li.train(docs))
    assert found.columns == [*docs.columns, "language"]
    pred = {r.doc_id: r.language.lang_pred for r in found.collect()}
    assert pred[6] in ("de", "en")
    assert {k: v for k, v in pred.items() if k != 6} == {1: "en", 2: "de", 3: "und", 4: "und",
                                                         5: "und", 7: "de"}
    nothing = li.train(docs.limit(0))
    assert {r.language.lang_pred for r in li.identify(docs, nothing).collect()} == {"und"}
    assert li.identify(docs.limit(0), nothing).count() == 0
