"""Template matching on small texts, and phrase places against a plain search."""

from __future__ import annotations

import random
import re

from fundscope.llm import license_templates as lt


def test_template_markup():
    automaton = lt.compiled({"a [[b c]] <<v=1|2 0>> d <<who:2>> e": "x", "a b": "y"})

    def labels(text):
        return automaton.matches(text.encode().split(), 0)

    assert labels("a 1 d me e") == labels("a 2 0 d you two e") == {"x"}
    assert labels("a b c 1 d q e more") == {"x", "y"}
    assert labels("a b 1 d q e") == {"y"}
    assert labels("a 1 d e") == labels("a 2 d q e") == labels("a 1 d p q r e") == set()


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["GNU", "general", "public", "license", "apache", "MIT", "cc", "by", "é", "-", "\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(60)) for _ in range(40)]
    texts += [None, "", "Licensed under CC BY-NC 4.0.", "x " * 100_000 + "mit license", texts[0]]
    docs = spark.createDataFrame([(i, t, "u") for i, t in enumerate(texts)],
                                 "doc_id BIGINT, text STRING, labels STRING")
    found = lt.find_licenses(docs)
    assert found.columns == [*docs.columns, "license"]
    for r in found.collect():
        words = lt.WORD.findall((r.text or "").encode().lower())
        places = {(i, label) for phrase, label in lt.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.encode().split()}
        at = sorted(i for i, _ in places)
        got = r.license
        assert (got.n_words, got.n_base, got.first_word, got.last_word, got.base_labels) == (
            len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({x for _, x in places})))
        assert 0 <= got.score <= 1 and set(got.base_labels.split(",")) - {""} <= set(
            got.labels.split(","))
    assert lt.find_licenses(docs.limit(0)).count() == 0


def test_notices():
    automaton = lt.compiled(lt.TEMPLATES)

    def labels(text):
        return automaton.matches(lt.WORD.findall(text.lower().encode()), 0)

    assert labels("Licensed under the Apache License, Version 2.0.") == {"apache-notice"}
    assert labels("Licensed under CC BY-NC 4.0.") == {"cc-by-restricted"}
    assert labels("Licensed under the Apache Licence, Version 2.0.") == set()


def test_shared_openings_are_no_full_notice(spark):
    def plain(template):
        """The template's text with every optional part and the first of all choices."""
        text = re.sub(r"<<\w+=([^|>]*)[^>]*>>", r"\1", template)
        return re.sub(r"<<\w+:\d+>>", "The Authors", text).replace("[[", "").replace("]]", "")

    mit = plain(lt.MIT_OPENING + lt.MIT_REST)
    bsd = [plain(t) for t, label in lt.TEMPLATES.items() if label == "bsd-text"]
    # Altered copies are made up for the test.
    cases = [(mit, "mit-text", 1.0), *((t, "bsd-text", 1.0) for t in bsd),
             (mit.replace("to deal in", "to deal with"), "mit-opening", 0.5),
             (mit.replace("the software is provided", "use it for good the software is provided"),
              "mit-opening", 0.5),
             (bsd[0].replace("this software is provided", "3 all advertising must name us this software "
                             "is provided"), "bsd-opening", 0.5),
             (lt.BSD_OPENING, "bsd-opening", 0.5)]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id INT, text STRING")
    for r in lt.find_licenses(docs).collect():
        assert (r.license["labels"], r.license.score) == cases[r.doc_id][1:], r.doc_id
