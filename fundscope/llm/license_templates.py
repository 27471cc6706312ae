"""License notices found by matching marked-up templates.

A template is a text with two kinds of markup: ``[[ ... ]]`` is an optional region
that a notice may leave out, and ``<<name=a|b>>`` or ``<<name:n>>`` is a replaceable region, one of
the listed wordings or one to n words of any kind. Each template is compiled into an
automaton over words. A notice is accepted where its mandatory words follow each
other exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import read_documents

#: Phrases that name a license, and their labels; every place where the words stand
#: together counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

MIT_OPENING = ("permission is hereby granted free of charge to any person obtaining a copy of this "
               "software ")
MIT_REST = (
    "and associated documentation files the software to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute "
    "<<word=sublicense|sub license>> and or sell copies of the software and to permit persons to whom "
    "the software is furnished to do so subject to the following conditions the above copyright "
    "notice and this permission notice [[including the next paragraph]] shall be included in all "
    "copies or substantial portions of the software the software is provided as is without warranty "
    "of any kind express or implied including but not limited to the warranties of merchantability "
    "fitness for a particular purpose and <<word=noninfringement|non infringement>> in no event shall "
    "<<holder:20>> be liable for any claim damages or other liability whether in an action of "
    "contract tort or otherwise arising from out of or in connection with the software or the use or "
    "other dealings in the software")

BSD_OPENING = ("redistribution and use in source and binary forms with or without modification are "
               "permitted provided that the following conditions are met ")
BSD_CONDITIONS = (
    "[[1]] [[a]] redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer [[2]] [[b]] redistributions in binary form must "
    "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
    "documentation and or other materials provided with the distribution ")
#: The third condition, which some notices leave out, in its two wordings.
BSD_ENDORSEMENTS = [
    "", *(f"[[3]] [[c]] {who} be used to endorse or promote products derived from this software "
          "without specific prior written permission "
          for who in ("neither the name of <<holder:20>> nor the names of <<whose:20>> may",
                      "the <<word=name|names>> of <<holder:20>> may not"))]
BSD_DISCLAIMER = (
    "this software is provided by <<holder:20>> as is and any express or implied warranties including "
    "but not limited to the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed in no event shall <<holder:20>> be liable for any direct indirect "
    "incidental special exemplary or consequential damages including but not limited to procurement "
    "of substitute goods or services loss of use data or profits or business interruption however "
    "caused and on any theory of liability whether in contract strict liability or tort including "
    "negligence or otherwise arising in any way out of the use of this software even if advised of "
    "the possibility of such damage")

#: Opening clauses that several licenses share. Without the rest of a known text they only hint at one.
OPENINGS = {MIT_OPENING: "mit-opening", BSD_OPENING: "bsd-opening"}

#: Notices and the label that each one gives.
TEMPLATES = {
    "licensed under the apache license [[version]] <<version=2 0|1 1|1 0>>": "apache-notice",
    "licensed under [[the]] [[terms of the]] mit license": "mit-notice",
    MIT_OPENING + MIT_REST: "mit-text",
    "gnu general public license [[as published by the free software foundation]] "
    "[[either]] version <<version=2|3>>": "gpl-version",
    "licensed under [[a]] [[creative commons]] cc by <<terms=nc|sa|nd|nc sa|nc nd>> "
    "<<version=4 0|3 0|2 5|2 0>>": "cc-by-restricted",
    "licensed under [[a]] [[creative commons]] cc by <<version=4 0|3 0|2 5|2 0>>": "cc-by-notice",
    **{BSD_OPENING + BSD_CONDITIONS + third + BSD_DISCLAIMER: "bsd-text"
       for third in BSD_ENDORSEMENTS},
    "copyright [[c]] <<year:1>> <<holder:6>> all rights reserved": "all-rights-reserved",
}

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"\[\[(?P<optional>.*?)\]\]|<<\w+=(?P<choices>[^>]*)>>"
                    r"|<<\w+:(?P<most>\d+)>>|(?P<word>[^\s\[<]+)")


@dataclass
class Automaton:
    """States are numbers from 0; ``steps[s]`` maps a word, or None for any word, to next states."""

    steps: list[dict[bytes | None, set[int]]] = field(default_factory=lambda: [{}])
    skips: list[set[int]] = field(default_factory=lambda: [set()])
    accepted: dict[int, str] = field(default_factory=dict)

    def state(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def path(self, start: int, words: list[bytes | None]) -> int:
        for word in words:
            after = self.state()
            self.steps[start].setdefault(word, set()).add(after)
            start = after
        return start

    def add(self, template: str, label: str) -> None:
        """Compile one template from the start state to an accepting state of its own."""
        at = self.state()
        self.skips[0].add(at)
        for part in MARKUP.finditer(template):
            end = self.state()
            if part["word"]:
                self.skips[self.path(at, [part["word"].encode()])].add(end)
            elif part["optional"]:
                self.skips[self.path(at, part["optional"].encode().split())].add(end)
                self.skips[at].add(end)
            elif part["choices"]:
                for choice in part["choices"].split("|"):
                    self.skips[self.path(at, choice.encode().split())].add(end)
            else:
                for _ in range(int(part["most"])):
                    at = self.path(at, [None])
                    self.skips[at].add(end)
            at = end
        self.accepted[at] = label

    def closed(self, states: set[int]) -> set[int]:
        """``states`` with all that optional regions let the match go on from."""
        found, open_ = set(states), list(states)
        while open_:
            new = self.skips[open_.pop()] - found
            found |= new
            open_.extend(new)
        return found

    def first_words(self) -> set[bytes]:
        return {w for s in self.closed({0}) for w in self.steps[s] if w is not None}

    def matches(self, words: list[bytes], start: int) -> set[str]:
        """Labels of the templates that match from the word ``start`` on."""
        labels, states = set(), self.closed({0})
        for i in range(start, len(words)):
            after = set()
            for s in states:
                after |= self.steps[s].get(words[i], set()) | self.steps[s].get(None, set())
            if not after:
                break
            states = self.closed(after)
            labels |= {self.accepted[s] for s in states if s in self.accepted}
        return labels


def compiled(templates: dict[str, str]) -> Automaton:
    automaton = Automaton()
    for template, label in templates.items():
        automaton.add(template, label)
    return automaton


def scan(text: bytes | None, phrases: Automaton, notices: Automaton,
         starts: set[bytes], weak: set[str]) -> tuple[int, list[int], set[str], set[str]]:
    """Number of words, places of phrases, and labels of phrases and notices of one text.

    A ``weak`` label counts only where no other notice starts at the same word.
    """
    words = WORD.findall((text or b"").lower())
    places, named, noticed = [], set(), set()
    if not starts.isdisjoint(words):
        for i, word in enumerate(words):
            if word in starts:
                if found := phrases.matches(words, i):
                    places.append(i)
                    named |= found
                found = notices.matches(words, i)
                noticed |= found - weak or found
    return len(words), places, named, noticed


RESULT = ("n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, "
          "base_labels STRING, labels STRING, score DOUBLE")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, text_col: str = "text",
                  output: str = "license", openings: dict[str, str] = OPENINGS) -> DataFrame:
    """Add a struct with the license phrases and notices of each whole text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are the smallest and largest of them, else null. ``labels`` adds
    the labels of ``templates``, and of ``openings`` that no template goes on from.
    ``score`` is 0 without any label, 0.5 for a bare phrase or opening and 1 for a
    full notice. Null and empty texts have no words; repeated
    rows and other columns pass through.
    """
    @F.pandas_udf(RESULT)
    def licenses(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        base, notices = compiled(phrases), compiled(templates | openings)
        weak = set(openings.values())
        starts = base.first_words() | notices.first_words()
        for texts in batches:
            rows = []
            for n_words, places, named, noticed in (
                    scan(t, base, notices, starts, weak) for t in texts):
                rows.append((n_words, len(places), min(places, default=None),
                             max(places, default=None), ",".join(sorted(named)),
                             ",".join(sorted(named | noticed)),
                             1.0 if noticed - weak else 0.5 if named or noticed else 0.0))
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(output, licenses(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "license.*")
