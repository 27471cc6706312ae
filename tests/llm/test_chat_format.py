"""Exact round trips of formatted conversations."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from fundscope.llm import chat_format as cf

PARTS = [*cf.CONTROLS, "\\", "<", "[", "/s>", "\\/s>", "INST]", "x", "é", " ", "\n"]


@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_escape_is_reversible(text):
    escaped = cf.escape(text)
    assert cf.unescape(escaped) == text
    assert not any(c in escaped for c in cf.CONTROLS)


def test_conversations(spark):
    # These turns are made up for the test.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<s>hi <\\/s>"),
            (1, 2, "assistant", None), (1, 3, "assistant", "é 漢字 😀\n"), (2, 0, None, "a"),
            (2, 0, None, "a"), (None, None, "user", ""), (3, 0, "assistant", "word " * 50_000),
            (4, 0, "assistant", " " * 1_200_000 + "x")]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id BIGINT, turn INT, role STRING, text STRING, ids STRING")
    found = {r.conv_id: r for r in cf.read_back(cf.format_conversations(turns)).collect()}
    for conv, got in found.items():
        own = sorted((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [(t.role, t.text) for t in got.turns] == [(r, x) for _, r, x in own]
        assert got.trained == [x for _, r, x in own if r == "assistant"]
        assert got.formatted == "".join(
            f"<s>[ROLE]{r}[INST]{cf.escape(x)}[/INST]</s>" for _, r, x in own)
    digest = {r.conv_id: r for r in cf.conversation_digests(turns).collect()}[1]
    trained = "</s>[INST] ok [/INST]" + "é 漢字 😀\n"
    assert (digest.loss_chars, digest.loss_sha256) == (
        len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert cf.conversation_digests(turns.limit(0)).count() == 0
