"""Conversations as token sequences with a loss mask.

Each turn's role and text are encoded apart from each other, and reserved ids that
no text can produce are put between them. Control strings that occur inside a text
are escaped as well, so that the formatted text can be encoded again as a whole
without being read as markup. The loss mask follows from prefix sums over the
lengths of the pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.bpe import WORD_PATTERN
from fundscope.llm.common import text_ids, tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"

#: The template's control strings, in the order of their reserved ids. A turn is
#: ``<s>[ROLE]role[INST]text[/INST]</s>``.
CONTROLS = ["<s>", "[ROLE]", "[INST]", "[/INST]", "</s>"]
BEGIN, ROLE, BODY, BODY_END, END = range(len(CONTROLS))

#: Put after the first character of a control string in a text, and after each of its own kind.
ESCAPE = "\\"
CONTROL = regex.compile("|".join(rf"({regex.escape(c[0])})(\\*)({regex.escape(c[1:])})"
                                 for c in CONTROLS))


def escape(text: str) -> str:
    """``text`` without control strings: ``</s>`` becomes ``<\\/s>``, ``<\\/s>`` gets one more."""
    return CONTROL.sub(lambda m: m.group()[0] + ESCAPE + m.group()[1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return CONTROL.sub(lambda m: m.group().replace(ESCAPE, "", 1), text)


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary with the control strings on the ids after its last."""
    pairs = {base64.b64decode(t): int(r) for t, r in (x.split() for x in ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=WORD_PATTERN, mergeable_ranks=pairs,
                             special_tokens={c: len(pairs) + i for i, c in enumerate(CONTROLS)})


def format_conversations(turns: DataFrame, trained_role: str = "assistant",
                         ranks: str | None = None, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation with its token ids and the spans that training learns from.

    Columns: the conversation, ``n_turns``, ``ids`` and ``loss`` (the ranges
    ``start`` to ``stop`` of ids that hold the texts of ``trained_role``). Turns are
    encoded where they lie; only a conversation's ids meet in one row. Rows are
    ordered by turn, then role and text, nulls first; null texts and roles are
    empty, repeated rows are turns of their own, and a null conversation is one
    conversation. No rows give no conversations.
    """
    with open(ranks or tokenizer_file(RANKS), encoding="ascii") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoding(shared.value)
        for texts in batches:
            yield texts.map(lambda t: text_ids(own, escape(t)))

    first = encoding(shared.value).n_vocab - len(CONTROLS)

    def reserved(*controls):
        return F.array(*[F.lit(first + c) for c in controls])

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    pieces = (turns.select(F.col(conversation_col), F.col(turn_col).alias("turn"),
                           role.alias("role"), text.alias("text"))
              .select("*", encode("role").alias("role_ids"), encode("text").alias("text_ids"))
              .select(conversation_col, "turn", "role", "text",
                      F.concat(reserved(BEGIN, ROLE), "role_ids", reserved(BODY)).alias("head"),
                      "text_ids", F.concat("text_ids", reserved(BODY_END, END)).alias("tail")))
    order = Window.partitionBy(conversation_col).orderBy("turn", "role", "text")
    upto = F.sum(F.size("head") + F.size("tail")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("upto") - F.size("tail")
    return (pieces.withColumn("upto", upto).groupBy(conversation_col)
            .agg(F.count("*").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct(
                     "upto", F.concat("head", "tail").alias("ids"),
                     F.when(F.col("role") == trained_role, F.struct(
                         start.alias("start"), (start + F.size("text_ids")).alias("stop")))
                     .alias("loss")))).alias("turns"))
            .select(conversation_col, "n_turns", F.flatten("turns.ids").alias("ids"),
                    F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss")))


def read_turns(ids: list[int], own: tiktoken.Encoding) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, piece, first = [], [], own.n_vocab - len(CONTROLS)
    for token in ids:
        if token < first:
            piece.append(token)
            continue
        if token == first + BODY:
            role = piece
        elif token == first + BODY_END:
            turns.append((unescape(own.decode(role)), unescape(own.decode(piece))))
        piece = []
    return turns


def read_back(formatted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add what the ids of each conversation say.

    ``turns`` holds roles and texts, ``trained`` the texts under the loss mask in
    order, and ``formatted`` the whole conversation as text.
    """
    with open(ranks or tokenizer_file(RANKS), encoding="ascii") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("turns ARRAY<STRUCT<role: STRING, text: STRING>>, trained ARRAY<STRING>, "
                  "formatted STRING")
    def decode(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        own = encoding(shared.value)
        for ids, starts, stops in batches:
            yield pd.DataFrame({
                "turns": [[{"role": r, "text": t} for r, t in read_turns(x.tolist(), own)]
                          for x in ids],
                "trained": [[unescape(own.decode(x[a:b].tolist())) for a, b in zip(s, e)]
                            for x, s, e in zip(ids, starts, stops)],
                "formatted": [own.decode(x.tolist()) for x in ids]})

    return (formatted.withColumn("read", decode("ids", F.col("loss.start"), F.col("loss.stop")))
            .select(*formatted.columns, "read.*"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report sizes and digests of what can be read back."""
    found = read_back(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.array_join("trained", "")
    return found.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
