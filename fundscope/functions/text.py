"""Text cleaning and match keys as column expressions.

Character classes are spelled out (``\\p{L}``, ``\\p{N}``) instead of ``\\w``,
because ``\\w`` is ASCII-only in Java regular expressions while company text
arrives in many scripts.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode text tools treat it: ASCII controls, separators (Z*),
# next-line and the information separators.
WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"
WORD = r"[\p{L}\p{N}_]"

#: The characters that WS stands for; the last of them is U+3000.
WS_CHARACTERS = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z"))

# Legal designators removed from company names, as whole words.
LEGAL_DESIGNATORS = ["inc", "corp", "ltd", "co", "llc", "gmbh", "corporation",
                     "incorporated", "limited"]


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends (Unicode-aware)."""
    return F.trim(col, F.lit(WS_CHARACTERS))


def is_blank(col: Column) -> Column:
    """NULL or the empty string."""
    return col.isNull() | (col == "")


def clean_text(col: Column) -> Column:
    """Lower-case, punctuation to spaces, white space collapsed, ends trimmed.

    Letters, digits and underscores of any script are kept, so
    'Café-Grade  AI_v2!' becomes 'café grade ai_v2'.  NULL gives ''.
    """
    text = F.lower(F.coalesce(col, F.lit("")))
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_\s\p{{Z}}\x{{85}}\x{{1c}}-\x{{1f}}]", " ")
    text = F.regexp_replace(text, rf"{WS}+", " ")
    return F.trim(text)


def normalize_domain(col: Column) -> Column:
    """Host match key: lower case, scheme and a following 'www.' removed, cut at '/'."""
    text = strip_ws(F.lower(col))
    text = F.regexp_replace(text, r"^https?://(www\.)?", "")
    text = F.substring_index(text, "/", 1)
    return F.when(is_blank(col), F.lit("")).otherwise(text)


def normalize_name(col: Column) -> Column:
    """Name match key: lower case, white space collapsed, legal designators removed."""
    text = F.regexp_replace(strip_ws(F.lower(col)), rf"{WS}+", " ")
    words = "|".join(LEGAL_DESIGNATORS)
    text = F.regexp_replace(text, rf"(?<!{WORD})({words})(?!{WORD})\.?", "")
    return F.when(is_blank(col), F.lit("")).otherwise(strip_ws(text))
