"""Texts as sequences of letter numbers, for models over letter patterns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Letters have numbers below 64: a to z, then all others by their code point.
SYMBOLS = 64
SPACE = 0
OTHER = 255


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Number of every code point: 0 for white space, 1 to 63 for letters, else 255."""
    table = np.full(0x110000, OTHER, "u1")
    for code in range(len(table)):
        char = chr(code)
        if "a" <= char <= "z":
            table[code] = code - 96
        elif char.isalpha():
            table[code] = 27 + code % 37
        elif char.isspace():
            table[code] = SPACE
    return table


def letter_numbers(text: str) -> np.ndarray:
    """One number for each character of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return letter_table()[codes]
