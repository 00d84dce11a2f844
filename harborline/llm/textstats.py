"""Counts over a whole text that quality rules and the quality classifier judge by.

Words are runs of characters other than the space and the control characters 9 to 13.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from harborline.llm.arrow import add_columns

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals",
         "n_exclamations")


def repeated_words(words: list[bytes], codes: dict[bytes, int]) -> int:
    """Words inside windows of five words that occur at least twice in the text."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    key, base = ids[:windows], len(codes)
    for i in range(1, WINDOW):
        if base > (1 << 62) // len(codes):
            distinct, key = np.unique(key, return_inverse=True)
            base = len(distinct)
        key, base = key * len(codes) + ids[i:i + windows], base * len(codes)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(windows, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:windows] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATS``; all 0 for a null or empty text."""
    raw = (text or "").encode(errors="replace")
    words = raw.split()
    if not words:
        return (0, 0, len(raw) - len(raw.translate(None, SYMBOLS)), 0, 0, 0, 0, 0)
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    lines = [line for line in raw.split(b"\n") if line.strip()]
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (len(words), len(text) - count(b" \t\n\r\x0b\x0c"), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words, codes), len(codes), count(string.ascii_uppercase.encode()), raw.count(b"!"))


def add_text_stats(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the counts of each whole text as long columns; other columns stay."""
    fields = StructType([StructField(name, LongType()) for name in STATS])

    def make():
        return lambda texts: list(zip(*map(text_stats, texts))) or [[] for _ in STATS]

    return add_columns(docs, [text], fields, make, drop=[text] if drop_text else None)
