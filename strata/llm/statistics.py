"""Statistics of a document's text that quality rules and classifiers use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from strata.llm.text import shingle_codes, text_udf, word_codes

#: Whole numbers: words, code points in words, characters of ``SYMBOLS``,
#: repeated non-blank lines, and words inside repeated three-word windows.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares and means, comparable between short and long texts.
MEASURES = (
    "log_words", "mean_word_chars", "symbol_share", "dup_line_share", "repeat_word_share",
    "distinct_word_share", "top_word_share", "digit_share", "upper_share", "stop_share",
    "comma_share", "quote_share", "slash_share", "brace_share", "accent_share",
    "words_per_line", "words_per_stop", "short_word_share", "long_word_share",
    "longest_word", "byte_entropy", "word_entropy", "blank_share",
)
SYMBOLS = b"#*$%&|<>"


def _chars(members: bytes) -> np.ndarray:
    mask = np.zeros(256)
    mask[list(members)] = 1
    return mask


_CLASSES = np.stack(
    [
        _chars(bytes(range(0x80, 0xC0))),  # continuation bytes: not a code point of their own
        _chars(b" \t\n\v\f\r"),
        _chars(SYMBOLS),
        _chars(b"0123456789"),
        _chars(bytes(range(65, 91))),
        _chars(b".!?"),
        _chars(b",;:"),
        _chars(b"\"'"),
        _chars(b"/\\_=@"),
        _chars(b"(){}[]"),
        _chars(bytes(range(0xC0, 0x100))),
    ]
)


def _entropy(counts: np.ndarray) -> float:
    shares = counts[counts > 0] / max(counts.sum(), 1)
    return float(-(shares * np.log2(shares)).sum())


def repeated_words(codes: np.ndarray, size: int = 3) -> int:
    """Words covered by windows of ``size`` words that occur at least twice."""
    if len(codes) <= size:
        return 0
    windows = shingle_codes(codes, size)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hits = np.isin(windows, again)
    covered = np.zeros(len(codes), dtype=bool)
    for i in range(size):
        covered[i : i + len(hits)] |= hits
    return int(covered.sum())


def measure(data: bytes) -> tuple:
    """``COUNTS`` then ``MEASURES`` of one text. An empty text gives zeros."""
    codes, _, lengths = word_codes(data)
    n = len(codes)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(MEASURES)
    histogram = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    inner, blank, symbols, digits, upper, stops, commas, quotes, slashes, braces, accents = _CLASSES @ histogram
    chars = len(data) - inner - blank
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(codes)
    ordered = np.sort(codes)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, n))
    dup_lines = len(lines) - len(set(lines))
    return (
        n, int(chars), int(symbols), dup_lines, repeats,
        float(np.log1p(n)), chars / n, symbols / chars, dup_lines / len(lines), repeats / n,
        len(starts) / n, int(counts.max()) / n, digits / chars, upper / chars, stops / chars,
        commas / chars, quotes / chars, slashes / chars, braces / chars, accents / chars,
        n / len(lines), n / (stops + 1), float((lengths <= 2).mean()), float((lengths >= 12).mean()),
        float(lengths.max()), _entropy(histogram), _entropy(counts) / np.log2(n + 1), blank / len(data),
    )


def statistics(text: Column) -> Column:
    """A struct of ``COUNTS`` (long) and ``MEASURES`` (double) of a text column."""
    names = COUNTS + MEASURES
    schema = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in MEASURES])
    types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
    return text_udf(measure, schema, types, names)(text)
