"""How a piece of text is built: shares of character kinds and of repetition, each about 0 to 1."""

from __future__ import annotations

from math import log1p
from operator import eq

UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>@^~=+_{}[]\\/"
STOPS = b".,;:"
CALLS = b"!?"

STATISTICS = ("upper", "lower", "digits", "symbols", "stops", "calls", "non_ascii", "word_length", "distinct", "twins", "length")


def statistics(data: bytes, words: list[bytes]) -> list[float]:
    """Values of STATISTICS for UTF-8 text and its words; all 0 without words."""
    if not words:
        return [0.0] * len(STATISTICS)
    n_words = len(words)
    size = sum(map(len, words))
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / size
    upper, lower, digits, symbols, stops, calls = map(share, (UPPER, LOWER, DIGITS, SYMBOLS, STOPS, CALLS))
    return [
        upper, lower, digits, symbols, stops, calls,
        max(0.0, 1 - upper - lower - digits - symbols - stops - calls),
        min(1.0, size / n_words / 20),
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        min(1.0, log1p(n_words) / 12),
    ]
