"""String column expressions used across the cleaning jobs.

All of these build JVM-side Spark expressions, so they run inside
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import OUTER_WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str, whitespace: str = OUTER_WHITESPACE) -> Column:
    """Remove Unicode white space from both ends; `trim` alone keeps tabs."""
    return F.btrim(_col(c), F.lit(whitespace))


def normalize_code(c: Column | str, whitespace: str = OUTER_WHITESPACE) -> Column:
    """Stock codes are compared stripped and upper-cased, so `85123a` meets `85123A`."""
    return F.upper(strip_outer(c, whitespace))


def replace_literals(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply case-sensitive literal replacements in order, every occurrence."""
    out = _col(c)
    for search, repl in pairs:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def contains_upper_c(c: Column | str) -> Column:
    """An invoice is a cancellation when its number holds an upper-case C anywhere."""
    return F.coalesce(F.instr(_col(c), "C") > 0, F.lit(False))


def is_upper_case(c: Column | str) -> Column:
    """True when the text has a cased letter and no lower-case one.

    Text without letters (`?`, `123`, empty) is not upper case, so such
    labels are treated as staff notes.
    """
    c = _col(c)
    return (c == F.upper(c)) & (c != F.lower(c))


def token_sort_key(c: Column | str) -> Column:
    """Key for token-sorted fuzzy matching.

    Drops code points 128-255, turns every character that is not a letter,
    digit or underscore into a space, lower-cases, and joins the sorted
    white-space separated tokens with single spaces.
    """
    c = _col(c)
    ascii_dropped = F.regexp_replace(c, "[\\x{80}-\\x{FF}]", "")
    words_only = F.regexp_replace(ascii_dropped, "[^\\p{L}\\p{N}_]", " ")
    tokens = F.filter(F.split(F.lower(words_only), " "), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def null_if_token(c: Column | str, tokens: Iterable[str]) -> Column:
    """Map any of the given exact tokens to NULL."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
