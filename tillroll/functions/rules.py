"""Rule sets compiled into Spark `when` chains.

The issue and segment rules are listed highest priority first, so the chain
is built in list order and the first match wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import ISSUE_RULES, SEGMENT_RULES, UNCLASSIFIED, ScoreBins


def issue_category(note: Column | str, rules: Sequence[tuple[str, Sequence[str]]] = ISSUE_RULES) -> Column:
    """Category of a staff note by keyword substring on its lower-cased text."""
    lowered = F.lower(F.col(note) if isinstance(note, str) else note)
    chain = None
    for category, keywords in rules:
        hit = None
        for kw in keywords:
            cond = lowered.contains(kw)
            hit = cond if hit is None else (hit | cond)
        chain = F.when(hit, F.lit(category)) if chain is None else chain.when(hit, F.lit(category))
    return chain.otherwise(F.lit(UNCLASSIFIED)) if chain is not None else F.lit(UNCLASSIFIED)


def in_bins(value: Column, bins: ScoreBins) -> Column:
    """True when the value lies in (low, high], the span the bins cover."""
    return (value > F.lit(bins.low)) & (value <= F.lit(bins.high))


def bin_score(value: Column, bins: ScoreBins) -> Column:
    """Score of a value from right-closed bins; NULL outside every bin."""
    chain = None
    for lo, hi, score in zip(bins.edges[:-1], bins.edges[1:], bins.scores):
        cond = (value > F.lit(lo)) & (value <= F.lit(hi))
        chain = F.when(cond, F.lit(score)) if chain is None else chain.when(cond, F.lit(score))
    return chain


def segment_of(r: Column, f: Column, m: Column, rules: Sequence[tuple[str, str, object]] = SEGMENT_RULES) -> Column:
    """Named segment of integer R, F and M scores, first matching rule wins."""
    code = F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
    total = r + f + m
    chain = None
    for name, kind, arg in rules:
        if kind == "code":
            cond = code == F.lit(arg)
        elif kind in ("r", "f", "m"):
            cond = {"r": r, "f": f, "m": m}[kind] == F.lit(arg)
        elif kind == "sum":
            cond = total.isin(list(arg))
        else:
            raise ValueError(f"unknown segment rule kind {kind!r}")
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """Three-digit score code in R, F, M order."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
