"""Normalisation of raw invoice lines.

Every text field loses outer white space, stock codes are upper-cased and
descriptions get the literal replacements that fix common lower-case size
variants.  No row is dropped and no shuffle happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CLEANING, CleaningRules
from tillroll.functions.text import contains_upper_c, normalize_code, replace_literals, strip_outer


def normalized_description(c: Column | str, rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    return replace_literals(strip_outer(c, rules.whitespace), rules.replacements)


def normalize_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Raw lines with stripped text, upper-case codes and replaced descriptions.

    Adds `orig_description` (stripped, before replacements) and `is_cancelled`.
    """
    ws = rules.whitespace
    stripped_desc = strip_outer("description", ws)
    return raw.select(
        strip_outer("invoice", ws).alias("invoice"),
        normalize_code("stock_code", ws).alias("stock_code"),
        replace_literals(stripped_desc, rules.replacements).alias("description"),
        stripped_desc.alias("orig_description"),
        F.col("quantity"),
        F.col("invoice_ts"),
        F.col("price"),
        F.col("customer_id"),
        strip_outer("country", ws).alias("country"),
        contains_upper_c("invoice").alias("is_cancelled"),
    )


def line_value(price: str = "price", quantity: str = "quantity") -> Column:
    """Exact line value: price times quantity as a decimal, so sums do not depend on order."""
    return F.col(price).cast("decimal(20,6)") * F.col(quantity).cast("decimal(20,0)")


def exact_sum(value: Column) -> Column:
    """Decimal sum returned as double; a group with only null values gives 0."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("double")


def uncancelled(lines: DataFrame, invoice: str = "invoice") -> DataFrame:
    return lines.where(~contains_upper_c(invoice))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")
