"""Data-quality reports on raw and cleaned invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_code, strip_outer
from tillroll.operators.normalize import exact_sum
from tillroll.schema import RAW_LINE_COLUMNS


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once (nulls equal, text exact), with their copies."""
    return (
        raw.groupBy(*RAW_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def customer_country_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose lines name two or more (stripped) countries."""
    pairs = raw.where(F.col("customer_id").isNotNull()).select("customer_id", strip_outer("country").alias("country")).distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_countries"), F.array_sort(F.collect_list("country")).alias("countries"))
        .where(F.col("n_countries") >= 2)
    )


def stock_code_variants(raw: DataFrame) -> DataFrame:
    """Normalised codes seen in two or more raw spellings, with their line count."""
    forms = (
        raw.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("code", normalize_code("stock_code"))
    )
    return (
        forms.groupBy("code")
        .agg(F.array_sort(F.collect_list("stock_code")).alias("forms"), F.sum("lines").alias("lines"))
        .where(F.size("forms") >= 2)
        .select(F.col("code").alias("stock_code"), "forms", F.col("lines").cast("bigint"))
    )


def line_quality_flags(clean: DataFrame) -> DataFrame:
    """One row counting each quality flag over the cleaned lines."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return clean.agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("is_cancelled")).alias("cancelled"),
        n(F.col("customer_id").isNull()).alias("no_customer"),
        n(F.col("is_missing_description")).alias("missing_description"),
        n(F.col("is_credit")).alias("credit"),
        n(F.col("is_nonpositive_qty")).alias("nonpositive_qty"),
        n(F.col("has_issue")).alias("with_issue"),
        n(F.col("price").isNull()).alias("null_price"),
    )


def _sums() -> list[Column]:
    return [F.sum("lines").alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("net_quantity")]


def issue_lines_by_category(totals: DataFrame) -> DataFrame:
    """Lines, units and value per issue category, from the totals per label."""
    return totals.where("has_issue").groupBy("issue_category").agg(*_sums(), exact_sum(F.col("value")).alias("value"))


def issue_trend_by_month(totals: DataFrame) -> DataFrame:
    """Issue-tagged lines and units per month and category, from the totals per label."""
    return totals.where("has_issue").groupBy("month", "issue_category").agg(*_sums())


def relabel_audit(totals: DataFrame) -> DataFrame:
    """What cleaning changed, from the totals per label: original and final description with lines and units."""
    changed = totals.where(~F.col("orig_description").eqNullSafe(F.col("description")))
    return changed.groupBy("stock_code", "orig_description", "description").agg(*_sums())


def product_catalog(clean: DataFrame) -> DataFrame:
    """Distinct (stock_code, description) of uncancelled cleaned lines, or of their totals per label, with a description."""
    return (
        clean.where(~F.col("is_cancelled") & F.col("description").isNotNull())
        .select("stock_code", "description")
        .distinct()
    )


def scoring_input(clean: DataFrame) -> DataFrame:
    """Cleaned lines that feed customer scoring: uncancelled with a known customer."""
    return clean.where(~F.col("is_cancelled") & F.col("customer_id").isNotNull())
