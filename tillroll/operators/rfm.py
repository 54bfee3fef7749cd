"""Recency, frequency and monetary (RFM) scoring of customers.

All three metrics come from one aggregation per customer (map-side combined,
one shuffle on customer_id); the anchor date is a one-row aggregate joined as
a broadcast, whose size is fixed at one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SCORING, SEGMENT_NAMES, ScoringRules
from tillroll.functions.rules import bin_score, in_bins, rfm_code, segment_of
from tillroll.functions.text import contains_upper_c
from tillroll.operators.normalize import exact_sum, line_value


def scoring_lines(lines: DataFrame) -> DataFrame:
    """Uncancelled lines of known customers; repeated lines count."""
    return lines.where(~contains_upper_c("invoice") & F.col("customer_id").isNotNull())


def customer_metrics(lines: DataFrame, with_counts: bool = True) -> DataFrame:
    """Unscored metrics per customer of scoring lines.

    Columns: customer_id, last_date, recency_days, purchase_days and, with
    counts, invoices and lines; then total_spent (exact decimal sum).
    """
    src = scoring_lines(lines).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.to_date("invoice_ts").alias("invoice_date"),
        "invoice",
        line_value().alias("value"),
    )
    aggs = [
        F.max("invoice_date").alias("last_date"),
        F.count_distinct("invoice_date").alias("purchase_days"),
    ]
    if with_counts:
        aggs += [F.count_distinct("invoice").alias("invoices"), F.count(F.lit(1)).alias("lines")]
    aggs.append(exact_sum(F.col("value")).alias("total_spent"))
    per_customer = src.groupBy("customer_id").agg(*aggs)
    return with_recency(per_customer)


def with_recency(per_customer: DataFrame) -> DataFrame:
    """Add recency_days: days from the customer's last date to the latest date of all customers."""
    anchor = per_customer.agg(F.max("last_date").alias("anchor_date"))
    cols = [c for c in per_customer.columns if c not in ("customer_id", "last_date")]
    return per_customer.crossJoin(F.broadcast(anchor)).select(
        "customer_id",
        "last_date",
        F.datediff("anchor_date", "last_date").cast("int").alias("recency_days"),
        *cols,
    )


def out_of_range(metrics: DataFrame, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    """One row per customer and metric outside the span the scoring bins cover."""
    checks = [
        ("recency", "recency_days", rules.recency),
        ("frequency", "purchase_days", rules.frequency),
        ("monetary", "total_spent", rules.monetary),
    ]
    found = [
        F.when(~in_bins(F.col(col), bins), F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value")))
        for name, col, bins in checks
    ]
    return metrics.select("customer_id", F.explode(F.array_compact(F.array(*found))).alias("found")).select("customer_id", "found.*")


def score_customers(
    metrics: DataFrame, rules: ScoringRules = DEFAULT_SCORING, out_of_range_mode: str = "error", keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Scores, code and segment per customer, or per row of other `keys`.

    out_of_range_mode: "error" fails the job when any metric lies outside
    every bin; "null" leaves that customer's scores, code and segment null;
    "clamp" moves the metric into the nearest bin.
    """
    r_val, f_val, m_val = F.col("recency_days"), F.col("purchase_days"), F.col("total_spent")
    inside = in_bins(r_val, rules.recency) & in_bins(f_val, rules.frequency) & in_bins(m_val, rules.monetary)
    if out_of_range_mode == "clamp":
        def clamp(v, bins):
            eps_low = bins.edges[1]
            return F.when(v <= F.lit(bins.low), F.lit(eps_low)).when(v > F.lit(bins.high), F.lit(bins.high)).otherwise(v)

        r_val, f_val, m_val = clamp(r_val, rules.recency), clamp(f_val, rules.frequency), clamp(m_val, rules.monetary)
    elif out_of_range_mode == "error":
        message = F.concat(
            F.lit("RFM metric outside every scoring bin for customer_id="),
            F.col("customer_id").cast("string"),
            F.lit(": recency_days="),
            F.col("recency_days").cast("string"),
            F.lit(", purchase_days="),
            F.col("purchase_days").cast("string"),
            F.lit(", total_spent="),
            F.col("total_spent").cast("string"),
        )
        # A filter is never pruned, so the check fires whatever columns are read.
        metrics = metrics.where(F.when(inside, F.lit(True)).otherwise(F.raise_error(message)))
    elif out_of_range_mode != "null":
        raise ValueError(f"unknown out_of_range_mode {out_of_range_mode!r}")

    r = bin_score(r_val, rules.recency)
    f = bin_score(f_val, rules.frequency)
    m = bin_score(m_val, rules.monetary)
    scored = metrics.select(
        *keys,
        "recency_days",
        r.alias("r_score"),
        "purchase_days",
        f.alias("f_score"),
        "total_spent",
        m.alias("m_score"),
    )
    return scored.withColumns(
        {
            "rfm_score": rfm_code(F.col("r_score"), F.col("f_score"), F.col("m_score")),
            "segment": F.when(
                F.col("r_score").isNotNull() & F.col("f_score").isNotNull() & F.col("m_score").isNotNull(),
                segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules.segments),
            ),
        }
    )


def rfm_segments(lines: DataFrame, rules: ScoringRules = DEFAULT_SCORING, out_of_range_mode: str = "error") -> DataFrame:
    """Metrics, 1-4 scores and named segment for every customer with uncancelled purchases."""
    metrics = customer_metrics(lines, with_counts=False)
    return score_customers(metrics, rules, out_of_range_mode)


def segment_table(spark: SparkSession, names: tuple[str, ...] = SEGMENT_NAMES) -> DataFrame:
    """The configured segment names with their priority, a fixed-size lookup."""
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "segment string, priority int")


def segment_summary(segments: DataFrame, spark: SparkSession, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    """Customers and total spend per segment, every configured segment listed."""
    names = tuple(rule[0] for rule in rules.segments)
    counts = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("total_spent").cast("decimal(38,6)")).alias("spent")
    )
    return (
        F.broadcast(segment_table(spark, names))
        .join(counts, "segment", "left")
        .select(
            "segment",
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(F.col("spent"), F.lit(0)).cast("double").alias("total_spent"),
        )
    )


def score_matrix(segments: DataFrame, spark: SparkSession, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    """All 64 R/F/M combinations with their segment, customers and spend."""
    grid = (
        spark.range(64)
        .select(
            (F.floor(F.col("id") / 16) + 1).cast("int").alias("r"),
            (F.floor(F.col("id") / 4) % 4 + 1).cast("int").alias("f"),
            (F.col("id") % 4 + 1).cast("int").alias("m"),
        )
        .select(
            rfm_code(F.col("r"), F.col("f"), F.col("m")).alias("rfm_score"),
            segment_of(F.col("r"), F.col("f"), F.col("m"), rules.segments).alias("segment"),
        )
    )
    counts = segments.groupBy("rfm_score").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("total_spent").cast("decimal(38,6)")).alias("spent")
    )
    return (
        F.broadcast(grid)
        .join(counts, "rfm_score", "left")
        .select(
            "rfm_score",
            "segment",
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(F.col("spent"), F.lit(0)).cast("double").alias("total_spent"),
        )
    )


def attach_segments(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Every cleaned line with its customer's segment; null for anonymous or unscored customers.

    Lines without a customer never match, so they skip the join entirely
    instead of piling up as one null key in a single shuffle partition.
    """
    seg = segments.select("customer_id", "segment")
    known = clean.where(F.col("customer_id").isNotNull()).join(seg, "customer_id", "left")
    anonymous = clean.where(F.col("customer_id").isNull()).withColumn("segment", F.lit(None).cast("string"))
    cols = clean.columns + ["segment"]
    return known.select(*cols).unionByName(anonymous.select(*cols))
