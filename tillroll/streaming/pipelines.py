"""Structured Streaming versions of the sales, customer, cleaning and review jobs.

Distinct counts are kept exact by streaming de-duplication: each distinct
(group, value) pair passes its dedup state once and adds 1 to the group's
count, so no per-group set is ever held.  The aggregation state and the
source progress live in the checkpoint folder, and every keyed result table
is upserted per micro-batch, so a stopped query resumes where it stopped and
neither loses nor double-counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.text import contains_upper_c
from tillroll.operators.cleaning import apply_resolution
from tillroll.operators.normalize import line_value, normalize_lines
from tillroll.operators.reviews import decided_reviews
from tillroll.streaming.upsert import SnapshotTable


def _upsert_sink(table: SnapshotTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.upsert(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def _start_upserts(agg: DataFrame, table: SnapshotTable, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_sink(table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _counts(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_revenue_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregate per calendar date of uncancelled lines (update mode)."""
    s = lines.where(~contains_upper_c("invoice")).select(
        F.to_date("invoice_ts").alias("invoice_date"), "invoice", "quantity", "customer_id", line_value().alias("value")
    )
    zero = F.lit(0).cast("bigint")
    every = s.select("invoice_date", F.lit(1).cast("bigint").alias("n"), F.col("quantity").cast("bigint").alias("q"),
                     F.col("value").cast("decimal(38,6)").alias("v"), zero.alias("inv"), zero.alias("cust"))
    invoices = s.dropDuplicates(["invoice_date", "invoice"]).select(
        "invoice_date", zero.alias("n"), zero.alias("q"), F.lit(None).cast("decimal(38,6)").alias("v"),
        F.lit(1).cast("bigint").alias("inv"), zero.alias("cust"))
    customers = s.where(F.col("customer_id").isNotNull()).dropDuplicates(["invoice_date", "customer_id"]).select(
        "invoice_date", zero.alias("n"), zero.alias("q"), F.lit(None).cast("decimal(38,6)").alias("v"),
        zero.alias("inv"), F.lit(1).cast("bigint").alias("cust"))
    return _counts(every, invoices, customers).groupBy("invoice_date").agg(
        F.sum("inv").alias("invoices"),
        F.sum("n").alias("lines"),
        F.sum("q").alias("quantity"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("double").alias("revenue"),
        F.sum("cust").alias("customers"),
    )


def customer_metrics_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregate per customer of uncancelled lines (update mode)."""
    s = lines.where(~contains_upper_c("invoice") & F.col("customer_id").isNotNull()).select(
        "customer_id", F.to_date("invoice_ts").alias("invoice_date"), "invoice", line_value().alias("value")
    )
    zero = F.lit(0).cast("bigint")
    every = s.select("customer_id", "invoice_date", F.lit(1).cast("bigint").alias("n"),
                     F.col("value").cast("decimal(38,6)").alias("v"), zero.alias("days"), zero.alias("inv"))
    days = s.dropDuplicates(["customer_id", "invoice_date"]).select(
        "customer_id", "invoice_date", zero.alias("n"), F.lit(None).cast("decimal(38,6)").alias("v"),
        F.lit(1).cast("bigint").alias("days"), zero.alias("inv"))
    invoices = s.dropDuplicates(["customer_id", "invoice"]).select(
        "customer_id", "invoice_date", zero.alias("n"), F.lit(None).cast("decimal(38,6)").alias("v"),
        zero.alias("days"), F.lit(1).cast("bigint").alias("inv"))
    return _counts(every, days, invoices).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_date"),
        F.sum("days").alias("purchase_days"),
        F.sum("inv").alias("invoices"),
        F.sum("n").alias("lines"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("double").alias("total_spent"),
    )


def review_decisions_state(reviews: DataFrame) -> DataFrame:
    """Streaming latest decision per merge pair (update mode)."""
    return (
        decided_reviews(reviews)
        .groupBy("description", "proposed_label")
        .agg(F.max(F.struct("reviewed_at", "review_id", "decision", "reviewer")).alias("last"), F.count(F.lit(1)).alias("reviews"))
        .select(
            "description",
            "proposed_label",
            F.col("last.decision").alias("decision"),
            F.col("last.reviewer").alias("reviewer"),
            F.col("last.reviewed_at").alias("reviewed_at"),
            F.col("last.review_id").alias("review_id"),
            "reviews",
        )
    )


def run_daily_revenue(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-date sales table at `table_path` current from a stream of invoice lines."""
    table = SnapshotTable(stream.sparkSession, table_path, ["invoice_date"])
    return _start_upserts(daily_revenue_state(stream), table, checkpoint, available_now)


def run_customer_metrics(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-customer metrics table current from a stream of invoice lines."""
    table = SnapshotTable(stream.sparkSession, table_path, ["customer_id"])
    return _start_upserts(customer_metrics_state(stream), table, checkpoint, available_now)


def run_review_decisions(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the current decision per merge pair from a stream of reviews."""
    table = SnapshotTable(stream.sparkSession, table_path, ["description", "proposed_label"])
    return _start_upserts(review_decisions_state(stream), table, checkpoint, available_now)


def run_clean_lines(stream: DataFrame, dictionary: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every streamed line, cleaned with a fixed dictionary, to a Parquet table exactly once.

    `dictionary` is a resolve_descriptions table built once over the full
    line table; each micro-batch joins it as a static side.
    """
    cleaned = apply_resolution(normalize_lines(stream), dictionary)
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_path)


def read_daily_revenue(spark: SparkSession, table_path: str) -> DataFrame | None:
    t = SnapshotTable(spark, table_path, ["invoice_date"]).read()
    return None if t is None else t.select("invoice_date", "invoices", "lines", "quantity", "revenue", "customers")


def read_customer_metrics(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Per-customer table with recency measured from the latest date seen so far."""
    t = SnapshotTable(spark, table_path, ["customer_id"]).read()
    if t is None:
        return None
    anchor = t.agg(F.max("last_date").alias("anchor_date"))
    return t.crossJoin(F.broadcast(anchor)).select(
        "customer_id",
        "last_date",
        F.datediff("anchor_date", "last_date").cast("int").alias("recency_days"),
        "purchase_days",
        "invoices",
        "lines",
        "total_spent",
    )


def read_review_decisions(spark: SparkSession, table_path: str) -> DataFrame | None:
    t = SnapshotTable(spark, table_path, ["description", "proposed_label"]).read()
    return None if t is None else t.select(
        "description", "proposed_label", "decision", "reviewer", "reviewed_at", "review_id", "reviews"
    )
