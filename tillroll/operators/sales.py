"""Sales reports over invoice lines: geography, days, hours, invoices, products.

Each report is one grouped aggregation (partial aggregation before the
shuffle), so its cost is one pass over the lines and a shuffle of at most
one row per group and map task.  Money is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import contains_upper_c, normalize_code, strip_outer
from tillroll.operators.normalize import exact_sum, line_value, month_start, uncancelled
from tillroll.operators.rfm import scoring_lines


def revenue_by_country_month(lines: DataFrame) -> DataFrame:
    """Lines, invoices, units, revenue and customers per country and month of uncancelled sales."""
    return (
        uncancelled(lines)
        .select(
            strip_outer("country").alias("country"),
            month_start("invoice_ts").alias("month"),
            "invoice",
            "quantity",
            "customer_id",
            line_value().alias("value"),
        )
        .groupBy("country", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoice").alias("invoices"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            exact_sum(F.col("value")).alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Invoices, lines, units, revenue and customers per calendar day of uncancelled sales."""
    return (
        uncancelled(lines)
        .select(F.to_date("invoice_ts").alias("invoice_date"), "invoice", "quantity", "customer_id", line_value().alias("value"))
        .groupBy("invoice_date")
        .agg(
            F.count_distinct("invoice").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            exact_sum(F.col("value")).alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def sales_by_hour(lines: DataFrame) -> DataFrame:
    """Invoices, lines and revenue per hour of the day."""
    return (
        uncancelled(lines)
        .select(F.hour("invoice_ts").cast("int").alias("hour"), "invoice", line_value().alias("value"))
        .groupBy("hour")
        .agg(
            F.count_distinct("invoice").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum(F.col("value")).alias("revenue"),
        )
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per invoice (stripped): first time, customer, country, lines, units, value."""
    return (
        lines.select(
            strip_outer("invoice").alias("invoice"),
            "invoice_ts",
            "customer_id",
            strip_outer("country").alias("country"),
            "quantity",
            line_value().alias("value"),
        )
        .groupBy("invoice")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.min("customer_id").alias("customer_id"),
            F.min("country").alias("country"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            exact_sum(F.col("value")).alias("value"),
        )
        .withColumn("is_cancelled", contains_upper_c("invoice"))
    )


def cancellation_rates_by_country(lines: DataFrame) -> DataFrame:
    """Share of each country's invoices, lines and value that is cancelled."""
    cancelled = contains_upper_c("invoice")
    value = line_value()
    return (
        lines.select(strip_outer("country").alias("country"), "invoice", cancelled.alias("c"), value.alias("value"))
        .groupBy("country")
        .agg(
            F.count_distinct("invoice").alias("invoices"),
            F.count_distinct(F.when(F.col("c"), F.col("invoice"))).alias("cancelled_invoices"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("c"), F.lit(1))).alias("cancelled_lines"),
            exact_sum(F.when(~F.col("c"), F.col("value"))).alias("sold_value"),
            F.coalesce(-F.sum(F.when(F.col("c"), F.col("value"))), F.lit(0)).cast("double").alias("cancelled_value"),
        )
        .withColumn("cancel_share", F.col("cancelled_lines") / F.col("lines"))
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Units sold and cancelled per product code, with the cancellation rate."""
    cancelled = contains_upper_c("invoice")
    return (
        lines.select(normalize_code("stock_code").alias("stock_code"), "quantity", cancelled.alias("c"))
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(~F.col("c") & (F.col("quantity") > 0), F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold"),
            F.coalesce(-F.sum(F.when(F.col("c"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("cancelled"),
        )
        .where((F.col("sold") > 0) | (F.col("cancelled") != 0))
        .withColumn("cancel_rate", F.when(F.col("sold") != 0, F.col("cancelled") / F.col("sold")))
    )


def top_products_per_country(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k product codes with the highest revenue in each country.

    Revenue is aggregated to one row per (country, code) first; the ranking
    window then runs over that small table, partitioned by country.
    """
    per_code = (
        uncancelled(lines)
        .select(strip_outer("country").alias("country"), normalize_code("stock_code").alias("stock_code"), line_value().alias("value"))
        .groupBy("country", "stock_code")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("revenue_exact"))
    )
    w = Window.partitionBy("country").orderBy(F.col("revenue_exact").desc(), F.col("stock_code").asc())
    return (
        per_code.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "stock_code", F.col("revenue_exact").cast("double").alias("revenue"))
    )


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Distinct buying customers and first-time customers per month."""
    src = scoring_lines(lines).select("customer_id", month_start("invoice_ts").alias("month"), line_value().alias("value"))
    monthly = src.groupBy("month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("value")).alias("revenue"),
    )
    first = src.groupBy("customer_id").agg(F.min("month").alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    return monthly.join(first, "month", "left").select(
        "month", "active_customers", F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers"), "lines", "revenue"
    )


def approx_customer_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact lines per country and month."""
    return (
        scoring_lines(lines)
        .select(strip_outer("country").alias("country"), month_start("invoice_ts").alias("month"), "customer_id")
        .groupBy("country", "month")
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_price_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per product code from a bounded-size sketch per group."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        lines.where(F.col("price").isNotNull())
        .select(normalize_code("stock_code").alias("stock_code"), "price")
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("stock_code", "lines", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def segment_country_revenue(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers, lines and revenue per RFM segment and country of the scoring lines."""
    src = scoring_lines(lines).select(
        "customer_id", strip_outer("country").alias("country"), line_value().alias("value")
    )
    return (
        src.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "country")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum(F.col("value")).alias("revenue"),
        )
    )
