"""How customers develop from month to month: segment changes and cohorts.

Both reports start from one row per customer and month with purchases, which a
single pass over the lines gives. What a customer looked like at the end of any
month follows from running totals over these few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SCORING, ScoringRules
from tillroll.operators.normalize import line_value, month_start
from tillroll.operators.rfm import score_customers, scoring_lines
from tillroll.session import shared_dir


def customer_months(lines: DataFrame) -> DataFrame:
    """Rows (customer_id, month, last_date, purchase_days, spent) for each customer and month with scoring lines.

    Checkpointed, as every report reads it several times.
    """
    shared_dir(lines.sparkSession)
    days = scoring_lines(lines).select("customer_id", month_start("invoice_ts").alias("month"), F.to_date("invoice_ts").alias("day"), line_value().alias("value"))
    return (
        days.groupBy("customer_id", "month")
        .agg(F.max("day").alias("last_date"), F.count_distinct("day").alias("purchase_days"), F.coalesce(F.sum("value"), F.lit(0)).alias("spent"))
        .checkpoint()
    )


def calendar(monthly: DataFrame) -> DataFrame:
    """Rows (month, anchor_date) from the first to the last month: the latest purchase date up to the end of each month."""
    seen = monthly.groupBy("month").agg(F.max("last_date").alias("last_date"))
    span = seen.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low is not null")
    months = span.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    # One row per calendar month, so one task can order them all.
    return months.join(seen, "month", "left").select("month", F.max("last_date").over(Window.orderBy("month")).alias("anchor_date"))


def segment_migration(lines: DataFrame, rules: ScoringRules = DEFAULT_SCORING) -> DataFrame:
    """Customers by month, segment of the month before and segment of the month, each as scored at the end of its month.

    `from_segment` is null for customers who are new in the month. Fails if any
    month has a metric outside every scoring bin.
    """
    monthly = customer_months(lines)
    months = F.broadcast(calendar(monthly))  # one row per calendar month
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    states = monthly.select(
        "customer_id", F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"), "last_date",
        F.sum("purchase_days").over(so_far).alias("purchase_days"), F.sum("spent").over(so_far).cast("double").alias("total_spent"),
    )
    last = F.broadcast(monthly.agg(F.add_months(F.max("month"), 1).alias("end")))
    covered = F.expr("sequence(since, add_months(coalesce(until, end), -1), interval 1 month)")
    metrics = states.crossJoin(last).withColumn("month", F.explode(covered)).join(months, "month").withColumn("recency_days", F.datediff("anchor_date", "last_date"))
    scored = score_customers(metrics, rules, keys=("customer_id", "month"))
    moves = scored.select("month", F.lag("segment").over(by_month).alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers and revenue of each cohort in each month since it began, months without purchases included.

    A customer's cohort is the month of the first purchase.
    """
    monthly = customer_months(lines)
    months = calendar(monthly).select("month")
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
    sizes = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active_customers").alias("cohort_customers"))
    # One row per pair of calendar months.
    grid = sizes.join(F.broadcast(months), F.col("month") >= F.col("cohort"))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_customers",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
    )
