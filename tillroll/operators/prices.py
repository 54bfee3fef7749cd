"""Fill missing unit prices from other lines of the same product code.

A missing price takes the last one before it in time, or else the first one
after it. Prices are first reduced to one per code and time. Each day of a code
is then searched by itself, and only the first and last price of a day are
compared with other days. So a code that is on very many lines is spread over
its days, and no task sees more than one day or one row per day of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_code

_BEFORE = (Window.unboundedPreceding, Window.currentRow)
_AFTER = (Window.currentRow, Window.unboundedFollowing)


def missing_price_fills(lines: DataFrame) -> DataFrame:
    """Rows (code, invoice_ts, fill) for each code and time at which a price is missing and can be filled.

    `lines` has `code`, `invoice_ts` and `price`; only positive prices are used,
    of several at the same time the smallest.
    """
    usable = F.when(F.col("price") > 0, F.col("price"))
    points = (
        lines.where("code is not null and invoice_ts is not null and (price is null or price > 0)")
        .groupBy("code", "invoice_ts")
        .agg(F.min(usable).alias("price"), F.max(F.col("price").isNull()).alias("missing"))
        .withColumn("day", F.to_date("invoice_ts"))
    )
    in_day = Window.partitionBy("code", "day").orderBy("invoice_ts")
    found = points.select(
        "code", "day", "invoice_ts", "missing",
        F.last("price", True).over(in_day.rowsBetween(*_BEFORE)).alias("earlier_that_day"),
        F.first("price", True).over(in_day.rowsBetween(*_AFTER)).alias("later_that_day"),
    )
    # The price of a day's last point as seen from later days, and of its first point as seen from earlier ones.
    days = found.groupBy("code", "day").agg(
        F.max_by("earlier_that_day", "invoice_ts").alias("last_price"), F.min_by("later_that_day", "invoice_ts").alias("first_price"), F.max("missing").alias("missing")
    )
    by_day = Window.partitionBy("code").orderBy("day")
    around = days.select(
        "code", "day", "missing",
        F.last("last_price", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first_price", True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    fill = F.coalesce("earlier_that_day", "earlier", "later_that_day", "later")
    return found.where("missing").join(around.where("missing").drop("missing"), ["code", "day"]).select("code", "invoice_ts", fill.alias("fill")).where("fill is not null")


def repair_missing_prices(lines: DataFrame) -> DataFrame:
    """All lines with missing prices filled where the product code has a positive price, and `price_repaired`.

    Lines that have a price pass through as they are; only the others are joined.
    """
    code: Column = normalize_code("stock_code")
    fills = missing_price_fills(lines.select(code.alias("code"), "invoice_ts", "price")).withColumnRenamed("invoice_ts", "at")
    missing = lines.where(F.col("price").isNull())
    filled = missing.join(fills, (code == F.col("code")) & (F.col("invoice_ts") == F.col("at")), "left")
    columns = [c for c in lines.columns if c != "price"]
    repaired = filled.select(*columns, F.col("fill").alias("price"), F.col("fill").isNotNull().alias("price_repaired"))
    kept = lines.where(F.col("price").isNotNull()).withColumn("price_repaired", F.lit(False))
    return kept.unionByName(repaired)
