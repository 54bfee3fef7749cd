"""Complete ingested CSV lines from other lines of the same product code.

Lines that lack nothing pass through. The others are joined to one description
per code and to one price per code and time. Both tables are stored first:
joined as they come, they would be spread by code already, and Spark could not
split a code that is on very many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_upper_case, normalize_code, strip_outer
from tillroll.operators.prices import missing_price_fills
from tillroll.session import shared_dir

#: A line without one of these is incomplete.
REQUIRED = ("description", "quantity", "invoice_ts", "price", "customer_id")


def product_titles(lines: DataFrame) -> DataFrame:
    """The upper-case description with the highest summed quantity of each code (code, title); ties go to the smallest."""
    labels = lines.select("code", strip_outer("description").alias("label"), "quantity").where(F.col("code").isNotNull() & is_upper_case("label"))
    weights = labels.groupBy("code", "label").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("weight"))
    return weights.groupBy("code").agg(F.min(F.struct((-F.col("weight")).alias("behind"), "label"))["label"].alias("title"))


def latest_prices(lines: DataFrame) -> DataFrame:
    """The last positive price of each code (code, fill); of several at that time the smallest."""
    priced = lines.where("code is not null and invoice_ts is not null and price > 0")
    return priced.groupBy("code").agg((-F.max(F.struct("invoice_ts", (-F.col("price")).alias("below")))["below"]).alias("fill"))


def complete_lines(lines: DataFrame) -> DataFrame:
    """All lines with missing descriptions and prices filled where their code has any, and flags.

    Adds `description_filled`, `price_filled` and `is_incomplete`. A line without
    a time takes the last price of its code. Lines without a code are not filled.
    """
    shared_dir(lines.sparkSession)
    keyed = lines.withColumn("code", normalize_code("stock_code"))
    titles = product_titles(keyed).checkpoint()
    timed = missing_price_fills(keyed.select("code", "invoice_ts", "price"))
    untimed = latest_prices(keyed).select("code", F.lit(None).cast("timestamp_ntz").alias("invoice_ts"), "fill")
    fills = timed.unionByName(untimed).withColumnsRenamed({"code": "priced_code", "invoice_ts": "at"}).checkpoint()

    lacking = F.col("description").isNull() | F.col("price").isNull()
    filled = (
        keyed.where(lacking)
        .join(titles, "code", "left")
        .join(fills, (F.col("code") == F.col("priced_code")) & F.col("invoice_ts").eqNullSafe(F.col("at")), "left")
        .withColumns({
            "description_filled": F.col("description").isNull() & F.col("title").isNotNull(),
            "price_filled": F.col("price").isNull() & F.col("fill").isNotNull(),
        })
        .withColumns({"description": F.coalesce("description", "title"), "price": F.coalesce("price", "fill")})
    )
    whole = keyed.where(~lacking).withColumns({"description_filled": F.lit(False), "price_filled": F.lit(False)})
    columns = [*lines.columns, "description_filled", "price_filled"]
    incomplete = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    return whole.select(columns).unionByName(filled.select(columns)).withColumn("is_incomplete", incomplete)
