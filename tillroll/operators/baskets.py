"""Products that are often bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_code, strip_outer
from tillroll.operators.normalize import uncancelled
from tillroll.session import shared_dir

#: A pair is frequent if at least one in so many baskets holds it.
ONE_IN = 100


def products_bought_together(lines: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Pairs of products that at least one in `one_in` invoices holds, with support, confidence and lift.

    A frequent pair consists of frequent products. So rare products are dropped
    before any pair is built, and the number of frequent ones is at most
    `one_in` times the mean number of products on an invoice.
    """
    shared_dir(lines.sparkSession)
    bought = uncancelled(lines).where("quantity > 0").select(strip_outer("invoice").alias("invoice"), normalize_code("stock_code").alias("code")).distinct().checkpoint()
    total = bought.agg(F.count_distinct("invoice").alias("total"))
    frequent = bought.groupBy("code").agg(F.count("*").alias("holding")).crossJoin(F.broadcast(total)).where(F.col("holding") * one_in >= F.col("total")).checkpoint()
    baskets = bought.join(frequent, "code", "left_semi").groupBy("invoice").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    others = baskets.select("codes", F.posexplode("codes").alias("at", "code_a")).select("code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b"))
    pairs = others.groupBy("code_a", "code_b").agg(F.count("*").alias("baskets"))
    a = frequent.select(F.col("code").alias("code_a"), F.col("holding").alias("holding_a"), "total")
    b = frequent.select(F.col("code").alias("code_b"), F.col("holding").alias("holding_b"))
    n = F.col("baskets")
    return pairs.join(a, "code_a").where(n * one_in >= F.col("total")).join(b, "code_b").select(
        "code_a", "code_b", "baskets", (n / F.col("total")).alias("support"), (n / F.col("holding_a")).alias("confidence_ab"),
        (n / F.col("holding_b")).alias("confidence_ba"), (n / F.col("holding_a") / (F.col("holding_b") / F.col("total"))).alias("lift"),
    )
