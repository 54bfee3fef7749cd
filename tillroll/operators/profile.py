"""Profiling of a table: column profile, random sample, numeric summary, histograms.

Exact quartiles are computed without gathering a column on one task: the
distinct (value, count) pairs are range-partitioned across the cluster,
ranked inside each partition, and offset by the counts of the partitions
before them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def column_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, Spark SQL type, non-null count and total rows."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(
        f"'{f.name.replace(chr(39), chr(39) * 2)}', {i + 1}, '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {stack}) as (column_name, position, data_type, non_null)", "__rows as rows"
    ).select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.col("non_null").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


def file_row() -> Column:
    """Place of a row in the Parquet files that a DataFrame reads."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def sample_rows(df: DataFrame, n: int = 200, seed: int = 42, row_id: Column | None = None) -> DataFrame:
    """min(n, rows) rows drawn uniformly without replacement.

    The n rows with the smallest random keys are kept; Spark plans this as a
    per-partition top-n followed by a merge, so no partition sends more than n
    rows. With a `row_id` that tells all rows apart, such as `file_row()`, the key
    depends on it and the seed alone, and the same seed gives the same rows
    however the input is split. Without one the key depends on the partitions.
    """
    key = "__sample_key"
    drawn = F.rand(seed) if row_id is None else F.struct(F.xxhash64(F.lit(seed), row_id), row_id)
    return df.withColumn(key, drawn).orderBy(key).limit(n).drop(key)


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, value)").where(F.col("value").isNotNull())


def exact_quantiles(long: DataFrame, probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of `value` per `column_name`.

    Returns column_name, p, quantile.  The 0-based position is p × (n - 1);
    the result interpolates between the values at its floor and ceiling.
    """
    spark = long.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = (
        distinct.repartitionByRange(parts, "column_name", "value")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "local_end",
        F.sum("cnt").over(Window.partitionBy("pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)),
    )
    block = ranged.groupBy("pid", "column_name").agg(F.sum("cnt").alias("block"))
    offsets = block.withColumn(
        "offset",
        F.coalesce(
            F.sum("block").over(Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    totals = block.groupBy("column_name").agg(F.sum("block").alias("n"))
    ranked = local.join(F.broadcast(offsets.select("pid", "column_name", "offset")), ["pid", "column_name"]).select(
        "column_name", "value", (F.col("offset") + F.col("local_end") - F.col("cnt")).alias("start"), (F.col("offset") + F.col("local_end")).alias("end")
    )
    prob_df = spark.createDataFrame([(float(p),) for p in probs], "p double")
    targets = (
        totals.crossJoin(F.broadcast(prob_df))
        .withColumn("pos", F.col("p") * (F.col("n") - 1))
        .withColumn("lo", F.floor("pos"))
        .withColumn("hi", F.ceil("pos"))
    )
    picks = targets.select("column_name", "p", "pos", F.explode(F.array(F.col("lo"), F.col("hi"))).alias("rank")).distinct()
    found = F.broadcast(picks).join(
        ranked,
        (picks["column_name"] == ranked["column_name"]) & (ranked["start"] <= picks["rank"]) & (picks["rank"] < ranked["end"]),
    ).select(picks["column_name"], "p", "pos", "rank", "value")
    lo_v = found.alias("a")
    hi_v = found.alias("b")
    return (
        targets.alias("t")
        .join(lo_v, (F.col("t.column_name") == F.col("a.column_name")) & (F.col("t.p") == F.col("a.p")) & (F.col("a.rank") == F.col("t.lo")))
        .join(hi_v, (F.col("t.column_name") == F.col("b.column_name")) & (F.col("t.p") == F.col("b.p")) & (F.col("b.rank") == F.col("t.hi")))
        .select(
            F.col("t.column_name").alias("column_name"),
            F.col("t.p").alias("p"),
            (F.col("a.value") + (F.col("b.value") - F.col("a.value")) * (F.col("t.pos") - F.col("t.lo"))).alias("quantile"),
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] = ("quantity", "price", "customer_id")) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    spark = df.sparkSession
    long = _long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = (
        exact_quantiles(long, [0.25, 0.5, 0.75])
        .groupBy("column_name")
        .pivot("p", [0.25, 0.5, 0.75])
        .agg(F.first("quantile"))
        .toDF("column_name", "q25", "q50", "q75")
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, ord int")
    return (
        F.broadcast(names)
        .join(stats, "column_name", "left")
        .join(quart, "column_name", "left")
        .orderBy("ord")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def histogram(df: DataFrame, series: Mapping[str, Column], bins: int = 10) -> DataFrame:
    """Equal-width histograms of several series of one table.

    Per series the edges split [min, max] (widened by 0.5 each way when
    equal) into `bins` bins; bin i covers [edge i-1, edge i) and the last bin
    also holds the maximum.  Empty bins are listed with zero.
    """
    spark = df.sparkSession
    names = list(series)
    stack = ", ".join(f"'{n}', s{i}" for i, n in enumerate(names))
    long = (
        df.select(*[c.cast("double").alias(f"s{i}") for i, c in enumerate(series.values())])
        .selectExpr(f"stack({len(names)}, {stack}) as (series, x)")
        .where(F.col("x").isNotNull())
    )
    bounds = (
        long.groupBy("series")
        .agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
        .select(
            "series",
            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        )
    )

    def edge(i: Column | int) -> Column:
        i = F.lit(i) if isinstance(i, int) else i
        return F.when(i == bins, F.col("hi")).otherwise(F.col("lo") + i * ((F.col("hi") - F.col("lo")) / bins))

    bin_no = F.lit(1)
    for i in range(1, bins):
        bin_no = bin_no + F.when(F.col("x") >= edge(i), 1).otherwise(0)
    counts = (
        long.join(F.broadcast(bounds), "series")
        .select("series", bin_no.cast("int").alias("bin"))
        .groupBy("series", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = bounds.crossJoin(F.broadcast(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))).select(
        "series", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper")
    )
    return grid.join(counts, ["series", "bin"], "left").select(
        "series", "bin", "lower", "upper", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")
    )


def rfm_histograms(segments: DataFrame, bins: int = 10) -> DataFrame:
    """Histograms of each customer metric and score."""
    cols = ["recency_days", "purchase_days", "total_spent", "r_score", "f_score", "m_score"]
    return histogram(segments, {c: F.col(c) for c in cols}, bins)


def trimmed_histograms(segments: DataFrame, bins: int = 10, max_days: int = 50, max_spent: float = 10000) -> DataFrame:
    """Histograms of purchase days and spend after trimming the long tail; edges from kept customers."""
    series = {
        f"purchase_days_le_{max_days}": F.when(F.col("purchase_days") <= max_days, F.col("purchase_days")),
        f"total_spent_le_{int(max_spent)}": F.when(F.col("total_spent") <= max_spent, F.col("total_spent")),
    }
    return histogram(segments, series, bins)
