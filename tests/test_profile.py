"""Profiling: quartiles, histograms, column profile, sampling and output names."""

from pyspark.sql import functions as F

from tillroll.functions.names import output_name
from tillroll.operators import profile


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "quantity long").withColumn("price", F.lit(None).cast("double"))
    r = {x.column_name: x for x in profile.describe_numeric(df, ("quantity", "price")).collect()}
    q = r["quantity"]
    assert (q["count"], q.min, q.q25, q.q50, q.q75, q.max) == (4, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert abs(q.std - 1.2909944487358056) < 1e-12
    p = r["price"]
    assert p["count"] == 0 and p.mean is None and p.q50 is None


def test_quartiles_across_many_partitions(spark):
    values = [(i % 97,) for i in range(5000)]
    df = spark.createDataFrame(values, "quantity long").repartition(13)
    import numpy as np

    want = np.quantile([v for (v,) in values], [0.25, 0.5, 0.75])
    got = profile.describe_numeric(df, ("quantity",)).first()
    assert [got.q25, got.q50, got.q75] == list(want)


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "x long")
    got = {r.bin: r.customers for r in profile.histogram(df, {"x": F.col("x")}).collect()}
    assert got == {**{i: 1 for i in range(1, 10)}, 10: 2}


def test_histogram_single_value_and_empty_bins(spark):
    df = spark.createDataFrame([(5,), (5,)], "x long")
    rows = profile.histogram(df, {"x": F.col("x")}).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r.customers for r in rows) == 2
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5


def test_column_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "a long, b string")
    got = [tuple(r) for r in profile.column_profile(df).collect()]
    assert got == [("a", 1, "bigint", 2, 2), ("b", 2, "string", 1, 2)]


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(1000).withColumn("dup", F.lit(1))
    a = profile.sample_rows(df, 200, seed=7).collect()
    b = profile.sample_rows(df, 200, seed=7).collect()
    assert len(a) == 200 and len({r.id for r in a}) == 200 and sorted(a) == sorted(b)
    assert profile.sample_rows(spark.range(5), 200).count() == 5


def test_sample_does_not_depend_on_file_splits(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.range(5000).repartition(3).write.option("parquet.block.size", "4096").parquet(path)
    samples = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(profile.sample_rows(spark.read.parquet(path), 50, 3, profile.file_row()).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_output_names():
    assert output_name("customers") == "Customers"
    assert output_name("top_sellers/week*2") == "Top Sellers Week 2"
