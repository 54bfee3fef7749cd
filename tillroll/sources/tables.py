"""Readers for the shop tables stored as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import CSV_LINE_SCHEMA, RAW_LINE_SCHEMA, REVIEW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, only its columns are kept (and pruned at the scan)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, schema) if schema is not None else df


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines", RAW_LINE_SCHEMA)


def branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "branch_lines", RAW_LINE_SCHEMA)


def invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_csv", CSV_LINE_SCHEMA)


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_reviews", REVIEW_SCHEMA)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files.

    A table that is a folder is watched for part files. The file source needs a
    folder, so for a table in a single file the data folder is watched, and only
    the file of exactly that name is picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    if status.isDirectory():
        return conform(reader.parquet(path), schema)
    return conform(reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir), schema)
