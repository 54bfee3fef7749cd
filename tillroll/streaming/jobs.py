"""Named streaming jobs over a data folder: run the stream to completion, return its table.

Each job has one folder for each data folder, under the session's shared
checkpoint folder: `checkpoint/` holds the query state and progress, `table/`
the result.  So a job that is called again takes up where it stopped, and reads
only files that are new since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.labels import resolve_descriptions
from tillroll.operators.normalize import normalize_lines
from tillroll.schema import RAW_LINE_SCHEMA, REVIEW_SCHEMA
from tillroll.session import job_dir
from tillroll.sources.tables import invoice_lines, stream_table
from tillroll.streaming import pipelines


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day sales totals maintained from a stream of invoice lines."""
    work = job_dir(spark, "streaming_daily_revenue", data_dir)
    stream = stream_table(spark, data_dir, "invoice_lines", RAW_LINE_SCHEMA)
    _finish(pipelines.run_daily_revenue(stream, f"{work}/table", f"{work}/checkpoint"))
    return pipelines.read_daily_revenue(spark, f"{work}/table")


def streaming_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer recency, frequency and spend maintained from a stream of invoice lines."""
    work = job_dir(spark, "streaming_customer_metrics", data_dir)
    stream = stream_table(spark, data_dir, "invoice_lines", RAW_LINE_SCHEMA)
    _finish(pipelines.run_customer_metrics(stream, f"{work}/table", f"{work}/checkpoint"))
    return pipelines.read_customer_metrics(spark, f"{work}/table")


def streaming_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision per merge pair, upserted from a stream of reviews."""
    work = job_dir(spark, "streaming_review_decisions", data_dir)
    stream = stream_table(spark, data_dir, "label_reviews", REVIEW_SCHEMA)
    _finish(pipelines.run_review_decisions(stream, f"{work}/table", f"{work}/checkpoint"))
    return pipelines.read_review_decisions(spark, f"{work}/table")


def streaming_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaned as they stream in, with a dictionary built once from the full table."""
    work = job_dir(spark, "streaming_clean_lines", data_dir)
    dictionary_path = f"{work}/dictionary"
    resolve_descriptions(normalize_lines(invoice_lines(spark, data_dir))).write.mode("overwrite").parquet(dictionary_path)
    dictionary = spark.read.parquet(dictionary_path)
    stream = stream_table(spark, data_dir, "invoice_lines", RAW_LINE_SCHEMA)
    _finish(pipelines.run_clean_lines(stream, dictionary, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")
