"""Ingest CSV export files as they arrive in a folder, each exactly once.

The file source records every file it has handed to a micro-batch in the
checkpoint, so a restarted query skips files already ingested.  Each file is
read whole (export files are batch-sized) so that line numbers are those of
the file; lines are then parsed exactly as the batch ingest does.  Good rows
and quarantined lines of micro-batch N are written to `batch_id=N`
sub-folders in overwrite mode, so re-running a batch after a crash replaces
its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.csv_lines import good_lines, parse_records, quarantine


def file_lines(files: DataFrame) -> DataFrame:
    """One row per physical line (file, line_no, text) of whole-file rows (file, value).

    A final line feed ends the last line rather than starting an empty one.
    """
    parts = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("file", F.posexplode(trimmed).alias("pos", "text")).select(
        "file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "text"
    )


def watch_exports(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream of export files in `folder` as (file, value) rows, one per file."""
    reader = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.csv")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file"), "value")


def run_csv_ingest(
    spark: SparkSession,
    folder: str,
    good_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    good_root, bad_root = good_path.rstrip("/"), quarantine_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A file is read by one task, but its lines are parsed by all.
        parsed = parse_records(file_lines(batch).repartition("file", "line_no")).persist()
        try:
            good_lines(parsed).write.mode("overwrite").parquet(f"{good_root}/batch_id={batch_id}")
            quarantine(parsed).write.mode("overwrite").parquet(f"{bad_root}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = watch_exports(spark, folder, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by the ingest, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
