"""Tables and files that a job keeps in the folder shared by all machines.

Intermediate results are written as Parquet and read back, so a lost executor
costs only the tasks it was running, never the steps before them.
"""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir


class Scratch:
    """Tables of one run of a job.

    `keep` tables are removed when the `with` block ends, or earlier by `drop`;
    `result` tables stay, because the DataFrame handed to the caller reads them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        # With its scheme, so that files written without Spark land on the file system that Spark uses.
        shared, _ = self._located(shared_dir(spark))
        self.root = f"{shared}/tillroll-corpus/{job}-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(f"{self.root}/steps")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back; a name may be used again, and `drop` removes its last table."""
        self.paths[name] = f"{self.root}/steps/{name}-{uuid.uuid4().hex}"
        return self._written(df, self.paths[name])

    def drop(self, name: str) -> None:
        self._remove(self.paths.pop(name))

    def result(self, df: DataFrame) -> DataFrame:
        return self._written(df, f"{self.root}/result-{uuid.uuid4().hex}")

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _located(self, path: str) -> tuple[str, JavaObject]:
        """A path with its scheme, and the file system that it is on."""
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(context._jsc.hadoopConfiguration())
        return files.makeQualified(target).toString(), files

    def _remove(self, path: str) -> None:
        _, files = self._located(path)
        files.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a URI or by an absolute local path."""
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))


def small_table(spark: SparkSession, names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """A table of a few literal rows, whose size the optimizer knows and so can broadcast."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
