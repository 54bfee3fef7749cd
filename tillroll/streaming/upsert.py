"""A keyed table kept current by upserts from a streaming query.

Without a transactional table format, a keyed table is stored as
versioned Parquet snapshots: micro-batch N writes `v=N` as the previous
snapshot minus the updated keys plus the updated rows, and the table is the
newest complete snapshot.  Writing is idempotent per batch id, so when a
query restarts and re-runs its last uncommitted batch, that batch rewrites
the same snapshot from the same predecessor and no update is lost or
applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p, jvm

    def versions(self) -> list[int]:
        """Complete snapshot versions, oldest first."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:020d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete snapshot (older than `before` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(self._version_path(vs[-1]))

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write snapshot `batch_id`: rows of `updates` replace stored rows with the same key."""
        prev = self.read(before=batch_id)
        if prev is None:
            merged = updates
        else:
            kept = prev.join(updates.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(updates.select(*prev.columns))
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))
