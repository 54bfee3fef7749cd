"""Session and shared-folder helpers.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in `spark.checkpoint.dir`; that folder is shared by all
executors, so written tables survive the loss of any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillroll") -> SparkSession:
    """A session with adaptive execution on, for scripts and tests."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the session share.

    It is the one named by `spark.checkpoint.dir`, else the checkpoint folder
    set on the context, else a folder in the SQL warehouse, which executors
    must be able to write anyway. The context checkpoints there too.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tillroll"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    With a `data_dir` it is the same for each run of the job on that data, so a
    rerun replaces earlier outputs; without one it is new.
    """
    run = uuid.uuid4().hex if data_dir is None else uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex
    return f"{shared_dir(spark)}/tillroll/{job}/{run}"
