"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """`docs` columns and `label` of at most `max_docs` labelled documents, always the same ones.

    `labels` has `doc_id` and the label column; null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_docs)
    # At most max_docs ids and labels, so the broadcast is bounded.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
