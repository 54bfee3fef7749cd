"""Keep a cleaned table right while months of lines are loaded one after another.

What a description is repaired to depends on all lines of its product code, so
a new month can change earlier lines. The table's folder keeps, for each load,
the label dictionary with its repaired descriptions and whether the load changed
them. A load adds its own lines and, beside them, the earlier lines that it
corrects. Lines already stored are not written again: a reader takes the newest
version of each, so a load writes as much as it adds and changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CLEANING, CleaningRules
from tillroll.operators.cleaning import apply_resolution
from tillroll.operators.labels import label_weights, repair_weights, resolved_labels
from tillroll.operators.normalize import month_start, normalize_lines
from tillroll.schema import CLEAN_LINE_COLUMNS, CLEAN_LINE_SCHEMA

_LABEL = ["stock_code", "description"]
_RESULTS = ["final_description", "has_issue", "issue_category"]
_OLD = "struct<final_description:string,has_issue:boolean,issue_category:string>"
_LABELS = "stock_code string, description string, weight bigint, lines bigint, earlier_lines bigint, final_description string, has_issue boolean, issue_category string, changed boolean"
_REPORT = "month date, new_lines bigint, changed_lines bigint, changed_codes bigint, total_lines bigint"


class MonthlyTable:
    """A cleaned table under `folder` to which months are added in order.

    A load that failed can be repeated: it starts from the dictionary of the
    month before and replaces what it has written.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_CLEANING):
        self.spark, self.rules = spark, rules
        self.lines_path, self.labels_path = f"{folder}/clean_lines", f"{folder}/labels"

    def read(self) -> DataFrame:
        """The cleaned lines of all months loaded so far, each in its newest version."""
        stored = self._stored()
        # A load corrects all earlier lines of a label, so older versions of them no longer count.
        newest = stored.where("corrected").groupBy("stock_code", "label").agg(F.max("load").alias("newest"))
        outdated = (stored.stock_code == newest.stock_code) & (stored.label == newest.label) & (stored.load < newest.newest)
        return stored.join(newest, outdated, "left_anti").select(*CLEAN_LINE_COLUMNS)

    def _stored(self) -> DataFrame:
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CLEAN_LINE_SCHEMA)}, label string, load date, corrected boolean"
        return self.spark.read.schema(schema).parquet(self.lines_path)

    def _write(self, norm: DataFrame, labels: DataFrame, month: dt.date, corrected: bool) -> None:
        """Clean normalised lines and store them with the `label` by which later loads find them."""
        cleaned = apply_resolution(norm, labels.select(*_LABEL, *_RESULTS), self.rules, with_label=True)
        cleaned.write.mode("overwrite").parquet(f"{self.lines_path}/load={month}/corrected={str(corrected).lower()}")

    def _labels(self, month: dt.date) -> DataFrame:
        return self.spark.read.schema(_LABELS).parquet(f"{self.labels_path}/{month}")

    def load(self, lines: DataFrame, month: dt.date, previous: dt.date | None) -> tuple[int, int]:
        """Add the raw `lines` of `month`; `previous` is the month loaded before it.

        Returns how many earlier lines got another description or issue tag,
        and how many product codes they have.
        """
        new = normalize_lines(lines, self.rules)
        self._write_labels(new, month, previous)
        after = self._labels(month)
        self._write(new, after, month, corrected=False)
        if previous is None:
            return 0, 0
        changed = after.where("changed")
        earlier = self._stored().where((F.col("load") < F.lit(month)) & ~F.col("corrected")).drop("description", "has_issue", "issue_category")
        affected = earlier.withColumnRenamed("label", "description").join(changed.select(*_LABEL), _LABEL, "left_semi")
        self._write(affected, changed, month, corrected=True)
        return tuple(changed.agg(F.coalesce(F.sum("earlier_lines"), F.lit(0)), F.count_distinct("stock_code")).first())

    def _write_labels(self, new: DataFrame, month: dt.date, previous: dt.date | None) -> None:
        """Store the dictionary of all lines so far; labels whose results differ from those before `month` lie apart."""
        weights = label_weights(new).withColumns({"earlier_lines": F.lit(0).cast("bigint"), "old": F.lit(None).cast(_OLD)})
        if previous is not None:
            before = self._labels(previous).select(*_LABEL, "weight", "lines", F.col("lines").alias("earlier_lines"), F.struct(*_RESULTS).alias("old"))
            sums = [F.sum(c).alias(c) for c in ("weight", "lines", "earlier_lines")]
            weights = before.unionByName(weights).groupBy(*_LABEL).agg(*sums, F.max("old").alias("old"))
        weights = weights.checkpoint()
        resolved = resolved_labels(repair_weights(weights.drop("earlier_lines", "old"), self.rules), self.rules)
        changed = F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.struct(*_RESULTS))
        labels = weights.join(resolved, _LABEL).withColumn("changed", changed).drop("old")
        labels.write.mode("overwrite").partitionBy("changed").parquet(f"{self.labels_path}/{month}")


def load_by_month(lines: DataFrame, folder: str, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Load raw `lines` month by month into a new cleaned table under `folder`, and report each load.

    Returns one row per month: `new_lines`, `changed_lines` of earlier months and
    their `changed_codes`, and `total_lines` after the load. The lines are first
    split by month, so that each load reads only its own.
    """
    spark = lines.sparkSession
    incoming = f"{folder}/incoming"
    lines.withColumn("month", month_start("invoice_ts")).write.mode("overwrite").partitionBy("month").parquet(incoming)
    split = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in lines.schema)}, month date").parquet(incoming)
    table, report, previous, total = MonthlyTable(spark, folder, rules), [], None, 0
    for month, count in sorted(split.groupBy("month").count().collect()):  # one row per month
        changed_lines, changed_codes = table.load(split.where(F.col("month") == F.lit(month)).drop("month"), month, previous)
        previous, total = month, total + count
        report.append((month, count, changed_lines, changed_codes, total))
    return spark.createDataFrame(report, _REPORT)
