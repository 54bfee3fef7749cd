"""Raw invoice lines to the 17-column cleaned table.

Plan shape: one scan of the lines feeds both the label dictionary (a partial
aggregation) and the final lookup join.  The dictionary side is small after
aggregation, so adaptive execution turns the join into a broadcast when its
measured size allows and keeps a shuffle join otherwise; skewed keys (one
carrier-bag code sits on a tenth of all lines) are split by the adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CLEANING, CleaningRules
from tillroll.operators.labels import label_repair_violations, override_label, repair_labels, resolve_descriptions
from tillroll.operators.normalize import line_value, month_start, normalize_lines
from tillroll.schema import CLEAN_LINE_COLUMNS


def apply_resolution(norm: DataFrame, resolved: DataFrame, rules: CleaningRules = DEFAULT_CLEANING, with_label: bool = False) -> DataFrame:
    """Join normalised lines to the resolved dictionary and add the quality flags.

    `with_label` adds the normalised description before its repair as `label`.
    """
    joined = norm.join(resolved, ["stock_code", "description"], "left")
    description = override_label(F.col("stock_code"), F.col("final_description"), rules)
    return joined.select(
        "invoice",
        "stock_code",
        description.alias("description"),
        "orig_description",
        "customer_id",
        "country",
        "quantity",
        "price",
        "invoice_ts",
        F.to_date("invoice_ts").alias("invoice_date"),
        F.date_format("invoice_ts", "HH:mm:ss").alias("invoice_time"),
        "is_cancelled",
        F.coalesce(F.col("has_issue"), F.lit(False)).alias("has_issue"),
        "issue_category",
        F.coalesce(F.col("quantity") <= 0, F.lit(False)).alias("is_nonpositive_qty"),
        description.isNull().alias("is_missing_description"),
        F.coalesce(F.col("price") < 0, F.lit(False)).alias("is_credit"),
        F.col("description").alias("label"),
    ).select(*CLEAN_LINE_COLUMNS, *(["label"] if with_label else []))


class AmbiguousRepair(ValueError):
    """Raised in strict mode when a code has tied winners or several placeholders."""


def clean_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING, strict: bool = False) -> DataFrame:
    """Cleaned lines with repaired descriptions, issue tags and flags; no row is dropped.

    Ties between top-weight labels go to the smallest label.  With
    `strict=True` any tie or code with several placeholders raises instead
    (one small aggregation over the label dictionary, run eagerly).
    """
    norm = normalize_lines(raw, rules)
    repair = repair_labels(norm, rules)
    if strict:
        problems = label_repair_violations(norm, rules, repair)
        if count := problems.count():
            listed = ", ".join(f"{r.check_name}:{r.stock_code}" for r in problems.limit(20).collect())
            raise AmbiguousRepair(f"ambiguous description repair of {count} codes, among them {listed}")
    return apply_resolution(norm, resolve_descriptions(norm, rules, repair), rules)


def label_totals(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Lines, units and value of the cleaned lines per month, code, original and final description, and cancellation.

    Lines are summed before they meet the resolved descriptions, so reports on
    labels join a table of labels, not all lines.
    """
    norm = normalize_lines(raw, rules)
    totals = norm.groupBy(month_start("invoice_ts").alias("month"), "stock_code", "description", "orig_description", "is_cancelled").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum(line_value()).alias("value")
    )
    joined = totals.join(resolve_descriptions(norm, rules), ["stock_code", "description"], "left")
    return joined.select(
        "month", "stock_code", override_label(F.col("stock_code"), F.col("final_description"), rules).alias("description"), "orig_description",
        "is_cancelled", F.coalesce("has_issue", F.lit(False)).alias("has_issue"), "issue_category", "lines", "quantity", "value",
    )
