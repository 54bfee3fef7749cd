"""Description repair: settle product codes that carry several descriptions.

The repair works on the label dictionary, one row per (stock code, label)
with its net quantity, never on the lines themselves.  The dictionary is the
aggregate of the lines, so all the repair logic (two winner passes,
placeholder folding, note tagging) runs on a table whose size is bounded by
the distinct labels, and the lines are joined to the result exactly once.

Winners are chosen by aggregation rather than by a window, so a code with
very many labels is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CLEANING, CleaningRules
from tillroll.functions.rules import issue_category
from tillroll.functions.text import is_upper_case, normalize_code
from tillroll.operators.normalize import normalized_description
from tillroll.session import shared_dir


def excluded_winner(code: Column, label: Column, rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """True for labels that may never win their code."""
    cond = F.lit(False)
    for lab, only_code in rules.exclusions:
        hit = label == F.lit(lab)
        if only_code is not None:
            hit = hit & (code == F.lit(only_code))
        cond = cond | hit
    return cond


def label_weights(lines: DataFrame) -> DataFrame:
    """Net quantity and line count per (stock_code, description); null labels are skipped."""
    return (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("weight"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def raw_label_weights(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """`label_weights` of raw lines. They are summed as they are written first, so each spelling is normalised once."""
    written = label_weights(raw)
    spelled = written.select(
        normalize_code("stock_code", rules.whitespace).alias("stock_code"), normalized_description("description", rules).alias("description"), "weight", "lines"
    )
    return spelled.groupBy("stock_code", "description").agg(F.sum("weight").alias("weight"), F.sum("lines").alias("lines"))


def code_summary(weights: DataFrame, label: str = "description", rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Per stock code: number of labels, top weight and winner.

    The winner is the smallest label among the top-weight ones left after the
    exclusions; when every top-weight label is excluded the code has no
    winner (no runner-up is promoted).  One aggregation: the minimum of
    (-weight, excluded, label) orders by weight first, then prefers kept
    labels, then the smallest label.
    """
    code, lab, w = F.col("stock_code"), F.col(label), F.col("weight")
    best = F.min(F.struct((-w).alias("neg_weight"), excluded_winner(code, lab, rules).alias("excluded"), lab.alias("label")))
    return (
        weights.groupBy("stock_code")
        .agg(F.count(F.lit(1)).cast("int").alias("n_labels"), F.max(w).alias("top_weight"), best.alias("best"))
        .select(
            "stock_code",
            "n_labels",
            "top_weight",
            F.when(~F.col("best.excluded"), F.col("best.label")).alias("winner"),
        )
    )


def top_labels(weights: DataFrame, summary: DataFrame, label: str = "description", rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Labels that share the top weight of a code of two or more labels and may win it."""
    conflicting = summary.where(F.col("n_labels") >= 2).drop("n_labels")
    return weights.join(conflicting, "stock_code").where(
        (F.col("weight") == F.col("top_weight")) & ~excluded_winner(F.col("stock_code"), F.col(label), rules)
    )


def tied_winners(weights: DataFrame, summary: DataFrame, label: str = "description", rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Codes of two or more labels whose top weight is shared by two or more kept labels."""
    return (
        top_labels(weights, summary, label, rules)
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).cast("int").alias("n_labels"))
        .where(F.col("n_labels") >= 2)
    )


@dataclass
class Repair:
    """Intermediate tables of the two-pass repair, all dictionary-sized."""

    weights: DataFrame  # stock_code, description, weight, lines (all codes)
    first: DataFrame  # code summary of the first pass
    pass1: DataFrame  # stock_code, description, weight, lines, pass1_label
    reweighed: DataFrame  # stock_code, pass1_label, weight
    second: DataFrame  # code summary of the second pass
    notes: DataFrame  # description, has_issue, issue_category


def repair_labels(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> Repair:
    """Run both repair passes on the label dictionary of normalised lines.

    The dictionary is checkpointed to the shared folder: every pass reads it
    several times, and without the checkpoint each read would rescan the lines.
    """
    shared_dir(lines.sparkSession)
    return repair_weights(label_weights(lines).checkpoint(), rules)


def repair_weights(weights: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> Repair:
    """Run both repair passes on a stored label dictionary."""
    first = code_summary(weights, rules=rules)

    # Pass 1: placeholders of conflicting codes with a winner become the winner.
    first_winners = first.where((F.col("n_labels") >= 2) & F.col("winner").isNotNull()).select(
        "stock_code", F.col("winner").alias("first_winner")
    )
    is_placeholder = F.col("description").contains(rules.placeholder)
    pass1 = (
        weights.join(first_winners, "stock_code", "left")
        .withColumn(
            "pass1_label",
            F.when(is_placeholder & F.col("first_winner").isNotNull(), F.col("first_winner")).otherwise(F.col("description")),
        )
        .drop("first_winner")
    )

    reweighed = pass1.groupBy("stock_code", "pass1_label").agg(F.sum("weight").cast("bigint").alias("weight"))
    second = code_summary(reweighed, label="pass1_label", rules=rules)

    # Notes: labels of codes still conflicting after pass 1 that are not upper case.
    still = second.where(F.col("n_labels") >= 2).select("stock_code")
    notes = (
        reweighed.join(still, "stock_code", "left_semi")
        .where(~is_upper_case(F.col("pass1_label")))
        .select(F.col("pass1_label").alias("description"))
        .distinct()
        .select(
            "description",
            F.lit(True).alias("has_issue"),
            issue_category(F.col("description"), rules.issue_rules).alias("issue_category"),
        )
    )
    return Repair(weights, first, pass1, reweighed, second, notes)


def override_label(code: Column, label: Column, rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """Apply the fixed labels of codes such as 84968B, even over a null label."""
    out = label
    for fixed_code, fixed_label in rules.overrides:
        out = F.when(code == F.lit(fixed_code), F.lit(fixed_label)).otherwise(out)
    return out


def resolve_descriptions(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING, repair: Repair | None = None) -> DataFrame:
    """Per normalised (stock_code, description): final description and issue tag.

    Codes with one label are included, so notes seen elsewhere are tagged on
    them too.
    """
    return resolved_labels(repair or repair_labels(lines, rules), rules)


def resolved_labels(rep: Repair, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """The result of `resolve_descriptions` from the repair's tables."""
    second_winners = rep.second.where((F.col("n_labels") >= 2) & F.col("winner").isNotNull()).select(
        "stock_code", F.col("winner").alias("second_winner")
    )
    notes = rep.notes.withColumnRenamed("description", "pass1_label")
    return (
        rep.pass1.join(second_winners, "stock_code", "left")
        .join(notes, "pass1_label", "left")
        .select(
            "stock_code",
            "description",
            override_label(F.col("stock_code"), F.coalesce(F.col("second_winner"), F.col("pass1_label")), rules).alias(
                "final_description"
            ),
            F.coalesce(F.col("has_issue"), F.lit(False)).alias("has_issue"),
            F.col("issue_category"),
        )
    )


def label_dictionary(lines: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Labels of every code that carries two or more descriptions, with weights."""
    weights = weights or label_weights(lines)
    counts = weights.groupBy("stock_code").agg(F.count(F.lit(1)).cast("int").alias("n_labels")).where(F.col("n_labels") >= 2)
    return weights.join(counts, "stock_code").select(
        "stock_code", "description", F.col("weight").alias("net_quantity"), "lines", "n_labels"
    )


def placeholder_repairs(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Placeholder labels and the first-pass winner that replaces them."""
    rep = repair_labels(lines, rules)
    winners = rep.first.where((F.col("n_labels") >= 2) & F.col("winner").isNotNull()).select("stock_code", "winner")
    return (
        rep.weights.where(F.col("description").contains(rules.placeholder))
        .join(winners, "stock_code")
        .select("stock_code", "description", "winner", F.col("lines").cast("bigint"))
    )


def canonical_labels(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """The label each code still conflicting after pass 1 ends with."""
    rep = repair_labels(lines, rules)
    return rep.second.where((F.col("n_labels") >= 2) & F.col("winner").isNotNull()).select(
        "stock_code",
        F.col("winner").alias("canonical_label"),
        F.col("top_weight").cast("bigint").alias("weight"),
        (F.col("n_labels") - 1).cast("int").alias("replaced_labels"),
    )


def label_repair_violations(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING, repair: Repair | None = None) -> DataFrame:
    """Codes where the repair is ambiguous: tied winners or several placeholders."""
    rep = repair or repair_labels(lines, rules)
    first_ties = tied_winners(rep.weights, rep.first, rules=rules).select(
        F.lit("first_pass_tie").alias("check_name"), "stock_code", "n_labels"
    )
    still = rep.second.where(F.col("n_labels") >= 2)
    second_ties = tied_winners(rep.reweighed, still, label="pass1_label", rules=rules).select(
        F.lit("second_pass_tie").alias("check_name"), "stock_code", "n_labels"
    )
    with_winner = rep.first.where((F.col("n_labels") >= 2) & F.col("winner").isNotNull()).select("stock_code")
    placeholders = (
        rep.weights.where(F.col("description").contains(rules.placeholder))
        .join(with_winner, "stock_code", "left_semi")
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).cast("int").alias("n_labels"))
        .where(F.col("n_labels") >= 2)
        .select(F.lit("several_placeholders").alias("check_name"), "stock_code", "n_labels")
    )
    return first_ties.unionByName(second_ties).unionByName(placeholders)


def issue_notes(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    return repair_labels(lines, rules).notes


def issue_counts(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    return issue_notes(lines, rules).groupBy("issue_category").agg(F.count(F.lit(1)).alias("notes"))
