"""Analysts' decisions on suggested label merges, and applying accepted merges.

Accepted merges form a graph in which every label has at most one outgoing
edge.  Final labels are found by pointer doubling: each round joins the
edge table with itself, so a chain of length L resolves in log2(L) rounds
of distributed joins; every round is checkpointed to the shared folder,
which keeps the plan (and the recomputation after a lost executor) short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_outer
from tillroll.operators.normalize import exact_sum, line_value, normalized_description
from tillroll.operators.ranking import numbered
from tillroll.session import shared_dir


def decided_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a decision, pair labels stripped of outer white space."""
    return reviews.where(F.col("decision").isNotNull()).select(
        "review_id",
        strip_outer("description").alias("description"),
        strip_outer("proposed_label").alias("proposed_label"),
        "decision",
        "reviewer",
        "reviewed_at",
    )


def _latest(*payload: str):
    """Aggregate picking the latest review by reviewed_at, ties by larger review_id."""
    return F.max(F.struct("reviewed_at", "review_id", *payload))


def review_decisions(reviews: DataFrame) -> DataFrame:
    """Current decision per (description, proposed_label): the latest decided review wins."""
    return (
        decided_reviews(reviews)
        .groupBy("description", "proposed_label")
        .agg(_latest("decision", "reviewer").alias("last"), F.count(F.lit(1)).alias("reviews"))
        .select(
            "description",
            "proposed_label",
            F.col("last.decision").alias("decision"),
            F.col("last.reviewer").alias("reviewer"),
            F.col("last.reviewed_at").alias("reviewed_at"),
            F.col("last.review_id").alias("review_id"),
            "reviews",
        )
    )


def conflicting_reviews(reviews: DataFrame) -> DataFrame:
    """Pairs whose reviewers' latest views differ in decision."""
    views = (
        decided_reviews(reviews)
        .groupBy("description", "proposed_label", "reviewer")
        .agg(_latest("decision").alias("last"))
        .select("description", "proposed_label", "reviewer", F.col("last.decision").alias("decision"))
    )
    return (
        views.groupBy("description", "proposed_label")
        .agg(F.count(F.lit(1)).alias("reviewers"), F.array_sort(F.collect_set("decision")).alias("decisions"))
        .where((F.col("reviewers") >= 2) & (F.size("decisions") >= 2))
    )


def merge_edges(decisions: DataFrame, accept: str = "accept") -> DataFrame:
    """One outgoing edge per label: its latest accepted merge to a different label."""
    return (
        decisions.where((F.col("decision") == accept) & (F.col("description") != F.col("proposed_label")))
        .groupBy(F.col("description").alias("label"))
        .agg(F.max(F.struct("reviewed_at", "review_id", "proposed_label")).alias("e"))
        .select("label", F.col("e.proposed_label").alias("next_label"))
    )


def _rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(n + 1)) + 1)


def resolve_merge_targets(edges: DataFrame) -> DataFrame:
    """Final label and steps for every label with an outgoing edge.

    Following edges ends at a label without an edge, or enters a cycle, whose
    smallest label is then final.  Phase one doubles (jump, smallest label
    seen) until every path has covered its cycle; phase two cuts the edges
    leaving final labels and doubles (root, depth) over the resulting forest.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    targets = edges.select(F.col("next_label").alias("label")).subtract(edges.select("label"))
    # Every node, terminals as self-loops.
    state = edges.select("label", F.col("next_label").alias("jump"), F.least("label", "next_label").alias("low")).unionByName(
        targets.select("label", F.col("label").alias("jump"), F.col("label").alias("low"))
    ).checkpoint()
    n = state.count()
    rounds = _rounds(n)
    for _ in range(rounds):
        nxt = state.select(F.col("label").alias("j"), F.col("jump").alias("jump2"), F.col("low").alias("low2"))
        state = (
            state.join(nxt, state["jump"] == nxt["j"])
            .select("label", F.col("jump2").alias("jump"), F.least("low", "low2").alias("low"))
            .checkpoint()
        )
    has_edge = edges.select(F.col("label").alias("x"), F.lit(True).alias("in_cycle"))
    lows = state.select(F.col("label").alias("x2"), F.col("low").alias("cycle_low"))
    roots = (
        state.join(has_edge, state["jump"] == has_edge["x"], "left")
        .join(lows, state["jump"] == lows["x2"], "left")
        .select("label", F.when(F.col("in_cycle"), F.col("cycle_low")).otherwise(F.col("jump")).alias("final_label"))
    )
    # Phase two: depth in the forest where final labels are roots.
    forest = (
        edges.join(roots, "label")
        .select(
            "label",
            "next_label",
            "final_label",
            F.when(F.col("label") == F.col("final_label"), F.col("label")).otherwise(F.col("next_label")).alias("up"),
            F.when(F.col("label") == F.col("final_label"), 0).otherwise(1).alias("depth"),
        )
        .checkpoint()
    )
    tops = targets.select("label", F.col("label").alias("up"), F.lit(0).alias("depth"))
    walk = forest.select("label", "up", "depth").unionByName(tops).checkpoint()
    for _ in range(rounds):
        nxt = walk.select(F.col("label").alias("u"), F.col("up").alias("up2"), F.col("depth").alias("depth2"))
        walk = (
            walk.join(nxt, walk["up"] == nxt["u"])
            .select("label", F.col("up2").alias("up"), (F.col("depth") + F.col("depth2")).alias("depth"))
            .checkpoint()
        )
        if walk.where(F.col("up") != F.col("label")).join(
            walk.select(F.col("label").alias("l2"), F.col("up").alias("u2")), F.col("up") == F.col("l2")
        ).where(F.col("u2") != F.col("up")).isEmpty():
            break
    return forest.select("label", "next_label", "final_label").join(walk.select("label", "depth"), "label").select(
        "label", "next_label", "final_label", F.col("depth").cast("int").alias("steps")
    )


def label_merge_targets(reviews: DataFrame) -> DataFrame:
    return resolve_merge_targets(merge_edges(review_decisions(reviews)))


def apply_label_merges(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Raw lines with descriptions replaced by the final label of accepted merges.

    The targets are checkpointed. Joined as they come, they would be spread by
    label already, and Spark could not split a label that is on very many lines.
    """
    t = targets.select(F.col("label").alias("__label"), F.col("final_label").alias("__final")).checkpoint()
    lines = raw.withColumn("__stripped", strip_outer("description"))
    joined = lines.join(t, lines["__stripped"] == t["__label"], "left")
    return joined.select(
        "invoice",
        "stock_code",
        F.coalesce(F.col("__final"), F.col("__stripped")).alias("description"),
        "quantity",
        "invoice_ts",
        "price",
        "customer_id",
        "country",
        F.col("__final").isNotNull().alias("merged"),
    )


def merge_impact(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Per merge that changes a label: lines and revenue it moves, and lines that carry the final label already."""
    carried = raw.groupBy(strip_outer("description").alias("carried")).agg(F.count("*").alias("lines"), exact_sum(line_value()).alias("revenue"))
    merges = targets.where(F.col("final_label") != F.col("label")).select("label", "final_label")
    final = carried.select(F.col("carried").alias("final_label"), F.col("lines").alias("final_label_lines"))
    return (
        merges.join(carried, F.col("label") == F.col("carried"), "left")
        .join(final, "final_label", "left")
        .select("label", "final_label", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "revenue", "final_label_lines")])
    )


def lines_by_description(raw: DataFrame) -> DataFrame:
    """Number of raw lines per normalised description.

    Lines are counted as they are written first, and the counts are stored: so
    each spelling is normalised once, and no later filter does it for each line.
    """
    shared_dir(raw.sparkSession)
    written = raw.groupBy("description").agg(F.count("*").alias("lines")).checkpoint()
    return written.groupBy(normalized_description("description").alias("description")).agg(F.sum("lines").alias("lines"))


def merge_review_sheet(suggestions: DataFrame, raw: DataFrame) -> DataFrame:
    """Open suggestions (description, match, score) in the order in which they are worth reviewing.

    The most similar ones come first, then those whose description is on the most lines.
    """
    sized = suggestions.join(lines_by_description(raw), "description", "left").select("description", "match", "score", F.coalesce("lines", F.lit(0)).alias("lines"))
    return numbered(sized, F.desc("score"), F.desc("lines"), F.asc("description"), F.asc("match"))
