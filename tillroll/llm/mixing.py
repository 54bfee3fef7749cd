"""Mixing sources to target weights by entropy balancing.

Each source gets a token target. Among all document rates between 0 and
`max_copies` that meet the targets, the chosen ones stay closest in relative
entropy to using every document once. By convex duality they have the form

    rate = U / (1 + (U - 1) * exp(-tilt * size / mean size)),   U = max_copies

with one tilt per source, found by Newton steps. Each step is one aggregation
over the (source, size) histogram, which is far smaller than the corpus. Rates
are then rounded to whole copies so that the errors cancel within a source.

Everything is built from DataFrame functions, and sums are exact (decimals and
integers), so reruns agree however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch
from tillroll.llm.words import word_count

MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
#: Newton steps end when every source is this close to its target. If any is not after MAX_STEPS, the mix fails.
TOLERANCE = 1e-5
MAX_STEPS = 200
#: Rates are rounded in blocks of about so many documents of one source.
BLOCK_DOCS = 2000
#: Fixed-point unit of a rate.
UNIT = 1 << 20


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add `target` to one row per source (`source`, `source_size`).

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight. No target exceeds `max_copies` times its source;
    what is cut off is shared out again among the others.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Fill all sources to a common level per unit of weight: those with the least room per weight are full first.
    room = F.col("source_size") * F.lit(float(max_copies))
    by_room = Window.orderBy("room_per_weight", F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        weighted.withColumn("room", room)
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards))
    )
    open_level = F.min(F.when(F.col("room_per_weight") > F.col("level"), F.struct("room_per_weight", "level"))).over(everything)
    level = F.coalesce(open_level["level"], F.lit(0.0))
    return levels.withColumn("target", F.least("room", F.col("weight") * level)).select("source", "source_size", "n_docs", "target")


def _rate(tilt: Column, size: Column, mean: Column, max_copies: int) -> Column:
    return F.lit(float(max_copies)) / (1 + (max_copies - 1) * F.exp(-F.greatest(F.lit(-600.0), F.least(F.lit(600.0), tilt * size / mean))))


def balance(sized: DataFrame, targets: DataFrame, tmp: Scratch, max_copies: int = MAX_COPIES) -> DataFrame:
    """Tilt per source: rows of `targets` with `mean` and `tilt` added.

    A source whose target is all its room has no finite tilt; its tilt is null
    and its rate `max_copies`.
    """
    histogram = tmp.keep(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "histogram")
    full = F.col("target") >= F.col("source_size") * float(max_copies) * (1 - 1e-12)
    state = tmp.keep(
        targets.withColumn("mean", F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1e-9)))
        .withColumn("tilt", F.when(~full, F.lit(0.0)))
        .withColumns({"low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"), "off": F.lit(None).cast("double")}),
        "tilts-0",
    )
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), max_copies)
    words = F.col("n") * F.col("size")
    exact = lambda c: F.sum(c.cast("decimal(38,9)")).cast("double")
    for step in range(1, MAX_STEPS + 1):
        sums = (
            histogram.join(state.where("tilt is not null").select(F.col("source").alias("of"), "tilt", "mean"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                exact(words * rate).alias("reached"),
                exact(words * F.col("size") / F.col("mean") * rate * (1 - rate / max_copies)).alias("slope"),
            )
        )
        miss = F.col("reached") - F.col("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        # A Newton step of at most 8, or half-way between known bounds if it leaves them.
        newton = F.col("tilt") - F.greatest(F.lit(-8.0), F.least(F.lit(8.0), miss / F.greatest("slope", F.lit(1e-12))))
        inside = (newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.coalesce("high", F.lit(float("inf"))))
        moved = (
            state.drop("off").join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("off", F.abs(miss) / F.col("target"))
            .withColumns({"low": low, "high": high, "newton": newton})
            .withColumn("tilt", F.when(F.col("off").isNull() | (F.col("off") < TOLERANCE), F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2))
        )
        state = tmp.keep(moved.select(*state.columns), f"tilts-{step}")
        if not (state.agg(F.max("off")).first()[0] or 0) >= TOLERANCE:
            break
    else:
        raise RuntimeError(f"some sources are still off their targets after {MAX_STEPS} steps")
    return state.select("source", "source_size", "n_docs", "target", "mean", "tilt")


def _round_rates(rated: DataFrame) -> DataFrame:
    """Whole copies for rates: running totals of a source's rates are rounded, longest documents of a block first."""
    block = Window.partitionBy("source", "block").orderBy(F.col("size").desc(), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rated.groupBy("source", "block").agg(F.sum("rate").alias("sum"))
        .select(F.col("source").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    )
    whole = lambda c: F.floor((c + UNIT // 2) / F.lit(float(UNIT)))
    return (
        rated.withColumn("upto", F.sum("rate").over(block))
        .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        .withColumn("upto", F.col("upto") + F.col("base"))
        .withColumn("copies", whole(F.col("upto")) - whole(F.col("upto") - F.col("rate")))
        .drop("of", "at", "base", "upto", "rate", "block")
    )


def _mend(taken: DataFrame, max_copies: int) -> DataFrame:
    """Add or take away one copy of one document per source, where that brings the source nearer to its target."""
    rest = taken.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("rest")).withColumnRenamed("source", "of")
    wanted = F.col("size") - F.abs("rest")
    can = F.when(F.col("rest") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)
    better = (F.col("size") > 0) & (F.abs(wanted) < F.abs("rest"))
    best = (
        taken.join(rest, F.col("source").eqNullSafe(F.col("of"))).where(can & better)
        .groupBy("of").agg(F.min(F.struct(F.abs(wanted).alias("gap"), "doc_id", "rest")).alias("best"))
        .select("of", F.col("best.doc_id").alias("mended"), F.signum("best.rest").cast("long").alias("change"))
    )
    change = F.when(F.col("doc_id") == F.col("mended"), F.col("change")).otherwise(0)
    return taken.join(best, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("copies", F.col("copies") + change).drop("of", "mended", "change")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of every document that bring the sources to their target sizes.

    `docs` needs `doc_id`, `text` and `source`; other columns are ignored.
    Returns `doc_id`, `source`, `size` (words), `source_size`, `target` and
    `copies` (0 to `max_copies`), one row per input row. A null source is a
    source of its own. Documents without words (null or empty text) count
    nothing towards a target and are kept once. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with Scratch(spark, "mixing") as tmp:
        sized = tmp.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
        sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        tilts = balance(sized, tmp.keep(source_targets(sources, weights, max_copies), "targets"), tmp, max_copies)
        rate = F.when(F.col("size") == 0, F.lit(1.0)).otherwise(F.coalesce(_rate(F.col("tilt"), F.col("size"), F.col("mean"), max_copies), F.lit(float(max_copies))))
        rated = (
            sized.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / BLOCK_DOCS)))
            .withColumn("rate", F.round(rate * UNIT).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "block", "rate")
        )
        taken = tmp.keep(_round_rates(rated), "rounded")
        taken = tmp.keep(_mend(taken, max_copies), "mended")
        return tmp.result(_mend(taken, max_copies).select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The rows of `docs`, each repeated as often as the mix takes it (not at all for 0 copies).

    Most documents may change, so texts are always shuffled once, to their
    number of copies; joining by hash leaves them unsorted.
    """
    copies = mix(docs, weights, max_copies).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    mixed = rows.join(copies.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id")))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
