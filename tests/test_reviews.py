"""Review decisions, conflicts, and resolving merge chains and cycles."""

import datetime as dt

from tillroll.operators import reviews, similarity
from tillroll.schema import RAW_LINE_SCHEMA, REVIEW_SCHEMA


def ts(minute):
    return dt.datetime(2023, 1, 1, 10, minute)


def review_frame(spark, rows):
    return spark.createDataFrame(
        [(i + 1, d, p, dec, who, ts(m)) for i, (d, p, dec, who, m) in enumerate(rows)], REVIEW_SCHEMA
    )


def test_latest_decision_wins(spark):
    rows = [
        ("a ", "b", "reject", "x", 1),
        ("a", "b", "accept", "y", 2),
        ("a", "b", None, "z", 3),
        ("b", "a", "defer", "x", 1),
        ("c", "d", "accept", "x", 5),
        ("c", "d", "reject", "y", 5),
    ]
    got = {(r.description, r.proposed_label): r for r in reviews.review_decisions(review_frame(spark, rows)).collect()}
    assert got[("a", "b")].decision == "accept" and got[("a", "b")].reviews == 2
    assert got[("b", "a")].decision == "defer"
    assert got[("c", "d")].decision == "reject" and got[("c", "d")].review_id == 6
    conflicts = {(r.description, r.proposed_label): list(r.decisions) for r in reviews.conflicting_reviews(review_frame(spark, rows)).collect()}
    assert conflicts == {("a", "b"): ["accept", "reject"], ("c", "d"): ["accept", "reject"]}


def test_chains_and_cycles(spark):
    rows = [
        ("a", "b", "accept", "x", 1),
        ("b", "c", "accept", "x", 1),
        ("c", "d", "accept", "x", 1),
        ("p", "q", "accept", "x", 1),
        ("q", "r", "accept", "x", 1),
        ("r", "p", "accept", "x", 1),
        ("s", "q", "accept", "x", 1),
        ("t", "t", "accept", "x", 1),
        ("u", "v", "reject", "x", 1),
        ("w", "x1", "accept", "x", 1),
        ("w", "x2", "accept", "x", 2),
    ]
    got = {r.label: (r.next_label, r.final_label, r.steps) for r in reviews.label_merge_targets(review_frame(spark, rows)).collect()}
    assert got == {
        "a": ("b", "d", 3),
        "b": ("c", "d", 2),
        "c": ("d", "d", 1),
        "p": ("q", "p", 0),
        "q": ("r", "p", 2),
        "r": ("p", "p", 1),
        "s": ("q", "p", 3),
        "w": ("x2", "x2", 1),
    }


def test_long_chain(spark):
    rows = [(f"l{i:03d}", f"l{i + 1:03d}", "accept", "x", 1) for i in range(100)]
    got = {r.label: (r.final_label, r.steps) for r in reviews.label_merge_targets(review_frame(spark, rows)).collect()}
    assert got["l000"] == ("l100", 100) and got["l099"] == ("l100", 1) and len(got) == 100


def test_apply_merges_is_idempotent(spark):
    rows = [("a", "b", "accept", "x", 1), ("b", "c", "accept", "x", 1), ("p", "q", "accept", "x", 1), ("q", "p", "accept", "x", 2)]
    targets = reviews.label_merge_targets(review_frame(spark, rows))
    t0 = dt.datetime(2023, 1, 1)
    lines = spark.createDataFrame(
        [(str(i), "1", d, 1, t0, 1.0, None, "UK") for i, d in enumerate([" a", "b", "c", None, "q", "zz"])], RAW_LINE_SCHEMA
    )
    once = reviews.apply_label_merges(lines, targets)
    got = {r.invoice: (r.description, r.merged) for r in once.collect()}
    assert got == {"0": ("c", True), "1": ("c", True), "2": ("c", False), "3": (None, False), "4": ("p", True), "5": ("zz", False)}
    twice = reviews.apply_label_merges(once.drop("merged"), targets)
    assert {r.invoice: r.description for r in twice.collect()} == {k: v[0] for k, v in got.items()}


def test_description_on_most_lines_is_split(spark, split_hot_keys):
    columns = {"description": "if(id % 10 < 9, null, concat('MUG ', id))", "invoice": "cast(id as string)", "quantity": "id"}
    lines = spark.range(0, 100_000, 1, 8).selectExpr(*[f"cast({columns.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in RAW_LINE_SCHEMA])
    targets = spark.createDataFrame([("MUG 9", "CUP")], "label string, final_label string").groupBy("label").agg({"final_label": "max"}).toDF("label", "final_label")
    merged = reviews.apply_label_merges(lines, targets)
    split_hot_keys(merged)
    assert merged.where("merged").count() == 1 and merged.count() == 100_000


def test_sheet_of_suggestions_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_KEYS", 4)
    notes = [f"coded {n:02}" for n in range(20)]  # made-up notes, each on one line more than the one before
    lines = spark.createDataFrame([("1", "1", note, 1, ts(0), 1.0, None, "UK") for n, note in enumerate(notes) for _ in range(n + 1)], RAW_LINE_SCHEMA)
    pairs = similarity.suggestion_pairs(lines.selectExpr("description as label"))
    sheet = reviews.merge_review_sheet(pairs, lines).orderBy("position").collect()
    assert [r.position for r in sheet] == list(range(1, pairs.count() + 1)) and sheet
    assert [(r.description, r.match) for r in sheet] == [(r.description, r.match) for r in sorted(sheet, key=lambda r: (-r.score, -r.lines, r.description, r.match))]
    assert all(r.lines == int(r.description[-2:]) + 1 for r in sheet)


def test_spellings_are_counted_before_they_are_normalised(spark):
    notes = ["wet", " wet", "wet\t", "No 3", "NO 3", None, ""]
    lines = spark.createDataFrame([("1", "1", note, 1, ts(0), 1.0, None, "UK") for note in notes], RAW_LINE_SCHEMA)
    counted = reviews.lines_by_description(lines)
    assert {r.description: r.lines for r in counted.collect()} == {"wet": 3, "NO 3": 2, None: 1, "": 1}
    plan = counted.where("description is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert "stock_code" not in plan and "invoice" not in plan  # the lines are not read again
