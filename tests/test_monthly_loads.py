"""Loading months one after another, against cleaning all lines so far anew for each month."""

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.monthly_loads import MonthlyTable, load_by_month
from tillroll.schema import RAW_LINE_SCHEMA
from tillroll.sources.tables import invoice_lines


def keyed(rows):
    return {r.invoice: (r.description, r.has_issue, r.issue_category) for r in rows}


def test_each_load_corrects_earlier_months(spark, data_root, tmp_path):
    lines = invoice_lines(spark, f"{data_root}/sf0.01").where("invoice_ts < '2022-04-01'")
    # Each line gets an invoice number of its own, so that it can be followed; the C of cancellations stays.
    lines = lines.withColumn("invoice", F.concat("invoice", F.lit("-"), F.monotonically_increasing_id().cast("string"))).checkpoint()
    report = load_by_month(lines, str(tmp_path)).collect()
    before, want = {}, []
    for month in (dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)):
        rows = clean_lines(lines.where(F.trunc("invoice_ts", "month") <= F.lit(month))).collect()
        after, codes = keyed(rows), {r.invoice: r.stock_code for r in rows}
        changed = [i for i in before if before[i] != after[i]]
        want.append((month, len(after) - len(before), len(changed), len({codes[i] for i in changed}), len(after)))
        before = after
    assert [tuple(r) for r in report] == want and sum(r.changed_lines for r in report)
    assert_same_rows([tuple(r) for r in MonthlyTable(spark, str(tmp_path)).read().collect()], [tuple(r) for r in rows])


def test_a_load_can_be_repeated(spark, tmp_path):
    # Made-up lines: in the second month another description outsells the first one.
    rows = [("1", "A1", "RED MUG", 5, dt.datetime(2023, 1, 5), 1.0, 1, "UK"), ("2", "B1", None, 5, dt.datetime(2023, 1, 6), 1.0, 1, "UK")]
    later = [("3", "a1", "RED MUG LARGE", 9, dt.datetime(2023, 2, 5), 1.0, 1, "UK")]
    table, january, february = MonthlyTable(spark, str(tmp_path)), dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert table.load(spark.createDataFrame(rows, RAW_LINE_SCHEMA), january, None) == (0, 0)
    for _ in range(2):
        assert table.load(spark.createDataFrame(later, RAW_LINE_SCHEMA), february, january) == (1, 1)
        assert {(r.invoice, r.description) for r in table.read().collect()} == {("1", "RED MUG LARGE"), ("2", None), ("3", "RED MUG LARGE")}
        assert table.read().count() == 3


def test_a_load_leaves_stored_lines_as_they_are(spark, tmp_path):
    # Made-up lines: the second month changes the description of the first.
    line = lambda invoice, text, n, month: [(invoice, "A1", text, n, dt.datetime(2023, month, 5), 1.0, 1, "UK")]
    table, january, february = MonthlyTable(spark, str(tmp_path)), dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    table.load(spark.createDataFrame(line("1", "RED MUG", 5, 1), RAW_LINE_SCHEMA), january, None)
    stored = set((tmp_path / "clean_lines").rglob("*.parquet"))
    assert table.load(spark.createDataFrame(line("2", "RED MUG LARGE", 9, 2), RAW_LINE_SCHEMA), february, january) == (1, 1)
    assert stored and stored <= set((tmp_path / "clean_lines").rglob("*.parquet"))
    assert {r.description for r in table.read().collect()} == {"RED MUG LARGE"} and table.read().count() == 2
