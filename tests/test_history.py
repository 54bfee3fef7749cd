"""Segments and cohorts by month, against scoring and counting every month by itself."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tests.test_rfm_cases import LINES, frame
from tillroll.operators.history import cohort_retention, segment_migration
from tillroll.operators.rfm import rfm_segments, scoring_lines
from tillroll.operators.sales import monthly_active_customers
from tillroll.sources.tables import invoice_lines


def months_between(first, last):
    return [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def moves_by_rescoring(lines):
    first, last = scoring_lines(lines).agg(F.min("invoice_ts"), F.max("invoice_ts")).first()
    before, want = {}, Counter()
    for month in months_between(first, last):
        end = F.add_months(F.lit(month), 1)
        now = {r.customer_id: r.segment for r in rfm_segments(lines.where(F.col("invoice_ts") < end)).collect()}
        want.update((month, before.get(customer), segment) for customer, segment in now.items())
        before = now
    return [(*move, n) for move, n in want.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_migration_equals_scoring_every_month(spark, data_root, scale):
    lines = invoice_lines(spark, f"{data_root}/{scale}")
    want = moves_by_rescoring(lines)
    assert any(row[1] and row[1] != row[2] for row in want)
    assert_same_rows([tuple(r) for r in segment_migration(lines).collect()], want)


def test_months_without_lines_count(spark):
    lines = frame(spark, [("1", 1, "2011-01-05 09:00:00", 1, 5.0), ("2", 2, "2011-04-30 23:59:00", 1, 5.0), ("3", 1, "2011-06-01 00:00:00", 1, 5.0)])
    want = moves_by_rescoring(lines)
    assert {row[0].month for row in want} == {1, 2, 3, 4, 5, 6}
    assert_same_rows([tuple(r) for r in segment_migration(lines).collect()], want)
    assert segment_migration(lines.limit(0)).count() == 0


def test_migration_fails_if_any_month_is_out_of_range(spark):
    # A return brings the spend back into range later, but not in the month itself.
    rows = LINES + [("9", 9, "2011-10-01 10:00:00", 100_000, 20.0), ("10", 9, "2011-12-01 10:00:00", -100_000, 19.0)]
    rfm_segments(frame(spark, rows)).collect()
    with pytest.raises(Exception, match="outside every scoring bin"):
        segment_migration(frame(spark, rows)).collect()


def test_cohorts_equal_plain_counts(spark, data_root):
    lines = invoice_lines(spark, f"{data_root}/sf0.01")
    bought = {}
    for line in scoring_lines(lines).collect():
        bought.setdefault(line.customer_id, set()).add(line.invoice_ts.date().replace(day=1))
    last = max(max(months) for months in bought.values())
    size, active = Counter(min(months) for months in bought.values()), Counter((min(months), m) for months in bought.values() for m in months)
    want = [(c, m, i, n, active[c, m], active[c, m] / n) for c, n in size.items() for i, m in enumerate(months_between(c, last))]
    got = cohort_retention(lines).collect()
    assert_same_rows([tuple(r)[:-1] for r in got], want)
    by_month = monthly_active_customers(lines).select("month", "active_customers", "revenue").collect()
    totals = [(m, sum(r.active_customers for r in got if r.month == m), sum(r.revenue for r in got if r.month == m)) for m in {r.month for r in got}]
    assert_same_rows([t for t in totals if t[1]], [tuple(r) for r in by_month])
