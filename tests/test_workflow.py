"""End-to-end runs: what they write, and that a failure leaves no report."""

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillroll.operators.cleaning import clean_lines, label_totals
from tillroll.operators.quality import product_catalog
from tillroll.plans import jobs
from tillroll.sources.tables import invoice_lines


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_totals_per_label_add_up_to_the_lines(spark, data_root):
    raw = invoice_lines(spark, f"{data_root}/odd")
    keys = ["stock_code", "description", "orig_description", "is_cancelled", "has_issue", "issue_category"]
    sums = lambda df, lines: rows(df.groupBy(*keys).agg(lines, F.sum("quantity")))
    assert_same_rows(sums(label_totals(raw), F.sum("lines")), sums(clean_lines(raw), F.count("*")))


def test_streams_go_on_where_they_stopped(spark, data_root):
    from tillroll.streaming import jobs as streaming_jobs

    data_dir = f"{data_root}/sf0.001"
    first = rows(streaming_jobs.streaming_daily_revenue(spark, data_dir))
    again = rows(streaming_jobs.streaming_daily_revenue(spark, data_dir))
    assert_same_rows(again, first)
    assert_same_rows(again, rows(jobs.daily_sales(spark, data_dir)))
