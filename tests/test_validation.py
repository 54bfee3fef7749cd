"""Checks that stop a run or report what is wrong: merge keys, strict cleaning, and the order of the review sheet."""

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillroll.config import OUTER_WHITESPACE
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import jobs
from tillroll.sources.tables import invoice_lines


def test_merges_of_the_workflow(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = {r.merge_name: r for r in jobs.merge_cardinality(spark, data_dir).collect()}
    several = jobs.label_dictionary(spark, data_dir).where("description like '%check%'").groupBy("stock_code").count().where("count > 1").count()
    customers = invoice_lines(spark, data_dir).groupBy("customer_id").count().where("customer_id is not null and count > 1").count()
    assert (rows["placeholders"].left_repeated, rows["placeholders"].valid) == (several, False) and several
    assert (rows["segments"].left_repeated, rows["segments"].right_repeated, rows["segments"].valid) == (customers, 0, True)
    assert rows["top_labels"].valid and rows["top_labels"].right_repeated and rows["scores"].valid


def test_review_sheet_lists_open_suggestions_in_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sheet = jobs.merge_review_sheet(spark, data_dir).collect()
    assert [r.position for r in sheet] == list(range(1, len(sheet) + 1))
    assert sheet == sorted(sheet, key=lambda r: (-r.score, -r.lines, r.description, r.match))
    assert_same_rows([(r.description, r.match, r.score) for r in sheet], [tuple(r) for r in jobs.unreviewed_suggestions(spark, data_dir).collect()])
    lines = {r.description: r["count"] for r in clean_lines(invoice_lines(spark, data_dir)).groupBy(F.trim("orig_description").alias("description")).count().collect()}
    assert all(r.lines == lines[r.description] for r in sheet if r.description in lines) and any(r.lines > 1 for r in sheet)


def test_merge_impact_adds_up_to_the_relabelled_lines(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    impact = {r.label: r for r in jobs.review_merge_impact(spark, data_dir).collect()}
    targets = {r.label: r.final_label for r in jobs.label_merge_targets(spark, data_dir).collect() if r.label != r.final_label}
    assert {label: r.final_label for label, r in impact.items()} == targets
    raw = [((r.description or "").strip(OUTER_WHITESPACE), (r.price or 0) * r.quantity) for r in invoice_lines(spark, data_dir).collect()]
    counts, revenue = {}, {}
    for label, value in raw:
        counts[label], revenue[label] = counts.get(label, 0) + 1, revenue.get(label, 0) + value
    for label, row in impact.items():
        assert row.lines == counts.get(label, 0) and row.final_label_lines == counts.get(row.final_label, 0)
        assert abs(row.revenue - revenue.get(label, 0)) < 0.01
    assert sum(r.lines for r in impact.values()) > 0
