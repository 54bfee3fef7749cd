"""Cancellations, missing prices and baskets, against plain versions that go through the lines one by one."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillroll.config import OUTER_WHITESPACE
from tillroll.operators.baskets import products_bought_together
from tillroll.operators.cancellations import match_cancellations
from tillroll.operators.prices import repair_missing_prices
from tillroll.schema import RAW_LINE_SCHEMA
from tillroll.sources.tables import invoice_lines

SCALES = ["sf0.01", "odd"]


def code_of(line):
    return line.stock_code.strip(OUTER_WHITESPACE).upper()


def made_up_lines(spark, rows):
    """Invented lines (invoice, code, quantity, minute, price, customer)."""
    at = lambda minute: dt.datetime(2023, 1, 1) + dt.timedelta(minutes=minute)
    return spark.createDataFrame([(i, c, "MUG", q, at(m), p, who, "UK") for i, c, q, m, p, who in rows], RAW_LINE_SCHEMA)


def stack_matches(lines):
    """Units taken back from a stack of single units."""
    groups = defaultdict(list)
    for line in lines:
        if line.customer_id is not None:
            groups[line.customer_id, code_of(line), line.invoice.strip(OUTER_WHITESPACE)].append(line)
    events = defaultdict(list)
    for (customer, code, invoice), members in groups.items():
        units, cancels = sum(m.quantity for m in members), "C" in invoice
        if units and cancels == (units < 0):
            events[customer, code].append((min(m.invoice_ts for m in members), cancels, invoice, abs(units)))
    taken = defaultdict(int)
    for key, found in events.items():
        stack = []
        for _, cancels, invoice, units in sorted(found):
            if not cancels:
                stack += [invoice] * units
                continue
            for _ in range(units):
                taken[(*key, invoice, stack.pop() if stack else None)] += 1
    return [(*key, units) for key, units in taken.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_cancellations_equal_a_stack_of_units(spark, data_root, scale):
    lines = invoice_lines(spark, f"{data_root}/{scale}")
    want = stack_matches(lines.collect())
    assert want
    assert_same_rows([tuple(r) for r in match_cancellations(lines).collect()], want)


def test_cancellations_take_the_last_purchase_first(spark):
    rows = [("1", "a", 5, 0, 1.0, 7), ("2", "A ", 3, 1, 1.0, 7), ("C3", "A", -4, 2, 1.0, 7), ("4", "A", 1, 2, 1.0, 7), ("C5", "A", -9, 3, 1.0, 7), ("C6", "B", -1, 0, 1.0, None)]
    got = [tuple(r) for r in match_cancellations(made_up_lines(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(7, "A", "C3", "4", 1), (7, "A", "C3", "2", 3), (7, "A", "C5", "1", 5), (7, "A", "C5", None, 4)], key=str)
    assert match_cancellations(made_up_lines(spark, rows).limit(0)).count() == 0


def filled_prices(lines):
    """Each missing price looked up among all lines of its code."""
    known = defaultdict(list)
    for line in lines:
        if line.price is not None and line.price > 0:
            known[code_of(line)].append((line.invoice_ts, line.price))
    out = []
    for line in lines:
        price, found = line.price, known[code_of(line)]
        if price is None and found:
            before = [at for at, _ in found if at <= line.invoice_ts]
            at = max(before) if before else min(at for at, _ in found)
            price = min(p for when, p in found if when == at)
        out.append((*line[:5], price, *line[6:], line.price is None and price is not None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_prices_equal_a_search_per_line(spark, data_root, scale):
    lines = invoice_lines(spark, f"{data_root}/{scale}").where("price is null or stock_code < '3'")
    # Few prices are missing in the tables, so more are left out here.
    lines = lines.withColumn("price", F.when(F.xxhash64("invoice", "stock_code") % 5 != 0, F.col("price")))
    repaired = repair_missing_prices(lines)
    want = filled_prices(lines.where("price is null").collect() + lines.where("price is not null").collect())
    assert sum(row[-1] for row in want) > 10
    assert_same_rows([tuple(r) for r in repaired.collect()], want)
    assert not repair_missing_prices(repaired.drop("price_repaired")).where("price_repaired").count()


def test_price_ties_and_order(spark):
    day = 24 * 60
    rows = [("1", "a", 1, 0, 9.0, 1), ("2", "A", 1, 5, 4.0, 1), ("3", "A", 1, 5, 3.0, 1), ("4", "A", 1, 5, None, 1), ("5", "A", 1, 4 * day, None, 1), ("6", "A", 1, 5 * day, 8.0, 1)]
    rows += [("7", "B", 1, 0, None, 1), ("8", "B", 1, 3 * day, 2.0, 1), ("9", "B", 1, 3 * day + 1, 1.0, 1), ("10", "D", 1, 0, None, 1), ("11", "D", 1, 0, 0.0, 1), ("12", "D", 1, 0, -5.0, 1)]
    got = {r.invoice: (r.price, r.price_repaired) for r in repair_missing_prices(made_up_lines(spark, rows)).collect()}
    assert (got["4"], got["5"], got["7"], got["10"]) == ((3.0, True), (3.0, True), (2.0, True), (None, False))
    assert (got["11"], got["12"]) == ((0.0, False), (-5.0, False)) and len(got) == len(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_pairs_equal_a_count_of_all_pairs(spark, data_root, scale):
    lines = invoice_lines(spark, f"{data_root}/{scale}")
    baskets = defaultdict(set)
    for line in lines.collect():
        if "C" not in line.invoice and line.quantity > 0:
            baskets[line.invoice.strip(OUTER_WHITESPACE)].add(code_of(line))
    holding, together, n = defaultdict(int), defaultdict(int), len(baskets)
    for codes in baskets.values():
        for code in codes:
            holding[code] += 1
        for pair in combinations(sorted(codes), 2):
            together[pair] += 1
    want = [
        (a, b, k, k / n, k / holding[a], k / holding[b], k / holding[a] / (holding[b] / n))
        for (a, b), k in together.items() if 100 * k >= n
    ]
    assert want
    assert_same_rows([tuple(r) for r in products_bought_together(lines).collect()], want)
