"""Completing ingested lines, against a search through all lines of the code for each gap."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.frames import assert_same_rows
from tillroll.config import OUTER_WHITESPACE
from tillroll.operators.completion import complete_lines
from tillroll.sources.csv_lines import ingest_invoice_csv
from tillroll.sources.tables import invoice_csv

COLUMNS = "file string, line_no long, invoice string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, price double, customer_id long, country string"


def code_of(line):
    return None if line.stock_code is None else line.stock_code.strip(OUTER_WHITESPACE).upper()


def completed(lines):
    titles, prices = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for line in lines:
        code = code_of(line)
        if code is None:
            continue
        label = (line.description or "").strip(OUTER_WHITESPACE)
        if label.isupper():
            titles[code][label] += line.quantity or 0
        if line.invoice_ts and line.price and line.price > 0:
            prices[code].append((line.invoice_ts, line.price))
    out = []
    for line in lines:
        row, code = line.asDict(), code_of(line)
        if line.description is None and titles.get(code):
            row["description"] = min(titles[code], key=lambda label: (-titles[code][label], label))
        if line.price is None and prices.get(code):
            times = [at for at, _ in prices[code]]
            before = [at for at in times if line.invoice_ts is None or at <= line.invoice_ts]
            at = max(before) if before else min(times)
            row["price"] = min(p for when, p in prices[code] if when == at)
        filled = [line[c] is None and row[c] is not None for c in ("description", "price")]
        out.append((*row.values(), *filled, any(row[c] is None for c in ("description", "quantity", "invoice_ts", "price", "customer_id"))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gaps_are_filled_as_by_a_search(spark, data_root, scale):
    lines = ingest_invoice_csv(invoice_csv(spark, f"{data_root}/{scale}")).checkpoint()
    done = complete_lines(lines).checkpoint()
    want = completed(lines.collect())
    assert sum(row[10] for row in want)
    assert_same_rows([tuple(r) for r in done.collect()], want)
    again = complete_lines(done.select(*lines.columns))
    assert again.where("description_filled or price_filled").isEmpty()


def test_gaps_of_every_kind(spark):
    at = lambda day: dt.datetime(2023, 1, day)
    # Made-up lines.
    rows = [
        ("1", " a1", "RED MUG", 5, at(1), 2.0, 1), ("2", "A1", "BLUE MUG", 5, at(3), 4.0, 1), ("3", "A1", "BLUE MUG", None, at(3), 3.0, 1),
        ("4", "A1", "broken", 99, at(2), None, 1), ("5", "a1 ", None, 1, None, None, 1), ("6", None, None, 1, at(1), None, 1),
        ("7", "B1", "?", 1, at(1), -1.0, None), ("8", "B1", None, 1, at(1), None, 1),
    ]
    lines = spark.createDataFrame([("f", int(i), i, *rest, "UK") for i, *rest in rows], COLUMNS)
    got = {r.invoice: (r.description, r.price, r.description_filled, r.price_filled, r.is_incomplete) for r in complete_lines(lines).collect()}
    assert got["4"] == ("broken", 2.0, False, True, False) and got["5"] == ("BLUE MUG", 3.0, True, True, True)
    assert got["6"] == got["8"] == (None, None, False, False, True) and got["7"] == ("?", -1.0, False, False, True)
    assert len(got) == len(rows) and complete_lines(lines.limit(0)).isEmpty()


def test_a_code_on_most_lines_is_split(spark, split_hot_keys):
    # Made-up lines; nine in ten have the same code and no price.
    lines = spark.range(60_000).selectExpr(
        "'f' as file", "id as line_no", "cast(id as string) as invoice", "if(id % 10 = 0, cast(id % 500 as string), 'BAG') as stock_code", "'MUG' as description", "id as quantity",
        "timestamp_ntz '2023-01-01 00:00:00' as invoice_ts", "if(id % 10 = 0 or id = 1, 1.0D, null) as price", "id as customer_id", "uuid() as country",
    )
    split_hot_keys(complete_lines(lines.checkpoint()))
