"""Parsing export lines, quarantine reasons, the file audit and the CSV export round trip."""

import datetime as dt

from tillroll.config import CSV_HEADER
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.rfm import attach_segments, rfm_segments
from tillroll.sources import csv_lines

# Made-up export lines for the test, including deliberately broken records.
LINES = [
    (1, CSV_HEADER),
    (2, '1001,100A,"X 7"" FRAME, RED",2,2011-01-02 10:00:00,2.5,13085.0,United Kingdom'),
    (3, "1002,100A,RED MUG,1,2011-01-02 10:00:00,NA,,France\r"),
    (4, ""),
    (5, "1003,100A,RED, MUG,1,2011-01-02 10:00:00,1,1,UK"),
    (6, "1004,100A,RED MUG,x1,2011-01-02 10:00:00,1,1,UK"),
    (7, "1005,100A,RED MUG,1,02/01/2011 10:00,1,1,UK"),
    (8, "1006,100A,RED MUG,1,2011-01-02 10:00:00"),
    (9, CSV_HEADER + "\r"),
    (10, "1007,100A, padded ,3,2011-01-02 10:00:00,N/A,13085.5,UK"),
]


def frame(spark):
    return spark.createDataFrame([("f1.csv", n, t) for n, t in LINES], "file string, line_no bigint, text string")


def test_good_lines(spark):
    got = {r.line_no: r for r in csv_lines.ingest_invoice_csv(frame(spark)).collect()}
    assert sorted(got) == [2, 3]
    assert got[2].description == 'X 7" FRAME, RED'
    assert got[2].customer_id == 13085 and got[2].price == 2.5 and got[2].quantity == 2
    assert got[2].invoice_ts == dt.datetime(2011, 1, 2, 10, 0)
    assert got[3].price is None and got[3].customer_id is None and got[3].country == "France"


def test_quarantine_reasons(spark):
    bad = {r.line_no: r.reason for r in csv_lines.quarantine(csv_lines.parse_records(frame(spark))).collect()}
    assert bad == {5: "field_count", 6: "bad_quantity", 7: "bad_invoice_ts", 8: "field_count", 10: "bad_customer_id"}


def test_file_audit(spark):
    r = csv_lines.csv_file_audit(frame(spark)).first()
    assert (r.lines, r.headers, r.blanks, r.good, r.bad, r.crlf) == (10, 2, 1, 2, 5, 2)
    assert r.lines == r.headers + r.blanks + r.good + r.bad


def test_very_wide_lines_are_quarantined(spark):
    wide = [("f", 1, "," * 30_000), ("f", 2, '1,2,"' + "a," * 25_000 + '",1,2011-01-02 10:00:00,1,1,UK')]
    parsed = csv_lines.parse_records(spark.createDataFrame(wide, "file string, line_no bigint, text string"))
    assert [(r.line_no, r.reason) for r in csv_lines.quarantine(parsed).collect()] == [(1, "field_count")]
    assert len(csv_lines.good_lines(parsed).first().description) == 50_000
