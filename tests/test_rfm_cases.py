"""RFM metrics, bins, segments and the out-of-range failure."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tillroll.config import FREQUENCY_BINS, MONETARY_BINS, RECENCY_BINS
from tillroll.functions.rules import bin_score, segment_of
from tillroll.operators import rfm
from tillroll.schema import RAW_LINE_SCHEMA


def ts(s):
    return dt.datetime.fromisoformat(s)


LINES = [
    ("1", 1, "2011-12-09 09:00:00", 2, 10.0),
    ("2", 1, "2011-12-09 15:00:00", 1, 5.0),
    ("3", 2, "2010-12-01 10:00:00", 1, 1000.0),
    ("C4", 2, "2011-12-20 10:00:00", -1, 1000.0),
    ("5", 3, "2011-11-08 10:00:00", 1, 1000.25),
    ("6", 4, "2011-11-09 10:00:00", 1000, 150.0),
    ("C7", 5, "2011-12-01 10:00:00", -1, 3.0),
    ("8", None, "2011-12-25 10:00:00", 1, 3.0),
]


def frame(spark, rows):
    data = [(inv, "100", "MUG", q, ts(t), p, c, "UK") for inv, c, t, q, p in rows]
    return spark.createDataFrame(data, RAW_LINE_SCHEMA)


def test_rfm_cases(spark):
    got = {r.customer_id: r for r in rfm.rfm_segments(frame(spark, LINES)).collect()}
    want = {
        1: (0, 1, 25.0, "411", "Recent Customers"),
        2: (373, 1, 1000.0, "111", "Worst Customers"),
        3: (31, 1, 1000.25, "312", "Infrequent Shoppers"),
        4: (30, 1, 150000.0, "414", "Big Spenders"),
    }
    assert set(got) == set(want)
    for c, (rec, days, spent, code, seg) in want.items():
        r = got[c]
        assert (r.recency_days, r.purchase_days, r.total_spent, r.rfm_score, r.segment) == (rec, days, spent, code, seg)


def test_segments_attach_to_all_lines(spark):
    raw = frame(spark, LINES)
    from tillroll.operators.cleaning import clean_lines

    out = {r.invoice: r.segment for r in rfm.attach_segments(clean_lines(raw), rfm.rfm_segments(raw)).collect()}
    assert out["C4"] == "Worst Customers"
    assert out["C7"] is None and out["8"] is None
    assert len(out) == len(LINES)


@pytest.mark.parametrize(
    "bins,cases",
    [
        (RECENCY_BINS, [(0, 4), (30, 4), (31, 3), (90, 3), (91, 2), (360, 2), (361, 1), (800, 1), (801, None)]),
        (FREQUENCY_BINS, [(1, 1), (3, 1), (4, 2), (8, 2), (9, 3), (35, 3), (36, 4), (300, 4), (301, None)]),
        (MONETARY_BINS, [(-0.5, 1), (1000, 1), (1000.25, 2), (10000, 2), (10000.25, 3), (100000, 3),
                         (100000.25, 4), (1000000, 4), (-1, None), (1000000.25, None)]),
    ],
)
def test_bin_edges(spark, bins, cases):
    df = spark.createDataFrame([(float(v),) for v, _ in cases], "v double")
    got = [r[0] for r in df.select(bin_score(F.col("v"), bins)).collect()]
    assert got == [s for _, s in cases]


def test_all_64_combinations(spark):
    combos = list(itertools.product(range(1, 5), repeat=3))
    df = spark.createDataFrame(combos, "r int, f int, m int")
    segs = [r[0] for r in df.select(segment_of(F.col("r"), F.col("f"), F.col("m"))).collect()]
    counts = {s: segs.count(s) for s in set(segs)}
    assert counts == {
        "Best Customers": 1, "Big Spenders": 15, "Frequent Shoppers": 12, "Recent Customers": 9,
        "Worst Customers": 1, "Small Spenders": 8, "Infrequent Shoppers": 6, "Lost Customers": 4,
        "Average Customers": 7, "Bad Customers": 1,
    }
    assert segs[combos.index((2, 2, 2))] == "Bad Customers"


def test_out_of_range_fails_scoring(spark):
    rows = LINES + [("9", 9, "2011-12-01 10:00:00", 100000, 20.0)]
    raw = frame(spark, rows)
    with pytest.raises(Exception, match="outside every scoring bin"):
        rfm.rfm_segments(raw).collect()
    with pytest.raises(Exception, match="outside every scoring bin"):
        rfm.rfm_segments(raw).count()
    bad = rfm.out_of_range(rfm.customer_metrics(raw)).collect()
    assert [(r.customer_id, r.metric, r.value) for r in bad] == [(9, "monetary", 2000000.0)]
    nulls = {r.customer_id: r.segment for r in rfm.rfm_segments(raw, out_of_range_mode="null").collect()}
    assert nulls[9] is None and nulls[1] == "Recent Customers"
