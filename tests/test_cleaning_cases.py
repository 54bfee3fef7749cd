"""Hand-derived cleaning cases: normalisation, two-pass repair, issue tags and flags."""

import datetime as dt

import pytest

from tillroll.operators import labels
from tillroll.operators.cleaning import AmbiguousRepair, clean_lines
from tillroll.schema import RAW_LINE_SCHEMA

TS = dt.datetime(2011, 1, 1, 10, 0)

# (invoice, stock_code, description, quantity, price) -> (description, category, flags)
CASES = [
    ("1001", "100a", " RED MUG ", 10, 2.5, "RED MUG", None, ""),
    ("1002", "100A", "check", -1, 0.0, "RED MUG", None, "Q"),
    ("1003", "100A", "damaged", -2, 0.0, "RED MUG", "Damaged", "Q"),
    ("C1004", "100A", "RED MUG", -3, 2.5, "RED MUG", None, "CQ"),
    ("1005", "100A", None, -4, 0.0, None, None, "QM"),
    ("1006", "200", "damaged", -1, 0.0, "damaged", "Damaged", "Q"),
    ("1007", "300", "lost", -1, 0.0, "lost", None, "Q"),
    ("1008", "400", "BLUE BAG", 5, 1.0, "BLUE BAG LARGE", None, ""),
    ("1009", "400", "BLUE BAG LARGE", 9, 1.0, "BLUE BAG LARGE", None, ""),
    ("1010", "400", "wrongly marked lost", -1, 0.0, "BLUE BAG LARGE", "Mix up", "Q"),
    ("1011", "400", "?", 0, 0.0, "BLUE BAG LARGE", "Unclassified", "Q"),
    ("1012", "500", "TEA TIN", 2, 1.0, "found", None, ""),
    ("1013", "500", "found", 50, 0.0, "found", "Unclassified", ""),
    ("1014", "600", "COVER 40x40cm", 3, 1.0, "COVER 40X40CM", None, ""),
    ("1015", "600", "COVER 40X40CM", 1, 1.0, "COVER 40X40CM", None, ""),
    ("1016", "700", "JAM POT", 10, 1.0, "JAM JAR", None, ""),
    ("1017", "700", "JAM JAR", 8, 1.0, "JAM JAR", None, ""),
    ("1018", "700", "check", -5, 0.0, "JAM JAR", None, "Q"),
    ("1019", "84968b", None, 1, 1.0, "SET OF 16 VINTAGE IVORY CUTLERY", None, ""),
    ("1020", "800", "Notebook", 1, -5.0, "NOtebook", None, "P"),
    ("1021", "35598C", "found", 4, 0.0, "PINK TREE", "Unclassified", ""),
    ("1022", "35598C", "PINK TREE", 4, 1.0, "PINK TREE", None, ""),
    ("1023", "900", "S/16 VINTAGE IVORY CUTLERY", 9, 1.0, "S/16 VINTAGE IVORY CUTLERY", None, ""),
    ("1024", "900", "FORK SET", 2, 1.0, "FORK SET", None, ""),
]


def lines(spark, rows):
    data = [(inv, code, desc, q, TS, p, 1, "UK") for inv, code, desc, q, p, *_ in rows]
    return spark.createDataFrame(data, RAW_LINE_SCHEMA)


def flags(r):
    return "".join(
        f for f, on in (("C", r.is_cancelled), ("Q", r.is_nonpositive_qty), ("M", r.is_missing_description), ("P", r.is_credit)) if on
    )


def test_cleaning_cases(spark):
    out = {r.invoice: r for r in clean_lines(lines(spark, CASES)).collect()}
    assert len(out) == len(CASES)
    for inv, code, desc, q, p, want_desc, want_cat, want_flags in CASES:
        r = out[inv]
        assert r.description == want_desc, inv
        assert r.issue_category == want_cat, inv
        assert r.has_issue == (want_cat is not None), inv
        assert flags(r) == want_flags, inv
        assert r.orig_description == (desc.strip() if desc else None), inv
        assert r.stock_code == code.upper()


def test_row_count_and_quantity_kept(spark):
    df = clean_lines(lines(spark, CASES))
    assert df.count() == len(CASES)
    assert df.groupBy().sum("quantity").first()[0] == sum(c[3] for c in CASES)


def test_unicode_white_space_is_stripped(spark):
    rows = [("1", " 100\t", "　RED MUG ", 1, 1.0, None, None, None)]
    r = clean_lines(lines(spark, rows)).first()
    assert (r.stock_code, r.description, r.orig_description) == ("100", "RED MUG", "RED MUG")


@pytest.mark.parametrize(
    "labels",
    [
        [("A", 5), ("B", 5)],
        [("B", 10), ("A", 8), ("check", -2)],
        [("A", 9), ("check", 1), ("check?", 2)],
    ],
)
def test_ties_take_smallest_label_or_raise_when_strict(spark, labels):
    rows = [(str(i), "X1", lab, q, 1.0, None, None, None) for i, (lab, q) in enumerate(labels)]
    df = lines(spark, rows)
    out = clean_lines(df).collect()
    assert len(out) == len(labels)
    assert {r.description for r in out} == {"A"}
    with pytest.raises(AmbiguousRepair):
        clean_lines(df, strict=True)


def test_labels_are_summed_before_they_are_normalised(spark):
    rows = [("1a", " wet", 2), ("1A ", "wet", 3), ("1A", "No 3", -1), ("1A", "NO 3", None), ("1B", None, 5), ("1B", "x", None)]
    raw = spark.createDataFrame(rows, "stock_code string, description string, quantity bigint")
    weights = labels.raw_label_weights(raw)
    assert sorted(tuple(r) for r in weights.collect()) == [("1A", "NO 3", -1, 2), ("1A", "wet", 3 + 2, 2), ("1B", "x", 0, 1)]
    plan = weights._jdf.queryExecution().optimizedPlan().toString()
    grouped_lines_by = plan[plan.rindex("Aggregate") :].split("], [")[0]
    assert "description" in grouped_lines_by and "trim" not in grouped_lines_by
