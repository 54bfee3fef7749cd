"""Parsing the shop's CSV exports with a declared schema.

Input is one row per physical line of an export file (file, line_no, text),
so a broken record never spills into its neighbours.  Lines are split with
Spark's CSV parser (`from_csv`, double-quote quoting with doubled quotes
inside), then every field is typed by explicit rules; a line with other
than eight fields, or a field that fails its type, goes to quarantine with
the reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import CSV_HEADER, CSV_NULL_TOKENS
from tillroll.functions.text import null_if_token

_FIELDS = ["invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id", "country"]
_INGEST_SCHEMA = (
    "file string, line_no bigint, invoice string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
    "price double, customer_id bigint, country string, text string, reason string, outcome string"
)
_SPLIT_SCHEMA = ", ".join(f"f{i} string" for i in range(len(_FIELDS))) + ", _bad string"

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def classify_lines(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Add `line` (text without one trailing CR), `crlf` and `kind` (header, blank or record)."""
    had_cr = F.col("text").endswith("\r")
    line = F.when(had_cr, F.expr("substring(text, 1, length(text) - 1)")).otherwise(F.col("text"))
    return (
        lines.withColumn("line", line)
        .withColumn("crlf", had_cr)
        .withColumn(
            "kind",
            F.when(F.col("line") == F.lit(header), F.lit("header")).when(F.col("line") == "", F.lit("blank")).otherwise(F.lit("record")),
        )
    )


def _typed(raw: Column, pattern: str, cast: str) -> tuple[Column, Column]:
    """(value, ok): null stays null and is fine; otherwise the text must match and cast."""
    matches = raw.rlike(pattern)
    if cast == "integral":
        value = F.when(matches, F.regexp_extract(raw, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
    else:
        value = F.when(matches, raw.try_cast(cast))
    ok = raw.isNull() | value.isNotNull()
    return value, ok


def parse_all(lines: DataFrame, null_tokens=CSV_NULL_TOKENS, header: str = CSV_HEADER) -> DataFrame:
    """Classify and parse every line in one pass: `kind`, `crlf`, typed fields, `good`, `reason`.

    `good` and `reason` are null on header and blank lines.
    """
    # Separators outside quoted fields. A line with too many is never handed to the parser, whose number of columns is limited.
    unquoted = F.regexp_replace("line", r'(^|,)"[^"]*+(?:""[^"]*+)*+"', "$1")
    too_wide = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) >= len(_FIELDS)
    split = F.from_csv(
        F.when(~F.col("too_wide"), F.col("line")),
        _SPLIT_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "quote": '"', "escape": '"'},
    )
    # Each step sits behind a one-row generator: a filter on `good` cannot be
    # pushed through it, so every line is split and typed exactly once.
    parsed = classify_lines(lines, header).withColumn("too_wide", too_wide).select("*", F.inline(F.array(F.struct(split.alias("p")))))
    fields = {name: null_if_token(F.col(f"p.f{i}"), null_tokens) for i, name in enumerate(_FIELDS)}
    quantity, q_ok = _typed(fields["quantity"], _WHOLE, "bigint")
    ts, t_ok = _typed(fields["invoice_ts"], _TIMESTAMP, "timestamp_ntz")
    price, p_ok = _typed(fields["price"], _DECIMAL, "double")
    cust, c_ok = _typed(fields["customer_id"], _INTEGRAL, "integral")
    count_ok = ~F.col("too_wide") & F.col("p._bad").isNull()
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(~q_ok, F.lit("bad_quantity"))
        .when(~t_ok, F.lit("bad_invoice_ts"))
        .when(~p_ok, F.lit("bad_price"))
        .when(~c_ok, F.lit("bad_customer_id"))
    )
    is_record = F.col("kind") == "record"
    typed = F.struct(
        fields["invoice"].alias("invoice"),
        fields["stock_code"].alias("stock_code"),
        fields["description"].alias("description"),
        quantity.alias("quantity"),
        ts.alias("invoice_ts"),
        price.alias("price"),
        cust.alias("customer_id"),
        fields["country"].alias("country"),
        F.when(is_record, reason).alias("reason"),
    )
    return (
        parsed.select("file", "line_no", "text", "kind", "crlf", F.inline(F.array(typed)))
        .withColumn("good", F.when(F.col("kind") == "record", F.col("reason").isNull()))
    )


def parse_records(lines: DataFrame, null_tokens=CSV_NULL_TOKENS, header: str = CSV_HEADER) -> DataFrame:
    """Parsed record lines (headers and blank lines skipped)."""
    return parse_all(lines, null_tokens, header).where(F.col("kind") == "record")


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice lines of the records that parse, keyed by (file, line_no)."""
    return parsed.where(F.col("good")).select("file", "line_no", *_FIELDS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records that do not parse, with file, line number, text and reason."""
    return parsed.where(~F.col("good")).select("file", "line_no", "text", "reason")


def ingest_invoice_csv(lines: DataFrame) -> DataFrame:
    """Typed invoice lines from raw export lines (bad lines dropped; see `quarantine`)."""
    return good_lines(parse_records(lines))


def csv_file_audit(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Per export file: all lines, headers, blanks, good and bad records, CRLF endings."""
    parsed = parse_all(lines, header=header)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("kind") == "header").alias("headers"),
        n(F.col("kind") == "blank").alias("blanks"),
        n(F.col("good")).alias("good"),
        n(~F.col("good")).alias("bad"),
        n(F.col("crlf")).alias("crlf"),
    )


def write_ingest(lines: DataFrame, folder: str) -> None:
    """Parse export lines and write typed ones and those that fail under `folder`, replacing earlier ones.

    Both go out in one pass, to a folder of their own each; `read_good` and `read_quarantined` read them.
    """
    outcome = F.when(F.col("good"), F.lit("good")).otherwise(F.lit("quarantined"))
    text = F.when(~F.col("good"), F.col("text"))
    parsed = parse_records(lines).select("file", "line_no", *_FIELDS, text.alias("text"), "reason", outcome.alias("outcome"))
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(folder)


def _read_outcome(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    # Read from the top, as the folder of an outcome that no line had is not there.
    return spark.read.schema(_INGEST_SCHEMA).parquet(folder).where(F.col("outcome") == outcome)


def read_good(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines that `write_ingest` wrote."""
    return _read_outcome(spark, folder, "good").select("file", "line_no", *_FIELDS)


def read_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that did not parse, with the reason, as `write_ingest` wrote them."""
    return _read_outcome(spark, folder, "quarantined").select("file", "line_no", "text", "reason")
