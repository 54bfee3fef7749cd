"""Declared schemas of the shop tables and of the cleaned line table."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
RAW_LINE_COLUMNS = [f.name for f in RAW_LINE_SCHEMA.fields]

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("proposed_label", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
    ]
)

CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("orig_description", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("invoice_time", T.StringType()),
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("has_issue", T.BooleanType()),
        T.StructField("issue_category", T.StringType()),
        T.StructField("is_nonpositive_qty", T.BooleanType()),
        T.StructField("is_missing_description", T.BooleanType()),
        T.StructField("is_credit", T.BooleanType()),
    ]
)
CLEAN_LINE_COLUMNS = [f.name for f in CLEAN_LINE_SCHEMA.fields]

# Column headers of the shop's CSV exports, in file order, by engine column.
CSV_EXPORT_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}
