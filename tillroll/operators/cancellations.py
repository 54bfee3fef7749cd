"""Match cancelled units to the purchases that they reverse.

Cancellations take units back from the last purchases of the same customer and
product first, like a stack. Lines are moved once, by customer and product, and
then pass through each task in order of time, so that a task holds only those
purchases of one customer and product that still have units left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import contains_upper_c, normalize_code, strip_outer

_KEY = ("customer_id", "stock_code")
_RESULT = "customer_id long, stock_code string, cancel_invoice string, purchase_invoice string, units long"


def units_by_invoice(lines: DataFrame) -> DataFrame:
    """Rows (customer_id, stock_code, invoice, units, at, cancels): purchases and cancellations of known customers.

    Units are summed over the lines of an invoice. Only positive sums of
    ordinary invoices and negative ones of cancellations count.
    """
    known = lines.where(F.col("customer_id").isNotNull()).select(
        "customer_id", normalize_code("stock_code").alias("stock_code"), strip_outer("invoice").alias("invoice"), "quantity", "invoice_ts"
    )
    summed = (
        known.repartition(*_KEY)
        .groupBy(*_KEY, "invoice")
        .agg(F.sum("quantity").alias("units"), F.min("invoice_ts").alias("at"))
        .withColumn("cancels", contains_upper_c("invoice"))
    )
    return summed.where(F.when(F.col("cancels"), F.col("units") < 0).otherwise(F.col("units") > 0))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """One row per cancellation and purchase it takes units from; `purchase_invoice` is null for units that find none."""
    events = units_by_invoice(lines).sortWithinPartitions(*_KEY, "at", "cancels", "invoice").select(*_KEY, "invoice", "units", "cancels")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, left = None, []  # purchases with units left, the last one at the end
        for batch in batches:
            rows = []
            for customer, code, invoice, units, cancels in zip(*[column.to_pylist() for column in batch.columns]):
                if (customer, code) != key:
                    key, left = (customer, code), []
                if not cancels:
                    left.append((invoice, units))
                    continue
                wanted = -units
                while wanted and left:
                    purchase, available = left.pop()
                    taken = min(wanted, available)
                    rows.append((customer, code, invoice, purchase, taken))
                    wanted -= taken
                    if taken < available:
                        left.append((purchase, available - taken))
                if wanted:
                    rows.append((customer, code, invoice, None, wanted))
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[*_KEY, "cancel_invoice", "purchase_invoice", "units"])

    return events.mapInArrow(match, _RESULT)
