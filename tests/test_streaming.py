"""Streaming jobs give the batch results across batches, stops and restarts."""

import os
import shutil

import pyarrow.parquet as pq

from tests.frames import assert_same_rows, rows_of
from tillroll.operators import reviews, rfm, sales
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.labels import resolve_descriptions
from tillroll.operators.normalize import normalize_lines
from tillroll.schema import RAW_LINE_SCHEMA, REVIEW_SCHEMA
from tillroll.sources.tables import invoice_csv, invoice_lines, label_reviews, stream_table
from tillroll.streaming import csv_ingest, pipelines


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write the table as `parts` files in reverse row order, so late rows come first."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        names.append(os.path.join(folder, f"part-{parts - i:03d}.parquet"))
        pq.write_table(table.slice(lo, hi - lo), names[-1])
    return names


def staged(tmp_path, src, parts=4):
    stage = str(tmp_path / "stage")
    watched = tmp_path / "watched"
    watched.mkdir()
    files = split_table(src, stage, parts)
    return files, str(watched)


def arrive(files, watched):
    for f in files:
        os.link(f, os.path.join(watched, os.path.basename(f)))


def run_in_two_waves(spark, tmp_path, src, schema, start, read):
    files, watched = staged(tmp_path, src)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    arrive(files[:2], watched)
    start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched), table, ckpt).awaitTermination()
    first = read(spark, table).count()
    arrive(files[2:], watched)
    start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched), table, ckpt).awaitTermination()
    return first, read(spark, table)


def test_daily_revenue_restart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    first, got = run_in_two_waves(
        spark, tmp_path, f"{d}/invoice_lines.parquet", RAW_LINE_SCHEMA, pipelines.run_daily_revenue, pipelines.read_daily_revenue
    )
    want = sales.daily_sales(invoice_lines(spark, d))
    assert 0 < first <= want.count()
    assert_same_rows(rows_of(got.select(*want.columns).collect()), rows_of(want.collect()), "daily")


def test_customer_metrics_restart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    _, got = run_in_two_waves(
        spark, tmp_path, f"{d}/invoice_lines.parquet", RAW_LINE_SCHEMA, pipelines.run_customer_metrics, pipelines.read_customer_metrics
    )
    want = rfm.customer_metrics(invoice_lines(spark, d))
    assert_same_rows(rows_of(got.select(*want.columns).collect()), rows_of(want.collect()), "customers")


def test_review_decisions_restart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    _, got = run_in_two_waves(
        spark, tmp_path, f"{d}/label_reviews.parquet", REVIEW_SCHEMA, pipelines.run_review_decisions, pipelines.read_review_decisions
    )
    want = reviews.review_decisions(label_reviews(spark, d))
    assert_same_rows(rows_of(got.collect()), rows_of(want.collect()), "reviews")


def test_clean_lines_restart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    raw = invoice_lines(spark, d)
    dictionary = resolve_descriptions(normalize_lines(raw))

    def start(stream, out, ckpt):
        return pipelines.run_clean_lines(stream, dictionary, out, ckpt)

    _, got = run_in_two_waves(spark, tmp_path, f"{d}/invoice_lines.parquet", RAW_LINE_SCHEMA, start, lambda s, p: s.read.parquet(p))
    assert_same_rows(rows_of(got.collect()), rows_of(clean_lines(raw).collect()), "clean")


def test_csv_folder_ingest_restart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    lines = invoice_csv(spark, d).toPandas().sort_values(["file", "line_no"])
    watched = tmp_path / "incoming"
    watched.mkdir()
    groups = list(lines.groupby("file"))
    args = (spark, str(watched), str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    for wave in (groups[::2], groups[1::2]):
        for name, g in wave:
            (watched / name).write_text("".join(t + "\n" for t in g["text"]), encoding="utf-8", newline="")
        csv_ingest.run_csv_ingest(*args, max_files=2).awaitTermination()
    got = csv_ingest.read_ingested(spark, str(tmp_path / "good"))
    from tillroll.sources.csv_lines import ingest_invoice_csv

    want = ingest_invoice_csv(invoice_csv(spark, d))
    assert_same_rows(rows_of(got.select(*want.columns).collect()), rows_of(want.collect()), "csv")


def test_stream_reads_a_table_in_one_file_or_in_a_folder(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001/label_reviews.parquet"
    want = sorted(label_reviews(spark, f"{data_root}/sf0.001").collect(), key=str)
    one, many = tmp_path / "one", tmp_path / "many"
    one.mkdir()
    for name in ("label_reviews", "label_reviews_old"):
        shutil.copy(source, one / f"{name}.parquet")
    split_table(source, str(many / "label_reviews.parquet"), 3)
    for folder in (one, many):
        out = str(folder / "out")
        stream = stream_table(spark, str(folder), "label_reviews", REVIEW_SCHEMA)
        stream.writeStream.format("parquet").option("checkpointLocation", str(folder / "progress")).trigger(availableNow=True).start(out).awaitTermination()
        assert sorted(spark.read.parquet(out).collect(), key=str) == want


def test_lines_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    watched, good = tmp_path / "in", tmp_path / "good"
    watched.mkdir()
    # Made-up export lines.
    (watched / "a.csv").write_text("".join(f"{n},100A,RED MUG,1,2011-01-02 10:00:00,1,1,UK\n" for n in range(200)))
    name = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the few lines to one task again
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        csv_ingest.run_csv_ingest(spark, str(watched), str(good), str(tmp_path / "bad"), str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set(name, before)
    assert len(list(good.glob("batch_id=0/part-*.parquet"))) > 1
    assert sorted(r.line_no for r in csv_ingest.read_ingested(spark, str(good)).collect()) == list(range(1, 201))
