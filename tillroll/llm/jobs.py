"""Named corpus jobs: each takes a session and a data folder and covers the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import class_model, licenses, line_model, mixing, near_vectors, packing, quality_model, simhash, token_files, url_filter, warc
from tillroll.llm.storage import Scratch
from tillroll.sources.tables import read_table


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what each page's record says when the archives are read back."""
    page = lambda record: F.substring_index(record, ":", -1).cast("long")
    with Scratch(spark, "archived-pages") as tmp:
        folder = f"{tmp.root}/steps/archives"
        packages = tmp.keep(warc.write_packages(read_table(spark, data_dir, "pages"), folder, tmp), "packages")
        places = warc.locate_records(packages.repartition(max(1, packages.count())), folder)
        records = warc.read_records(places, folder, with_payload=False)
        return tmp.result(records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))


def held_out(one_in: int = 5) -> Column:
    """Whether a document is kept apart for measuring models: always the same ones, by default a fifth."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == 0


def trained_quality_model(spark: SparkSession, data_dir: str) -> quality_model.FactorisationMachine:
    """The quality classifier, fitted on labelled documents that are not held out."""
    return quality_model.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = trained_quality_model(spark, data_dir)
    predicted = (F.col("score") >= quality_model.THRESHOLD).cast("int")
    return quality_model.score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return line_model.judge_documents(docs, line_model.train(docs, labels))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    with Scratch(spark, "packed-pieces") as tmp:
        return piece_digests(packing.pack(read_table(spark, data_dir, "documents"), tmp))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    with Scratch(spark, "near-duplicates") as tmp:
        found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), tmp)
        return tmp.result(found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to, and its number of links."""
    with Scratch(spark, "near-vectors") as tmp:
        found = near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"), tmp)
        return tmp.result(found.withColumn("kept", F.col("vec_id") == F.col("component_id")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document is or names."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of each document's ids in token files."""
    return token_files.token_positions(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a class-based language model fitted on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    with Scratch(spark, "text-probabilities") as tmp:
        scored = class_model.score_texts(docs, class_model.train(docs.where(~held_out(10)), tmp), tmp)
        return tmp.result(scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
