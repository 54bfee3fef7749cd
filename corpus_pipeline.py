"""Training corpus from raw documents: filter, remove near-duplicates, mix sources and pack.

Each stage takes the documents that the stage before it kept, and the folder
with the tables that it needs besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import jobs, line_model, mixing, packing, quality_model, simhash
from tillroll.llm.storage import Scratch
from tillroll.sources.tables import read_table


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules: enough words, little repetition, mostly content lines."""
    model = line_model.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return line_model.kept_documents(docs, model)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores as good."""
    return quality_model.good_documents(docs, jobs.trained_quality_model(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenized documents, each with its place in the training sequences."""
    with Scratch(spark, "packed-corpus") as tmp:
        return packing.pack(docs, tmp)


STAGES = [
    ("quality_rules", keep_content),
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    with Scratch(spark, "corpus") as tmp:
        for name, stage in STAGES[:-1]:
            docs = tmp.keep(stage(spark, docs, data_dir), name)
        return STAGES[-1][1](spark, docs, data_dir)  # reads only what packing has stored itself
