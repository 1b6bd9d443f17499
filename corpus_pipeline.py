"""From raw documents to training pieces, in stages that each read what the one before wrote.

Rows keep their columns until the last stage, which adds the pieces.

Every stage takes rows with nulls in any column.  A null or empty text is too short for the quality rules, so the first
stage drops it; the later ones take it for a text without words.  Repeated rows share their fate until near duplicates
are removed, where one of each group stays: the one with the smallest doc_id.  Rows without a doc_id never leave as
duplicates.  Empty tables give empty results; without labels of both kinds no document counts as toxic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import decontamination, near_duplicates, piece_lattice, quality_rules, toxic_spans
from paceline.llm.queries import table, tokenizer_file
from paceline.llm.shared import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores under one half."""
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxic_spans.trained_model(docs, labels)
    return docs.where(toxic_spans.toxicity(model, spark)["score"] < 0.5)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their sub-word pieces."""
    return piece_lattice.encoded(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", good_documents),
    ("toxicity", clean_documents),
    ("near_duplicates", different_documents),
    ("decontamination", unseen_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
