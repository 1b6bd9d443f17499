"""The operators applied to stored tables: functions of a session and the tables' folder.

Each reads whole tables.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import (
    chat_format, decontamination, near_duplicates, piece_lattice, quality_rules, sharding, simhash, token_files,
    toxic_spans, url_filters,
)
from paceline.sources.tables import table_path

#: Host and path rules that come before the template tree.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.duplicate_components(table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, as 16 hexadecimal digits, and the components that near ones form."""
    found = simhash.simhash_components(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def held_out() -> Column:
    """A fifth of all documents, chosen by id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the labels of the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxic_spans.trained_model(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxic_spans.toxicity(model, spark).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"),
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"), F.col("t.spans").alias("spans"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_format.chat_texts(table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages; a page is labelled when its path ends in the number of a labelled document."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("good"))
    number = F.regexp_extract("url", r"/([0-9]+)[^/0-9]*(?:[/?#]|$)", 1).try_cast("long")
    return url_filters.judge_urls(pages.withColumn("doc_id", number).join(labels, "doc_id", "left"), URL_RULES)


def token_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the token files of all documents say when read back."""
    written = token_files.write_segments(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(written)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_lattice.encoded(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the first and of the current policy."""
    ledger = quality_rules.rule_ledger(table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("web-1").alias("kept"), "failed")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.shuffled_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
