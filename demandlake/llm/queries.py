"""The text operators applied to whole tables: each query takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import contamination, html_text, language, mixing, near_duplicates, prefix_bpe, quality, scoring, sharding, token_alignment, tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.document_languages(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near copies."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents, repeated so that small sources gain weight, in random order."""
    return mixing.mixed(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(_table(spark, sf_dir, "pages"))


def token_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written shards, and their checksum as read back."""
    return tokens.token_documents(_table(spark, sf_dir, "documents"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is to a language model learned from the others."""
    return scoring.text_scores(_table(spark, sf_dir, "documents"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items; the items as a checksum of their sorted ids."""
    report = contamination.contamination_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping."""
    return quality.quality_verdicts(_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for every document in one of 16 shards of near equal bytes."""
    shards = sharding.balanced_shards(_table(spark, sf_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes that these ids decode to."""
    found = prefix_bpe.encoded(_table(spark, sf_dir, "documents"), decode=True)
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return token_alignment.alignment_report(_table(spark, sf_dir, "documents"))
