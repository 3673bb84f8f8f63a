"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)`` returns the result."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm import (decontamination, divergence, exact_dedup, extraction, licences, merkle, near_dedup,
                              pieces, quality, sharding, surrogates, toxicity, warc)
from channelhouse.session import new_work_dir
from channelhouse.sources.tables import read_table

SHARDS = 24
MODEL_FILE = "piece_bpe_32k.model"


def model_path() -> str:
    """The piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of near-equal bytes."""
    placed = sharding.sharded(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to piece ids and decode it again."""
    return pieces.encoded(read_table(spark, tables_dir, "documents"), model_path())


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data.

    The key comes from SURROGATE_KEY. Without it each run draws its own, which is
    kept nowhere, so its surrogates match those of no other run.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.with_surrogates(read_table(spark, tables_dir, "documents"), key.encode())


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word runs."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), size=4)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on documents of which some were changed since.

    In one document of five the capitals A-Z of the text are lower-cased; its
    proof then leads to the root only if it had none.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", merkle.document_leaf().alias("leaf"),
        F.when(changed, merkle.document_leaf(lowered)).alias("changed_leaf"))
    found = merkle.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    return (merkle.manifest(leaves).withColumn("folded_root", found)
            .select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
            .withColumn("proof_sha256", F.sha2(F.col("proof_sha256").cast("binary"), 256)))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then read every record back through the index."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "web-archives"))
    return warc.read_records(index).select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"), "url")


def differing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))
