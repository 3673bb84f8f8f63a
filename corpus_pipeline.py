"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with all columns. They are written between stages, so a lost executor or
a restart costs one stage at most. The last stage returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm import decontamination, exact_dedup, near_dedup, pieces, toxicity
from channelhouse.llm.id_filter import without
from channelhouse.llm.queries import model_path
from channelhouse.session import new_work_dir
from channelhouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers don't reject.

    The classifiers learn from all labelled documents of the tables. Null and
    empty texts are judged as texts without words; equal texts are judged alike.
    """
    chain = toxicity.fitted_chain(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_column(chain)["toxic"] < toxicity.REJECTED_FROM)


def _stored(docs: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(docs.sparkSession, purpose)
    docs.write.parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each set of equal texts; a null text counts as empty.

    Each row is judged by its id and text together: of rows that repeat both one
    stays, and other texts that share a copy's id are left alone.
    """
    key = F.concat_ws("/", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text_sha256").alias("doc_id")
    marked = _stored(exact_dedup.exact_duplicates(docs).select(key, "kept"), "marked")
    digest = exact_dedup.sha256(exact_dedup.normalised(F.col("text"))).alias("text_sha256")
    keyed = docs.select("doc_id", digest, F.struct("*").alias("document")).select(key, "document")
    repeated = _stored(marked.where("kept").groupBy("doc_id").count().where("count > 1").drop("count"), "repeated")
    once = without(keyed, _stored(marked.where("not kept").drop("kept").unionAll(repeated), "dropped"))
    again = keyed.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionAll(again).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id.

    Documents without words or without an id stay; rows that share an id stay or go together.
    """
    marked = near_dedup.near_duplicates(docs).where("not kept and doc_id is not null")
    return without(docs, _stored(marked.select("doc_id"), "dropped"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every remaining text, and the text they decode to; null and empty texts have none."""
    return pieces.encoded(docs, model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES) - 1:
            path = f"{folder}/{number}"
            docs.write.parquet(path)
            docs = spark.read.schema(docs.schema).parquet(path)
    return docs
