"""Pick documents by id without shuffling the texts of all the others.

A bit filter of fixed size says of most documents that they are not among some
ids. It is broadcast as rows of 64 bits: 262,144 rows at most, whatever the size
of the data. Where so many ids are given that the filter is full, results stay
right and more texts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Each document as ``row``, its doc_id, and whether it may be among ``ids``."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.floor(slot / 64).cast("int"), (slot % 64).cast("int")
    masks = ids.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(one, bit)")).alias("mask"))
    return (docs.select(F.struct("*").alias("row"), "doc_id", word.alias("word"), bit.alias("bit"))
            .join(F.broadcast(masks), "word", "left")
            .select("row", "doc_id", F.coalesce(F.getbit("mask", "bit") == 1, F.lit(False)).alias("maybe")))


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents whose doc_id is among ``ids``, and few others; no shuffle."""
    return _marked(docs, ids).where("maybe").select("row.*")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't among ``ids``; only those that may be are shuffled."""
    marked = _marked(docs, ids)
    open_rows = marked.where("maybe").join(ids.select("doc_id").distinct(), "doc_id", "left_anti")
    return marked.where("not maybe").select("row.*").unionAll(open_rows.select("row.*"))
