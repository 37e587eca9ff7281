"""Stages of corpus preparation: each takes documents and returns those it keeps, in their own columns.

The last stage returns packed sequences instead.  Columns beside ``doc_id``,
``text`` and ``source`` pass through untouched, whatever they are called.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import jobs, mixing, packing, passages, rows, simhash, toxicity
from leadlake.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that aren't toxic, judged by trees learned from the stored labels."""
    rows.checkpoints(spark)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", whole), table(spark, base, "labels"))
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).select("whole.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or the first stored if ids repeat."""
    rows.checkpoints(spark)
    docs = rows.stored(docs)
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", rows.row_key(docs).alias("row"))
    found = simhash.near_duplicate_groups(docs.select(at.alias("at"), "text"), "at")
    again = found.where(F.col("at") != F.col("first")).select("at.row")
    return named_rows(docs).join(again, "row", "left_anti").select("whole.*")


def named_rows(docs: DataFrame) -> DataFrame:
    """``row, whole``: the rows of a ``rows.stored`` table with their keys, whatever their columns are called."""
    return docs.select(rows.row_key(docs).alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go.

    Half characters at a cut are dropped, too.  ``n_chars``, where there is one, is counted again.
    """
    rows.checkpoints(spark)
    docs = rows.stored(docs)
    cut = passages.remove_repeats(jobs.in_reading_order(docs), as_text=True).where("n_removed = 0 OR n_removed < n_bytes") \
        .select("row", "place", F.when(F.col("n_removed") > 0, F.col("kept")).alias("kept"))
    named = named_rows(docs).select(F.xxhash64("row").alias("row"), F.coalesce("whole.doc_id", F.lit(jobs.UNNAMED)).alias("place"), "whole")
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}

    def value(c: str) -> Column:
        old = F.col("whole").getField(c)
        return F.when(F.col("kept").isNotNull(), new[c].cast(docs.schema[c].dataType)).otherwise(old).alias(c) if c in new else old.alias(c)

    return named.join(cut, ["row", "place"]).select(*[value(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources takes it."""
    rows.checkpoints(spark)
    docs = rows.stored(docs)
    taken = named_rows(docs).join(jobs.mixed(docs).select("row", F.explode("times").alias("time")), "row")
    return mixing.in_training_order(taken, F.col("time"), F.col("row")).select("whole.*")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed training sequences with their token ids, one row for each piece of a document.

    ``sequence_id`` follows the order in which the documents are stored.
    """
    return packing.pack_documents(rows.in_stored_order(rows.stored(docs)), os.environ["TOKENIZER_DIR"], jobs.SEQUENCE_TOKENS, with_ids=True)
