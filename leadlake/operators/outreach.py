"""Outreach queue: which master leads may be contacted next, and in what order.

There is no scoring: leads are taken in master order (``master_seq``).  A
phone number shared by many rows (a chain's call centre) is kept once per
queue through a partial aggregation, never by collecting its rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.phones import dial_key
from leadlake.functions.text import is_blank, utrim
from leadlake.functions.web import is_real_website
from leadlake.operators.ordering import keep_first, sequence_rows

# Statuses after which a lead is never queued again.
CLOSED_STATUSES = ("contacted", "replied", "converted", "not_interested")
# Statuses a contact mark must never overwrite.
FINAL_STATUSES = ("replied", "converted", "not_interested")

QUEUE_FIELDS = (
    "business_name", "category", "city", "phone", "email", "website", "has_website",
    "google_maps_url", "rating", "clean_phone",
)


def eligible_leads(master: DataFrame, min_phone_chars: int = 8) -> DataFrame:
    """Master rows with status exactly ``New`` and a trimmed phone of usable length."""
    closed = F.lower(utrim("status")).isin(*CLOSED_STATUSES)
    return master.where(
        (F.col("status") == "New") & ~F.coalesce(closed, F.lit(False))
        & (F.length(utrim("phone")) >= min_phone_chars)
    )


def dial_keys(eligible: DataFrame, min_key_chars: int = 12) -> DataFrame:
    """Add ``clean_phone`` and drop rows whose key is too short to dial."""
    keyed = eligible.withColumn("clean_phone", dial_key("phone"))
    return keyed.where(F.length("clean_phone") >= min_key_chars)


def dedup_dial_key(keyed: DataFrame) -> DataFrame:
    """The first row (smallest ``master_seq``) per ``clean_phone``."""
    return keep_first(keyed, ["clean_phone"], [F.col("master_seq")])


def classify_websites(df: DataFrame) -> DataFrame:
    """Add ``has_website`` (``YES``/``NO``) and ``site`` (the stored website when real, else "")."""
    real = is_real_website("website")
    return df.withColumns({
        "has_website": F.when(real, "YES").otherwise("NO"),
        "site": F.when(real, F.col("website")).otherwise(""),
    })


def queue_items(master: DataFrame) -> DataFrame:
    """Eligible, dialable leads, one per dial key, projected to the queue fields with defaults."""
    first = dedup_dial_key(dial_keys(eligible_leads(master)))
    classified = classify_websites(first)

    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    return classified.select(
        "master_seq",
        F.when(is_blank("business_name"), F.lit("Business")).otherwise(F.col("business_name")).alias("business_name"),
        text("category").alias("category"), text("city").alias("city"), text("phone").alias("phone"),
        text("email").alias("email"), F.col("site").alias("website"), "has_website",
        text("google_maps_url").alias("google_maps_url"), text("rating").alias("rating"), "clean_phone",
    )


def outreach_queue(queue: DataFrame, n: int = 10, cap: int = 40) -> DataFrame:
    """The next ``min(cap, n)`` queue items in master order, with ``queue_rank`` 1..k.

    Spark plans this as a top-k (each task keeps k rows), so the cost does not
    depend on partitioning and only k rows meet in one place.
    """
    k = min(cap, n)
    top = queue.orderBy("master_seq").limit(k)
    w = Window.orderBy("master_seq")
    return top.withColumn("queue_rank", F.row_number().over(w).cast("int"))


def assign_batches(queue: DataFrame, size: int = 10, start: str | _dt.datetime = "2027-01-01 00:00:00",
                   every_hours: int = 6) -> DataFrame:
    """Number queue items in master order into batches of ``size``, each with its time slot."""
    ranked = sequence_rows(queue.select("master_seq"), [F.col("master_seq")], "rank")
    batch = F.floor((F.col("rank") - 1) / F.lit(size)).cast("long")
    slot = F.to_timestamp_ntz(F.lit(str(start))) + F.make_dt_interval(
        hours=(batch * F.lit(every_hours)).cast("int"))
    return ranked.select("master_seq", "rank", batch.alias("batch"), slot.alias("slot_start"))


def marked_phones(marks: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank phones that received a draft."""
    return marks.select(utrim("phone").alias("_mark")).where(~is_blank("_mark")).distinct()


def mark_contacted(master: DataFrame, marks: DataFrame) -> DataFrame:
    """Set ``status = 'contacted'`` on every master row whose trimmed phone was marked,
    unless its status is final; ``changed`` tells which rows differ from before."""
    marked = marked_phones(marks)
    joined = master.join(marked, utrim(master["phone"]) == marked["_mark"], "left")
    final = F.coalesce(F.lower(utrim(F.col("status"))).isin(*FINAL_STATUSES), F.lit(False))
    hit = F.col("_mark").isNotNull() & ~final
    new_status = F.when(hit, F.lit("contacted")).otherwise(F.col("status"))
    changed = hit & ~F.col("status").eqNullSafe(F.lit("contacted"))
    return joined.select(*[new_status.alias("status") if c == "status" else F.col(c) for c in master.columns],
                         changed.alias("changed"))
