"""Keeping the master lead table: which clean leads are new, their sequence
numbers, sync counts and master-side reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.phones import DialRule, normalize_phone
from leadlake.functions.text import is_blank, utrim
from leadlake.operators.ordering import sequence_rows
from leadlake.sources.tables import CLEAN_COLUMNS

# What a new master lead carries over from the clean one.
SYNC_COLUMNS = CLEAN_COLUMNS


def _phone_key(c) -> F.Column:
    t = utrim(c)
    return F.when(~is_blank(t), t)


def _email_key(c) -> F.Column:
    t = F.lower(utrim(c))
    return F.when(~is_blank(t), t)


def fallback_key(df: DataFrame) -> F.Column:
    """Null-safe identity of a lead with neither phone nor email."""
    return F.to_json(F.struct(*[F.col(c) for c in ("business_name", "city", "website", "google_maps_url")]))


def _known(key: Column) -> Column:
    return F.struct(F.lit(True).alias("known"), key.alias("key"))


def _spread(key: Column, df: DataFrame) -> Column:
    """A join key equal to ``_known`` of the same text; rows without one get keys of their own that match
    nothing, so that they don't all land in one task."""
    own = F.xxhash64(*[df[c] for c in df.columns]).cast("string")
    return F.struct(key.isNotNull().alias("known"), F.coalesce(key, own).alias("key"))


def new_leads(clean: DataFrame, master: DataFrame, use_fallback_key: bool = False) -> DataFrame:
    """Clean leads whose phone and email are both unknown to the master.

    Written as two chained anti-joins on equality, so Spark plans hash or
    sort-merge joins instead of a nested loop; blanks never match.  With
    ``use_fallback_key`` a lead with neither phone nor email is also dropped
    when its (name, city, website, map URL) is already in the master.
    """
    phones = master.select(_phone_key(F.col("phone")).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    emails = master.select(_email_key(F.col("email")).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    out = clean.join(phones, _spread(_phone_key(clean["phone"]), clean) == _known(phones["_k"]), "left_anti")
    out = out.join(emails, _spread(_email_key(out["email"]), out) == _known(emails["_k"]), "left_anti")
    if use_fallback_key:
        def keyless(d: DataFrame) -> F.Column:
            return _phone_key(d["phone"]).isNull() & _email_key(d["email"]).isNull()

        known = master.where(keyless(master)).select(fallback_key(master).alias("_f")).distinct()
        fb = F.when(keyless(out), fallback_key(out))
        out = out.join(known, fb == known["_f"], "left_anti")
    return out


def max_master_seq(master: DataFrame) -> int:
    """The largest sequence number in the master (0 when empty); a single aggregate."""
    row = master.agg(F.max("master_seq").alias("m")).first()
    return int(row["m"] or 0)


def number_new_leads(new: DataFrame, master: DataFrame, order: list[F.Column] | None = None) -> DataFrame:
    """``master_seq`` = largest master sequence + rank among new leads in ``order``
    (default ``lead_rank``; the cascade's output order gives the same ranks
    without numbering every clean lead first)."""
    start = max_master_seq(master) + 1
    return sequence_rows(new, order or [F.col("lead_rank")], "master_seq", start=start)


def sync_rows(numbered: DataFrame) -> DataFrame:
    return numbered.select("feed", "row_id", "master_seq", *SYNC_COLUMNS)


def sync_report(master: DataFrame, clean: DataFrame, added: DataFrame) -> DataFrame:
    """One row: leads already held, added, skipped, and the new total."""
    tagged = (
        master.select(F.lit("held").alias("_t"))
        .unionByName(clean.select(F.lit("clean").alias("_t")))
        .unionByName(added.select(F.lit("added").alias("_t")))
    )
    counts = tagged.agg(*[F.count_if(F.col("_t") == t).alias(t) for t in ("held", "clean", "added")])
    return counts.select("held", "added", (F.col("clean") - F.col("added")).alias("skipped"),
                         (F.col("held") + F.col("added")).alias("total"))


def status_key(c="status") -> F.Column:
    """Status trimmed and lowercased; NULL or blank becomes ``unknown``."""
    t = F.lower(utrim(F.col(c) if isinstance(c, str) else c))
    return F.when(is_blank(t), F.lit("unknown")).otherwise(t)


def master_status_summary(master: DataFrame) -> DataFrame:
    """Leads and distinct trimmed phones per normalized status."""
    rows = master.select(status_key().alias("status_key"), _phone_key(F.col("phone")).alias("_p"))
    return rows.groupBy("status_key").agg(F.count(F.lit(1)).alias("leads"), F.count_distinct("_p").alias("phones"))


def master_duplicate_phones(master: DataFrame, rules: list[DialRule], default_region: str = "IN") -> DataFrame:
    """Normalized phones held by two or more master rows, with the rows' statuses."""
    rows = master.select(normalize_phone("phone", rules, default_region).alias("phone"), "master_seq",
                         status_key().alias("status_key")).where(F.col("phone").isNotNull())
    grouped = rows.groupBy("phone").agg(
        F.count(F.lit(1)).alias("rows"), F.min("master_seq").alias("first_seq"),
        F.array_sort(F.collect_set("status_key")).alias("statuses"),
    )
    return grouped.where(F.col("rows") >= 2)
