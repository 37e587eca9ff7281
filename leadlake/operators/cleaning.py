"""The cleaning job: normalize contacts, keep reachable rows, and run the
three-pass keep-first dedup cascade.

The cascade is deliberately not ``dropDuplicates``.  Each pass keeps the
first row per key and then places the rows that have no key *behind* the
survivors, so "first" changes from pass to pass:

==========  ======================  ==================================================
pass        key                     order (ascending, false before true)
==========  ======================  ==================================================
phone       phone                   feed_rank, row_id
email       email                   phone IS NULL, feed_rank, row_id
name        business_name, city     email IS NULL, phone IS NULL, feed_rank, row_id
output      --                      name or city NULL, email NULL, phone NULL, feed_rank, row_id
==========  ======================  ==================================================

Matching is not transitive and fields are never merged: a row dropped by one
pass cannot evict anything in a later pass.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.emails import validate_email
from leadlake.functions.phones import DialRule, normalize_phone
from leadlake.functions.text import blank_to_null, is_blank
from leadlake.operators.ordering import keep_first, sequence_rows
from leadlake.sources.tables import CLEAN_COLUMNS, RAW_COLUMNS

def feed_order() -> list[Column]:
    """Load order of raw rows: feed rank, then arrival order within the feed."""
    return [F.col("feed_rank"), F.col("row_id")]


def phone_pass_order() -> list[Column]:
    return feed_order()


def email_pass_order() -> list[Column]:
    """Order after the phone pass: rows with a phone first."""
    return [F.col("phone").isNull()] + feed_order()


def name_pass_order() -> list[Column]:
    """Order after the email pass: rows with an email first, then with a phone."""
    return [F.col("email").isNull(), F.col("phone").isNull()] + feed_order()


def output_order() -> list[Column]:
    """Order after the name pass, which is the final lead order."""
    return [(F.col("business_name").isNull() | F.col("city").isNull())] + name_pass_order()


def normalize_contacts(raw: DataFrame, rules: list[DialRule], default_region: str = "IN") -> DataFrame:
    """Phones to E.164 (NULL when invalid), emails validated, other blanks to NULL."""
    cols = []
    for c in raw.columns:
        if c == "phone":
            cols.append(normalize_phone("phone", rules, default_region).alias("phone"))
        elif c == "email":
            cols.append(validate_email("email").alias("email"))
        elif c in RAW_COLUMNS:
            cols.append(blank_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def contact_flags(df: DataFrame) -> list[Column]:
    """``has_phone, has_email, has_website, has_map_url`` for normalized rows."""
    return [
        F.col("phone").isNotNull().alias("has_phone"),
        F.col("email").isNotNull().alias("has_email"),
        (~is_blank("website")).alias("has_website"),
        (~is_blank("google_maps_url")).alias("has_map_url"),
    ]


def has_contact() -> Column:
    """Any way to reach the business.  The cheap tests come first: Spark
    evaluates the filter before the projection that computes the normalized
    phone and email, and stops at the first true term."""
    return (
        ~is_blank("google_maps_url") | ~is_blank("website")
        | F.col("email").isNotNull() | F.col("phone").isNotNull()
    )


def require_contact(df: DataFrame) -> DataFrame:
    """Rows with a valid phone, a valid email, a website or a map URL."""
    return df.where(has_contact())


def dedup_phone(df: DataFrame) -> DataFrame:
    """First pass: the first row per phone; rows without a phone all survive."""
    return keep_first(df, ["phone"], phone_pass_order())


def dedup_email(df: DataFrame) -> DataFrame:
    """Second pass, on the first pass's survivors: the first row per email.

    Most rows have no email, as only search results show one.  They all
    survive, so they pass by without being shuffled or sorted.
    """
    emailed = keep_first(df.where(F.col("email").isNotNull()), ["email"], email_pass_order())
    return emailed.unionByName(df.where(F.col("email").isNull()))


def dedup_name_city(df: DataFrame) -> DataFrame:
    """Third pass: the first row per exact (business_name, city)."""
    return keep_first(df, ["business_name", "city"], name_pass_order())


def dedup_cascade(df: DataFrame) -> DataFrame:
    """All three passes, in order.  The result is unordered; ``output_order()`` orders it."""
    return dedup_name_city(dedup_email(dedup_phone(df)))


def finalize_leads(df: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """Stamp ``status = 'New'`` and ``date_added``, standard columns first."""
    run_date = str(run_date)
    stamped = df.withColumns({"status": F.lit("New"), "date_added": F.lit(run_date)})
    lead = [c for c in ("feed", "feed_rank", "row_id") if c in stamped.columns]
    standard = [c if c in stamped.columns else F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS]
    rest = [c for c in stamped.columns if c not in CLEAN_COLUMNS and c not in lead]
    return stamped.select(*lead, *standard, *rest)


# Columns the cascade itself needs: the load order and the three keys.
CASCADE_COLUMNS = ("feed", "feed_rank", "row_id", "business_name", "city", "phone", "email")


def reachable_keys(raw: DataFrame, rules: list[DialRule], carry: tuple[str, ...] = (),
                   default_region: str = "IN") -> DataFrame:
    """Reachable rows with only the cascade columns and ``carry``, contacts normalized."""
    wanted = [c for c in dict.fromkeys(CASCADE_COLUMNS + tuple(carry) + ("website", "google_maps_url"))
              if c in raw.columns]
    reach = require_contact(normalize_contacts(raw.select(*wanted), rules, default_region))
    return reach.select(*[c for c in dict.fromkeys(CASCADE_COLUMNS + tuple(carry)) if c in reach.columns])


@dataclass(frozen=True)
class CascadePasses:
    """The outputs of the three keep-first passes, carrying the cascade columns."""

    after_phone: DataFrame
    after_email: DataFrame
    after_name: DataFrame

    def persist(self) -> "CascadePasses":
        """Keep the passes on the executors (memory, spilling to disk) while one job
        uses them twice; a lost block is recomputed from the lineage."""
        for df in (self.after_phone, self.after_email, self.after_name):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in (self.after_phone, self.after_email, self.after_name):
            df.unpersist()


def cascade_passes(raw: DataFrame, rules: list[DialRule], carry: tuple[str, ...] = (),
                   default_region: str = "IN") -> CascadePasses:
    after_phone = dedup_phone(reachable_keys(raw, rules, carry, default_region))
    after_email = dedup_email(after_phone)
    return CascadePasses(after_phone, after_email, dedup_name_city(after_email))


def with_all_columns(survivors: DataFrame, raw: DataFrame, run_date: str) -> DataFrame:
    """Survivors joined back to the raw columns they lack on the unique
    ``(feed, row_id)`` key, so the join cannot skew, and stamped."""
    others = [c for c in raw.columns if c not in survivors.columns]
    rest = raw.select("feed", "row_id", *[blank_to_null(c).alias(c) if c in RAW_COLUMNS else F.col(c)
                                          for c in others])
    return finalize_leads(survivors.join(rest, ["feed", "row_id"]), run_date)


def cleaned_survivors(raw: DataFrame, rules: list[DialRule], run_date: str, default_region: str = "IN",
                      carry: tuple[str, ...] | None = None) -> DataFrame:
    """Survivors of the whole cleaning job, stamped, without their final rank.

    The cascade moves only its key columns plus ``carry`` through its three
    shuffles.  With ``carry=None`` every other column is joined back once at
    the end.
    """
    if carry is not None:
        return finalize_leads(dedup_cascade(reachable_keys(raw, rules, carry, default_region)), run_date)
    return with_all_columns(dedup_cascade(reachable_keys(raw, rules, (), default_region)), raw, run_date)


def rank_leads(survivors: DataFrame) -> DataFrame:
    """Number stamped survivors 1..n in the final cascade order as ``lead_rank``."""
    ranked = sequence_rows(survivors, output_order(), "lead_rank")
    return ranked.select("feed", "row_id", "lead_rank", *CLEAN_COLUMNS, "feed_rank")


def clean_leads(raw: DataFrame, rules: list[DialRule], run_date: str, default_region: str = "IN") -> DataFrame:
    """The clean snapshot: one row per survivor with ``lead_rank`` 1..n in cascade order."""
    return rank_leads(cleaned_survivors(raw, rules, run_date, default_region))


FUNNEL_STAGES = ("raw", "valid_phone", "valid_email", "contact", "after_phone", "after_email", "after_name")
FEED_NAMES = ("map", "search", "directory")


def cleaning_funnel(raw: DataFrame, rules: list[DialRule], default_region: str = "IN",
                    passes: CascadePasses | None = None) -> DataFrame:
    """Rows at each cleaning stage, per feed and in total.

    ``removed`` is the previous filtering stage's count minus this one
    (contact compares with raw; the two validity counts remove nothing).
    The first four stages come from one aggregation over the normalized
    feeds; the pass counts from ``passes`` (built here when not given, e.g.
    when a job has already persisted them).
    """
    passes = passes or cascade_passes(raw, rules, (), default_region)
    normalized = normalize_contacts(
        raw.select(*[c for c in CASCADE_COLUMNS + ("website", "google_maps_url") if c in raw.columns]),
        rules, default_region)
    flags = {"raw": F.lit(True), "valid_phone": F.col("phone").isNotNull(),
             "valid_email": F.col("email").isNotNull(), "contact": has_contact()}
    scan = normalized.agg(*[
        F.count_if(cond & (F.col("feed") == f if f else F.lit(True))).alias(f"{stage}_{f or 'all'}")
        for stage, cond in flags.items() for f in (None,) + FEED_NAMES
    ])

    def row(stage: str) -> Column:
        return F.struct(F.lit(stage).alias("stage"), F.col(f"{stage}_all").alias("rows"),
                        *[F.col(f"{stage}_{f}").alias(f"{f}_rows") for f in FEED_NAMES])

    first = scan.select(F.explode(F.array(*[row(s) for s in flags])).alias("s")).select("s.*")

    def stage(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col("feed") == f).alias(f"{f}_rows") for f in FEED_NAMES]) \
            .select(F.lit(name).alias("stage"), "*")

    later = (stage(passes.after_phone, "after_phone").unionByName(stage(passes.after_email, "after_email"))
             .unionByName(stage(passes.after_name, "after_name")))
    stages = first.unionByName(later)
    # A window over the seven stages, not over their rows.
    position = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STAGES]), F.col("stage"))
    in_order = Window.orderBy(position)
    contact = FUNNEL_STAGES.index("contact")
    before = F.when(F.col("stage") == "contact", F.lag("rows", contact).over(in_order)) \
        .when(position > contact + 1, F.lag("rows").over(in_order))
    return stages.select(
        "stage", F.col("rows").cast("long").alias("rows"),
        F.coalesce(before - F.col("rows"), F.lit(0)).cast("long").alias("removed"),
        F.col("map_rows").cast("long").alias("map_rows"), F.col("search_rows").cast("long").alias("search_rows"),
        F.col("directory_rows").cast("long").alias("directory_rows"),
    )
