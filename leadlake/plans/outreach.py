"""Outreach jobs: the queue, drafts from stored responses, and whole cycles.

A cycle picks the next queued leads, drafts a message for each (repaired
generated text, or a template), appends the drafts to an outbox table and
writes a new master version in which those leads' phones are marked
contacted.  Cycles are idempotent per ``cycle_id``: a finished cycle's outbox
and master version are reused, never written twice.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.phones import dial_key
from leadlake.functions.text import utrim
from leadlake.operators import drafts as D
from leadlake.operators import lead_scores
from leadlake.operators import outreach as O
from leadlake.plans.inputs import master, master_for
from leadlake.session import checkpoint_root, work_dir
from leadlake.sources import master_log, sinks
from leadlake.sources.tables import table

DEFAULT_CONFIG = D.DraftConfig()


def eligible_leads(spark: SparkSession, base: str) -> DataFrame:
    """Master leads that may be queued: status exactly ``New`` and a phone of usable length."""
    return O.eligible_leads(master(spark, base)).select("master_seq", "phone")


def dial_keys(spark: SparkSession, base: str) -> DataFrame:
    """A dialable key per eligible lead; keys too short to dial are dropped."""
    return O.dial_keys(O.eligible_leads(master(spark, base))).select("master_seq", "clean_phone")


def dedup_dial_key(spark: SparkSession, base: str) -> DataFrame:
    """The first eligible lead per dial key in master order, so a shared number is contacted once."""
    keyed = O.dial_keys(O.eligible_leads(master(spark, base))).select("master_seq", "clean_phone")
    return O.dedup_dial_key(keyed)


def classify_websites(spark: SparkSession, base: str) -> DataFrame:
    """Whether each master lead has its own website; social, short-link and aggregator URLs are blanked."""
    return O.classify_websites(master(spark, base)).select("master_seq", "has_website", "site")


def queue_items(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated eligible leads projected to the queue fields, with defaults for gaps."""
    return O.queue_items(master(spark, base))


def outreach_queue(spark: SparkSession, base: str, n: int = 10, cap: int = 40) -> DataFrame:
    """The next outreach batch: the first queue items in master order, with no scoring."""
    q = O.outreach_queue(O.queue_items(master(spark, base)), n, cap)
    return q.select("queue_rank", "master_seq", "business_name", "category", "city", "has_website", "rating",
                    "clean_phone")


def score_leads(spark: SparkSession, base: str) -> DataFrame:
    """The open leads ranked by their chance of success, learned from earlier outreach, with the scores of held-out past leads."""
    checkpoint_root(spark)
    return lead_scores.score_leads(master(spark, base))


def assign_batches(spark: SparkSession, base: str, size: int = 10, start: str = "2027-01-01 00:00:00",
                   every_hours: int = 6) -> DataFrame:
    """Queue items numbered into fixed-size batches, each with its time slot."""
    return O.assign_batches(O.queue_items(master(spark, base)), size, start, every_hours)


def assign_offers(spark: SparkSession, base: str) -> DataFrame:
    """One of six offers per queued lead, from website presence and category."""
    return D.assign_offers(O.queue_items(master(spark, base))).select("master_seq", "offer")


def draft_requests(spark: SparkSession, base: str, cycle_id: str = "cyc0001") -> DataFrame:
    """One chat-model request per queued lead, as a table to hand to the model service."""
    return D.draft_requests(O.queue_items(master(spark, base)), cycle_id, DEFAULT_CONFIG)


def lead_fields(master_df: DataFrame) -> DataFrame:
    """Queue-style fields for every master row (not only eligible ones), for drafts and cards."""
    keyed = O.classify_websites(master_df).withColumn("_k", dial_key("phone"))
    return keyed.select(
        "master_seq", "business_name", "category", "city", "phone", "rating", "google_maps_url",
        "has_website", F.col("site").alias("website"),
        F.when(F.length("_k") >= 12, F.col("_k")).alias("clean_phone"),
    )


def attach_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each stored model response paired with its lead, with the generated text pulled out."""
    return D.attach_responses(table(spark, base, "model_responses"), master(spark, base))


def sanitize_drafts(spark: SparkSession, base: str, sender: str = DEFAULT_CONFIG.sender) -> DataFrame:
    """Generated messages repaired: quotes, placeholders, greetings, emoji, punctuation, signature."""
    return D.sanitize_drafts(attach_responses(spark, base), sender)


def fallback_drafts(spark: SparkSession, base: str) -> DataFrame:
    """A template message for each response without generated text, by website presence and category."""
    m = master(spark, base)
    attached = D.attach_responses(table(spark, base, "model_responses"), m)
    return D.fallback_drafts(attached, lead_fields(m).drop("phone"), DEFAULT_CONFIG)


def drafted(responses: DataFrame, master_df: DataFrame, config: D.DraftConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every response with its lead's fields, its kind and its final message."""
    parsed = D.parse_responses(responses)
    fields = lead_fields(master_df)
    joined = parsed.join(fields, "master_seq", "left")
    business = D.business_label("business_name")
    repaired = D.with_sanitized(joined, F.coalesce("content", F.lit("")), business, config.sender, "_repaired")
    template = D.fallback_template("has_website", "category")
    message = F.when(F.col("content_kind") == "text", F.col("_repaired")) \
        .otherwise(D.fallback_message(template, business, F.col("rating"), config))
    return repaired.select(
        *joined.columns,
        F.when(F.col("content_kind") == "text", F.lit("generated")).otherwise(F.lit("fallback")).alias("kind"),
        message.alias("message"),
    )


def draft_messages(spark: SparkSession, base: str) -> DataFrame:
    """A final message for every stored response: repaired generated text, or a template."""
    d = drafted(table(spark, base, "model_responses"), master(spark, base))
    return d.select("request_id", "master_seq", "clean_phone", "kind", "message")


def chat_links(spark: SparkSession, base: str) -> DataFrame:
    """A chat deep link per draft: the dial key plus the percent-encoded message."""
    d = drafted(table(spark, base, "model_responses"), master(spark, base)).where(F.col("clean_phone").isNotNull())
    return d.select("request_id", D.chat_link("clean_phone", "message").alias("wa_link"))


def review_cards(spark: SparkSession, base: str) -> DataFrame:
    """An HTML card per draft, for a person to review before anything is sent."""
    d = drafted(table(spark, base, "model_responses"), master(spark, base)).where(F.col("clean_phone").isNotNull())
    link = D.chat_link("clean_phone", "message")
    card = D.review_card(D.business_label("business_name"), "category", "city", "rating", "phone", "website",
                         "message", link, "google_maps_url")
    return d.select("request_id", card.alias("card"))


def write_drafts(master_df: DataFrame, responses: DataFrame, cycle_id: str, outbox_root: str,
                 config: D.DraftConfig = DEFAULT_CONFIG, n: int = 10, cap: int = 40) -> DataFrame:
    """The drafts of one cycle for the next queued leads, as stored in the outbox.

    The queue holds at most ``min(cap, n)`` rows, so it is broadcast to pick
    its responses out of the response table without shuffling that table.
    """
    spark = master_df.sparkSession
    outbox = sinks.finished_version(spark, outbox_root, cycle_id, key="cycle_id")
    if outbox:
        return spark.read.parquet(outbox)

    queue = O.outreach_queue(O.queue_items(master_df), n, cap)
    queued = queue.withColumn("request_id", D.request_id(cycle_id))
    parsed = D.parse_responses(responses).drop("master_seq", "cycle_id")
    # Pick this cycle's responses with a broadcast of the tiny queue, then
    # attach them to the queue (both sides are now at most k rows).
    matched = parsed.join(F.broadcast(queued.select("request_id")), "request_id")
    joined = queued.join(matched, "request_id", "left")
    business = D.business_label("business_name")
    repaired = D.with_sanitized(joined, F.coalesce("content", F.lit("")), business, config.sender, "_repaired")
    message = F.when(F.col("content_kind") == "text", F.col("_repaired")) \
        .otherwise(D.fallback_message(D.fallback_template(), business, F.col("rating"), config))
    drafts_df = repaired.select(
        "master_seq", "queue_rank", "request_id", "clean_phone", message.alias("message"),
    ).withColumn("wa_link", D.chat_link("clean_phone", "message")).withColumn("cycle_id", F.lit(cycle_id))
    return spark.read.parquet(sinks.write_version(drafts_df, outbox_root, cycle_id, key="cycle_id"))


def mark_drafted(spark: SparkSession, base: str, out: str, cycle_id: str, drafts_df: DataFrame) -> None:
    """Write the master version in which the leads of a cycle's drafts are contacted."""
    master_df, parent = master_for(spark, base, f"{out}/master", cycle_id)
    marks = drafts_df.join(master_df.select("master_seq", "phone"), "master_seq").select(utrim("phone").alias("phone"))
    # A cycle drafts at most a queue's worth of leads, so their phones are broadcast and the master isn't shuffled.
    master_log.write(O.mark_contacted(master_df, F.broadcast(marks)).drop("changed"), f"{out}/master", cycle_id, parent)


def run_cycle(spark: SparkSession, base: str, cycle_id: str, out: str) -> DataFrame:
    """Run one outreach cycle on the newest master under ``out``; return its drafts.

    A cycle that stopped between its drafts and its master version is finished
    first, so that nobody it drafted is drafted again.
    """
    done = {v.run for v in master_log.history(spark, f"{out}/master")}
    for earlier, path in sinks.finished_versions(spark, f"{out}/outbox", "cycle_id"):
        if earlier not in done:
            mark_drafted(spark, base, out, earlier, spark.read.parquet(path))
    current, _ = master_for(spark, base, f"{out}/master", cycle_id)
    drafts_df = write_drafts(current, table(spark, base, "model_responses"), cycle_id, f"{out}/outbox")
    if not master_log.version_of(spark, f"{out}/master", cycle_id):
        mark_drafted(spark, base, out, cycle_id, drafts_df)
    return drafts_df


def outreach_cycle(spark: SparkSession, base: str, cycle_id: str = "cyc0001", out: str | None = None) -> DataFrame:
    """One cycle over the stored master and responses; returns the cycle's drafts."""
    out = out or work_dir(spark, "outreach")
    return run_cycle(spark, base, cycle_id, out).select("master_seq", "queue_rank", "request_id", "clean_phone", "message", "wa_link")


def drain_outreach(spark: SparkSession, base: str, cycles: int = 4, out: str | None = None) -> DataFrame:
    """Successive cycles, each on the master the previous one left, until ``cycles`` or an empty queue."""
    out = out or work_dir(spark, "drain")
    parts = []
    for k in range(1, cycles + 1):
        cycle_id = f"cyc{k:04d}"
        if O.queue_items(master_for(spark, base, f"{out}/master", cycle_id)[0]).isEmpty():
            break
        parts.append(run_cycle(spark, base, cycle_id, out).select("master_seq", F.lit(k).alias("cycle"), F.col("queue_rank").cast("int")))
    result = spark.createDataFrame([], "master_seq long, cycle int, queue_rank int")
    for p in parts:
        result = result.unionByName(p)
    return result


def outbox_history(spark: SparkSession, out: str) -> DataFrame:
    """Every draft that the finished cycles under ``out`` handed over, with its cycle, request id, message and link,
    to audit what was sent to whom and when.  Only reads."""
    written = [path for _, path in sinks.finished_versions(spark, f"{out}/outbox", "cycle_id")]
    columns = "cycle_id string, queue_rank int, master_seq long, request_id string, clean_phone string, message string, wa_link string"
    if not written:
        return spark.createDataFrame([], columns)
    return spark.read.parquet(*written).select(*[c.split()[0] for c in columns.split(", ")])


# SQL statements (DuckDB dialect) of what the queue jobs return, written
# independently of the DataFrame code as checks of it: the shared WITH clause
# of the queue stages, then one SELECT per job.
QUEUE_STAGES_SQL = (Path(__file__).parent / "queue_stages.sql").read_text()

ELIGIBLE_LEADS_SQL = QUEUE_STAGES_SQL + "SELECT master_seq, phone FROM eligible"

DIAL_KEYS_SQL = QUEUE_STAGES_SQL + "SELECT master_seq, clean_phone FROM dialable"

DEDUP_DIAL_KEY_SQL = QUEUE_STAGES_SQL + "SELECT master_seq, clean_phone FROM first_per_key"

QUEUE_ITEMS_SQL = QUEUE_STAGES_SQL + "SELECT * FROM queue"

OUTREACH_QUEUE_SQL = QUEUE_STAGES_SQL + """
SELECT row_number() OVER (ORDER BY master_seq), master_seq, business_name, category, city, has_website, rating,
       clean_phone
FROM queue ORDER BY master_seq LIMIT 10
"""

ASSIGN_BATCHES_SQL = QUEUE_STAGES_SQL + """
SELECT master_seq, rank, (rank - 1) // 10,
       TIMESTAMP '2027-01-01 00:00:00' + to_hours(CAST(((rank - 1) // 10) * 6 AS BIGINT))
FROM (SELECT master_seq, row_number() OVER (ORDER BY master_seq) AS rank FROM queue)
"""

CLASSIFY_WEBSITES_SQL = (Path(__file__).parent / "classify_websites.sql").read_text()

ASSIGN_OFFERS_SQL = QUEUE_STAGES_SQL + """
SELECT master_seq,
       CASE WHEN has_website = 'NO' THEN 'website'
            WHEN regexp_matches(lower(category), 'restaurant|cafe|bakery|food') THEN 'order_auto_reply'
            WHEN regexp_matches(lower(category), 'salon|spa|beauty') THEN 'slot_booking'
            WHEN regexp_matches(lower(category), 'gym|fitness|yoga') THEN 'membership_auto_reply'
            WHEN regexp_matches(lower(category), 'dental|doctor|clinic') THEN 'appointment_booking'
            ELSE 'review_replies' END
FROM queue
"""
