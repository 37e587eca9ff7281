"""The text operators with production parameters over a folder of stored tables.

Each job reads whole tables and returns one row for each document, piece or
page.  NULL texts count as empty, and repeated rows each keep a row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import (
    audit, backoff, mixing, packing, passages, periodic, quality, rows, running, sharding, simhash, sketches, toxicity, urlfilter, warc,
)
from leadlake.operators.ordering import sequence_rows
from leadlake.session import work_dir
from leadlake.sources.tables import table

SEQUENCE_TOKENS = 2048
SHARDS = 16

# Weight curves for sources in turn: their areas are 5, 2 and 1.  Training
# leans on the first kind early and on the others later.
CURVES = ((6.0, 5.0, 4.0), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
MIX_SHARE = 1.5
MIX_REPEATS = 2


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens, one row for each piece."""
    return packing.pack_documents(table(spark, base, "documents"), os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)


def source_curves(docs: DataFrame) -> DataFrame:
    """The weight curve of every source: kinds of curve take turns in code point order, NULL last."""
    named = docs.select("source").distinct().withColumn("_missing", F.col("source").isNull())
    numbered = sequence_rows(named, [F.col("_missing"), F.col("source")], "source_no", start=0)
    curves = F.array(*[F.array(*map(F.lit, c)) for c in CURVES])
    kind = (F.col("source_no") % len(CURVES)).cast("int")
    return numbered.select("source", "source_no", curves[kind].alias("curve"))


def mixed(docs: DataFrame) -> DataFrame:
    """``row, doc_id, size, source_size, target, times`` of every document of a ``rows.stored`` table under the mix."""
    sized = docs.select(rows.row_key(docs).alias("row"), "doc_id", "source",
                        F.coalesce(rows.word_count(F.col("text")), F.lit(0)).alias("size")).checkpoint()
    return mixing.curriculum_mix(sized, source_curves(sized), MIX_SHARE, MIX_REPEATS)


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words the training mix takes of every document, repeats counted, and at which ``times`` (0 to 1) of training.

    Documents come in the order in which training first takes them, those left out last.
    """
    rows.checkpoints(spark)
    mix = mixed(rows.stored(table(spark, base, "documents")))
    return mixing.in_training_order(mix, F.get("times", F.lit(0)), F.col("row")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"), "times")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together, with their place in the shard."""
    rows.checkpoints(spark)
    docs = table(spark, base, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.unhex(F.md5(text)).alias("digest")).checkpoint()
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes"))
    placed = sized.join(sharding.balanced_shards(groups, "digest", "bytes", SHARDS), "digest")
    order = [F.col("doc_id"), F.col("digest")]
    return running.running_sum(placed, ["shard"], order, F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


# Hosts and paths whose pages are blocked or allowed.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """The rule that fits each page's URL best, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, base, "pages").select("page_id", urlfilter.url_host(F.col("url")).alias("host"),
                                               urlfilter.url_path(F.col("url")).alias("path"))
    return urlfilter.judge_urls(pages, rules)


MIN_WORDS = 50
KEEP_QUALITY = 0.5


def weigh_documents(spark: SparkSession, base: str) -> DataFrame:
    """The quality counts of every document and whether it is kept: not too short or repetitive, and probably good."""
    rows.checkpoints(spark)
    judged = quality.weigh_quality(table(spark, base, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= KEEP_QUALITY)).alias("kept"), "quality")


TOXIC_SCORE = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a fixed quarter by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels."""
    rows.checkpoints(spark)
    labels = table(spark, base, "labels").where(~held_out())
    scored = toxicity.score_toxicity(table(spark, base, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    rows.checkpoints(spark)
    found = simhash.near_duplicate_groups(table(spark, base, "documents").select("doc_id", "text"), "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they and the next document's are.

    The edited text has its second half replaced by the beginning of the next
    document in descending order of ids.
    """
    texts = table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = sketches.with_next(texts, "doc_id", "text", "next")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    cut = paired.withColumn("edited", edited)
    sketched = F.struct(*[sketches.sketch(F.col(c)).alias(c) for c in ("text", "edited", "next")])
    found = rows.let(sketched, lambda d: F.struct(
        sketches.fingerprint(d["text"]).alias("fingerprint"), sketches.fingerprint(d["edited"]).alias("edited_fingerprint"),
        sketches.likeness(d["text"], d["edited"]).alias("near_edited"), sketches.likeness(d["text"], d["next"]).alias("near_next")))
    return cut.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                      found.alias("found")).select("doc_id", "n_chars", "edited_sha256", "found.*")


def score_language(spark: SparkSession, base: str) -> DataFrame:
    """How well the corpus predicts the words of every document: the mean log score per word."""
    rows.checkpoints(spark)
    docs = rows.stored(table(spark, base, "documents"))
    keyed = docs.select(F.struct("doc_id", rows.row_key(docs).alias("row")).alias("key"), "text")
    scored = backoff.score_documents(keyed, "key")
    return scored.select("key.doc_id", "n_words", "log_score")


# The place of documents without an id in the reading order.
UNNAMED = (1 << 63) - 1


def in_reading_order(docs: DataFrame) -> DataFrame:
    """``row, place, text`` of a ``rows.stored`` table, ``place`` being the ``doc_id``; documents without one come last."""
    return docs.select(F.xxhash64(rows.row_key(docs)).alias("row"), F.coalesce("doc_id", F.lit(UNNAMED)).alias("place"), "text")


def remove_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    rows.checkpoints(spark)
    cut = passages.remove_repeats(in_reading_order(rows.stored(table(spark, base, "documents"))))
    return cut.select(F.when(F.col("place") != UNNAMED, F.col("place")).alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


ARCHIVE_DATE = "2027-01-01T00:00:00Z"


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages as captures in WARC archives, with what each holds when read back: its payload, or which page it repeats."""
    pages = rows.stored(table(spark, base, "pages"))
    path = work_dir(spark, "archives")
    warc.write_archives(warc.find_revisits(warc.named_captures(pages, "page_id", "url", "html")), path, ARCHIVE_DATE)
    # Without their payloads the records are small, and the archives are read only once.
    captures = warc.assemble_captures(warc.read_records(spark, path, with_payload=False).checkpoint())
    named = captures.withColumn("name", F.regexp_extract(F.col("metadata.payload").cast("string"), r"^capture: (\S+)", 1))
    page = lambda name: F.when(F.col(name) != "-", F.col(name)).cast("long")
    return warc.resolve_revisits(named, "name").select(
        page("name").alias("page_id"), F.when(F.col("type") == "revisit", F.col("http_length")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.substring_index("declared_digest", ":", -1)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("original").alias("refers_to"))


def audit_filters(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each source at every step of all 120 orders, and how much of it was good or toxic."""
    rows.checkpoints(spark)
    marks = table(spark, base, "labels").where("doc_id IS NOT NULL").groupBy("doc_id") \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = audit.judge_texts(table(spark, base, "documents")).join(marks, "doc_id", "left")
    flags = {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}
    return audit.audit_filters(judged.withColumns(flags))


def report_runs(docs: DataFrame) -> DataFrame:
    """For every document (``doc_id, text``) its runs of repeated words in brief: how many, the one that repeats most often,
    and digests of all runs and of the text without the repeats."""
    found = periodic.find_periodic_runs(docs, "doc_id")
    times = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"),
                                                   (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.array_max(times))
    return top.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
                      (-F.col("top.period")).alias("period"), F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
                      F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
