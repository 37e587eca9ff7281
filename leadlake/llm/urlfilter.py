"""Judging URLs by a list of host and path rules of any size.

A blocked Bloom filter of the listed rules, one 64-bit word for each block,
passes the few lookup keys of a URL that may be listed.  Only those go into an
exact hash join with the list, which removes the false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_RULE = 16
BITS_SET = 4
# The filter is sent to every task, so it stays under 8 MB.  A longer list only
# lets more keys through to the exact join.
MAX_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    bits = F.lit(0).cast("long")
    for i in range(BITS_SET):
        place = F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_words(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of all ``key`` values: an array of ``blocks`` 64-bit words."""
    words = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))
    dense = keys.sparkSession.range(blocks).join(words, F.col("id") == F.col("block"), "left") \
        .select("id", F.coalesce("word", F.lit(0)).alias("word"))
    placed = F.sort_array(F.collect_list(F.struct("id", "word")))
    return dense.agg(F.transform(placed, lambda x: x["word"]).alias("words"))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` to URLs given by ``host`` and ``path`` (not NULL).

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path.  The longest
    fitting rule decides; URLs without one are allowed and have no ``rule``.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict",
                          F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).alias("shape"))
    blocks = min(MAX_BLOCKS, 1 << math.ceil(math.log2(max(1, listed.count() * BITS_PER_RULE / 64))))
    bloom = bloom_words(listed, blocks).scalar()
    # The different numbers of host labels and path characters among the rules say which keys to look up.
    shapes = listed.agg(F.collect_set("shape")).scalar()
    labels = F.size(F.split("host", r"\."))
    fitting = F.filter("shapes", lambda s: (s["labels"] <= labels) & (s["chars"] <= F.length("path")))
    keys = F.transform(fitting, lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
                                                   F.substring(F.col("path"), F.lit(1), s["chars"])))
    tried = urls.select("host", "path", shapes.alias("shapes")).select("host", "path", F.explode(keys).alias("key"))
    word = F.element_at(bloom, (_block(F.col("key"), blocks) + 1).cast("int"))
    possible = tried.where(word.bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key"))).distinct()
    best = F.max(F.struct(F.length("key").alias("chars"), "key", "verdict")).alias("best")
    judged = possible.join(listed.drop("shape"), "key").groupBy("host", "path").agg(best)
    return urls.join(judged, ["host", "path"], "left").select(
        *urls.columns, F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
