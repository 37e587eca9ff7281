"""Scoring texts for toxicity with boosted trees over a few dense features.

Labelled texts give a lexicon of word beginnings that toxic texts use and
others don't.  How densely a text uses them, how close to a second-person
pronoun, its capitals, its punctuation and its obfuscated words feed the
trees, and an isotonic fit turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The lexicon and the trees are fitted on at most about this many labelled texts.
SAMPLE_ROWS = 40_000
LEXICON_SIZE = 2_000
# Word beginnings are looked up at these lengths, so endings don't matter.
STEMS = (4, 5)
# An entry needs this many toxic texts, and this log ratio of toxic to other texts.
MIN_TOXIC, MIN_RATIO = 3, 2.5
NEAR = 3
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros os".split())
PLAIN = str.maketrans("013457@$", "oieastas")
WORD = re.compile(r"[^\W_]+")
OBFUSCATED = re.compile(r"[^\W\d_]+(?:[0-9@$*]+[^\W\d_]+)+")

FEATURES = ("hits", "hit_density", "kinds", "near_you", "capitals", "shouting", "obfuscated")


def learn_lexicon(labelled: DataFrame) -> tuple[dict[str, tuple[int, int]], int, int]:
    """Word beginnings of toxic texts with their numbers of toxic and other texts, and both totals.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  The lexicon holds the
    ``LEXICON_SIZE`` most telling entries at most.
    """
    toxic, clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = toxic or 0, clean or 0
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEMS]))))
    counts = labelled.select("toxic", F.explode(stems).alias("stem")).where(F.length("stem") >= min(STEMS)) \
        .groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    ratio = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    best = counts.where((F.col("t") >= MIN_TOXIC) & (ratio >= MIN_RATIO)).orderBy(F.desc(ratio), "stem").limit(LEXICON_SIZE)
    return {r["stem"]: (r["t"], r["c"]) for r in best.collect()}, toxic, clean


def feature_reader(lexicon: dict[str, tuple[int, int]], toxic: int, clean: int) -> Callable[[str, int | None], tuple]:
    """A function giving the ``FEATURES`` of a text.

    For a text the lexicon was learned from, its own label is taken out of the
    counts first, so it looks to the trees as any new text does.
    """

    def known(label: int | None) -> frozenset:
        t, c = (0, 0) if label is None else (label, 1 - label)
        return frozenset(s for s, (a, b) in lexicon.items() if a - t >= MIN_TOXIC and math.log(
            (a - t + 0.5) / (toxic - t + 1) / (max(b - c, 0) + 0.5) * (clean - c + 1)) >= MIN_RATIO)

    entries = {label: known(label) for label in (None, 0, 1)}
    short, long = STEMS

    def read(text: str, label: int | None) -> tuple:
        stems = entries[label]
        lowered = text.lower()
        words = WORD.findall(lowered)
        found = [i for i, w in enumerate(words) if w[:short] in stems or w[:long] in stems]
        disguised = OBFUSCATED.findall(lowered)
        plain = [w.replace("*", "").translate(PLAIN) for w in disguised]
        hidden = sum(w[:short] in stems or w[:long] in stems for w in plain)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in found)
        n, chars = max(1, len(words)), max(1, len(text))
        return (float(len(found) + hidden), (len(found) + hidden) / n, float(len({words[i][:short] for i in found})),
                float(near), sum(map(str.isupper, text)) / chars if not text.islower() else 0.0,
                (text.count("!") + text.count("?")) / n, len(disguised) / n)

    return read


def add_features(texts: DataFrame, lexicon: tuple[dict, int, int]) -> DataFrame:
    """Replace ``text`` by its features; ``label``, if not NULL, says that the lexicon knows the text."""
    kept = [f for f in texts.schema if f.name != "text"]

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = feature_reader(*lexicon)
        for batch in batches:
            found = [read(t.as_py() or "", y) for t, y in zip(batch.column("text"), batch.column("label").to_pylist())]
            columns = list(zip(*found)) or [[] for _ in FEATURES]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(c, pa.float64()) for c in columns],
                                             [*[f.name for f in kept], *FEATURES])

    return texts.mapInArrow(read_all, T.StructType([*kept, *[T.StructField(f, T.DoubleType()) for f in FEATURES]]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``text`` by ``score``, the probability (0 to 1) that a text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the texts to learn
    from; no other column of ``docs`` but ``text`` counts.  Where several labels
    name one ``doc_id``, the highest holds.  NULL texts are empty ones.
    Without both toxic and other texts to learn from, every score is the share of toxic ones.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    part = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # The sample's size is bounded above, so it can go to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    lexicon = learn_lexicon(labelled.select("text", F.col("label").alias("toxic")))
    _, toxic, clean = lexicon
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score")] or [F.lit(0)]).alias("row")
    if not toxic or not clean:
        return docs.select(others, F.lit(toxic / max(1, toxic + clean)).alias("score")).select("row.*", "score")
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    seen = gather.transform(add_features(labelled, lexicon)).checkpoint().coalesce(8)
    held = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)) == 0
    trees = GBTClassifier(maxDepth=3, maxIter=8, stepSize=0.3, seed=1).fit(seen.where(~held))
    odds = vector_to_array("probability")[1].alias("odds")
    # Trees never saw the held part; where it is too small to have both kinds, all texts calibrate.
    tuned = trees.transform(seen).select("label", odds, held.alias("held")).checkpoint()
    apart = tuned.where("held").agg(F.countDistinct("label")).first()[0] == 2
    ladder = IsotonicRegression(featuresCol="odds", predictionCol="step") \
        .fit((tuned.where("held") if apart else tuned).select(F.col("label").cast("double"), "odds"))
    texts = docs.select(others, "text", F.lit(None).cast("int").alias("label"))
    scored = ladder.transform(trees.transform(gather.transform(add_features(texts, lexicon))).select("row", odds))
    return scored.select("row.*", F.least(F.greatest("step", F.lit(0.0)), F.lit(1.0)).alias("score"))
