"""Chances that open leads are won, learned from how earlier outreach ended."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.text import utrim
from leadlake.operators.master import status_key
from leadlake.operators.ordering import sequence_rows
from leadlake.operators.outreach import CLOSED_STATUSES, classify_websites, dedup_dial_key, dial_keys, eligible_leads

WON_STATUSES = ("replied", "converted")
TRAITS = ("category", "city", "source", "rating", "has_website")
# Values of all traits share this many weights.
WEIGHTS = 1 << 14
# How strongly weights are held back, from hardly to almost entirely.
PENALTIES = (1e-4, 1e-3, 1e-2, 1e-1)
# One in so many past leads decides between the penalties.
FOLDS = 4


def with_traits(leads: DataFrame) -> DataFrame:
    """``master_seq, status`` and what a lead is judged by, as text: ratings in half stars, missing values empty."""
    def text(name: str) -> Column:
        return F.lower(F.coalesce(utrim(name), F.lit("")))

    stars = F.regexp_extract(F.coalesce("rating", F.lit("")), r"\d+(\.\d+)?", 0).try_cast("double")
    rating = F.coalesce((F.floor(stars * 2) / 2).cast("string"), F.lit(""))
    return classify_websites(leads).select("master_seq", "status", text("category").alias("category"), text("city").alias("city"),
                                           text("source").alias("source"), rating.alias("rating"), "has_website")


def fit(rows: DataFrame, penalty: float) -> LogisticRegressionModel:
    return LogisticRegression(labelCol="won", weightCol="n", regParam=penalty, standardization=False, tol=1e-4).fit(rows)


def learn(past: DataFrame) -> LogisticRegressionModel | None:
    """Weights of the traits, held back as strongly as suits leads that were set aside; None without both outcomes.

    ``past`` has ``features``, ``won`` (0 or 1), ``n`` (leads like this) and ``fold``.
    """
    seen = {(r["fold"] > 0, r["won"]) for r in past.select("fold", "won").distinct().collect()}
    if len({won for _, won in seen}) < 2:
        return None
    if len(seen) < 4:
        return fit(past, PENALTIES[1])
    known, unseen = past.where("fold > 0").cache(), past.where("fold = 0").cache()
    log_loss = MulticlassClassificationEvaluator(labelCol="won", weightCol="n", metricName="logLoss")
    best = min(PENALTIES, key=lambda penalty: log_loss.evaluate(fit(known, penalty).transform(unseen)))
    known.unpersist()
    unseen.unpersist()
    return fit(past, best)


def score_leads(master: DataFrame) -> DataFrame:
    """``master_seq, held_out, score, rank`` of the leads to contact and of every fifth past lead, which nothing is learned from.

    Past leads with equal traits and outcomes are counted together before
    the fit.  Where all past leads ended alike, every lead gets their smoothed
    share of wins.
    """
    hasher = FeatureHasher(inputCols=list(TRAITS), outputCol="features", numFeatures=WEIGHTS)
    ended = with_traits(master.where(status_key().isin(*CLOSED_STATUSES))).withColumn("held_out", F.col("master_seq") % 5 == 0)
    counts = ended.where("NOT held_out").groupBy(
        *TRAITS, status_key().isin(*WON_STATUSES).cast("int").alias("won"),
        F.pmod(F.xxhash64("master_seq"), F.lit(FOLDS)).alias("fold")).agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    queue = with_traits(dedup_dial_key(dial_keys(eligible_leads(master)))).withColumn("held_out", F.lit(False))
    leads = hasher.transform(queue.unionByName(ended.where("held_out")))
    model = learn(hasher.transform(counts))
    if model:
        scored = model.transform(leads).withColumn("score", vector_to_array("probability")[1])
    else:
        won, total = counts.agg(F.sum(F.col("won") * F.col("n")), F.sum("n")).first()
        scored = leads.withColumn("score", F.lit(((won or 0) + 1) / ((total or 0) + 2)))
    scored = scored.select("master_seq", "held_out", "score").checkpoint()
    ranked = sequence_rows(scored.where("NOT held_out"), [F.desc("score"), F.col("master_seq")], "rank")
    return ranked.unionByName(scored.where("held_out").withColumn("rank", F.lit(None).cast("long")))
