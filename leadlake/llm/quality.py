"""Text quality by weak supervision.

Simple rules each call a text good or bad or abstain.  How far each rule can
be trusted is estimated from how the rules agree over the whole corpus, by
expectation maximisation, and the posterior probability of good quality
replaces the demand that a text pass every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.rows import SPACES, let, word_array

SYMBOLS = "#*$%&|<>"
GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (GOOD, ABSTAIN, BAD)
ROUNDS = 8
# Added to every count of votes, as a part of all texts, so that no rate is 0.
SMOOTHING = 1e-4


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds at least twice."""

    def covered(w: Column) -> Column:
        last = F.size(w) - 3
        windows = F.transform(F.sequence(F.lit(0), last),
                              lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))

        def repeats(s: Column) -> Column:
            again = F.filter(s, lambda x, j: ((j > 0) & (F.get(s, j - 1)["h"] == x["h"]))
                             | ((j < last) & (F.get(s, j + 1)["h"] == x["h"])))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(last > 0, let(F.sort_array(windows), repeats)).otherwise(0)

    return let(words, covered)


def without(text: Column, characters: str) -> Column:
    """The number of characters of a text that are not among ``characters``."""
    return F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts that the rules look at; a NULL text is empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    words = word_array(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    return docs.select(
        *[c for c in docs.columns if c != "text"],
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("r"))).alias("_w"),
        without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d"))).alias("_l"),
        capitals.alias("n_capitals"), (F.length(text) - without(text, "!")).alias("n_shouts"),
        (F.length(text) - without(text, ".?")).alias("n_stops"), (F.length(text) - without(text, "0123456789")).alias("n_digits"),
    ).withColumns({"n_words": F.col("_w.n"), "n_repeat_words": F.col("_w.r"), "n_lines": F.col("_l.n"),
                   "n_dup_lines": F.col("_l.d").cast("long")}).drop("_w", "_l")


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``text_measures``.

    A rule that looks for one defect has nothing to say about texts without
    it, so it abstains there.  Measures that rise together share a rule, as
    the estimate takes rules for independent.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    per_word = lambda name: F.col(name) / words
    never = F.lit(False)
    return {
        "symbols": vote(per_word("n_symbols") > 0.1, never),
        "repetition": vote((per_word("n_repeat_words") > 0.3) | (F.col("n_dup_lines") > 0.3 * F.col("n_lines")), never),
        "shouting": vote((F.col("n_capitals") / chars > 0.3) | (per_word("n_shouts") > 0.1), never),
        "sentences": vote(per_word("n_stops") < 0.01, per_word("n_stops").between(0.03, 0.35)),
        "digits": vote(F.col("n_digits") / chars > 0.5, never),
        "word_length": vote(~(F.col("word_chars") / words).between(2, 15), never),
    }


def estimate_rates(patterns: DataFrame, names: list[str]) -> dict[str, Column]:
    """The weight of every kind of text given a row of votes; weights are relative to each other.

    The kinds are ``good`` and, as texts rarely have more than one defect, a
    bad kind for each rule.  ``patterns`` has one row for each combination of
    votes, with its number of texts ``n``.  Texts start as the kind of the
    rules that call them bad, else as good.  Every round then counts how each
    rule votes on each kind, and deals the texts out again by their posterior.
    """
    kinds = ["good", *names]
    blamed = {name: F.when(F.col(name) == BAD, 1.0).otherwise(0.01) for name in names}
    weights = {"good": F.when(F.least(*names) == BAD, 0.1).otherwise(1.0), **blamed}
    for _ in range(ROUNDS):
        total = sum(weights.values(), F.lit(0.0))
        dealt = patterns.withColumns({f"_{k}": F.col("n") * w / total for k, w in weights.items()})
        sums = dealt.agg(F.sum("n").alias("n"), *[F.sum(f"_{k}").alias(k) for k in kinds], *[
            F.sum(F.when(F.col(name) == v, F.col(f"_{k}"))).alias(f"{name} {v} {k}")
            for name in names for v in VOTES for k in kinds]).first()
        smooth = SMOOTHING * ((sums["n"] or 0) + 1)
        for k in kinds:
            mass = (sums[k] or 0.0) + 3 * smooth
            weight = F.lit(mass)
            for name in names:
                rate = {v: ((sums[f"{name} {v} {k}"] or 0.0) + smooth) / mass for v in VOTES}
                weight = weight * F.when(F.col(name) == GOOD, rate[GOOD]).when(F.col(name) == BAD, rate[BAD]).otherwise(rate[ABSTAIN])
            weights[k] = weight
    return weights


def weigh_quality(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its measures, the votes and the probability ``quality`` that it is a good text."""
    votes = rule_votes()
    judged = text_measures(docs).withColumns(votes).checkpoint()
    patterns = judged.groupBy(*votes).agg(F.count(F.lit(1)).alias("n")).coalesce(1).checkpoint()
    weights = estimate_rates(patterns, list(votes))
    return judged.withColumn("quality", weights["good"] / sum(weights.values(), F.lit(0.0)))
