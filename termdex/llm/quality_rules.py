"""Weak supervision over quality rules, in DataFrame functions only.

Each rule looks at one property of a text and votes that it is good or bad, or
abstains.  How far a rule can be trusted isn't set by hand:
expectation-maximisation estimates it from how the rules agree over the whole
corpus.  A text's posterior probability of being good then weighs all votes,
instead of demanding that it pass every rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdex.llm.store import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
# Symbols and shouts: everything else is cut from a text before they are counted.
UNMARKED = "[^#*$%&|<>!?]+"

# Each rule: the SQL conditions for a vote "good" and for a vote "bad".  It
# abstains where neither holds.
RULES = {
    "word_length": (
        "word_chars BETWEEN 3 * n_words AND 9 * n_words",
        "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    ),
    "symbols": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("n_lines >= 3 AND n_dup_lines = 0", "5 * n_dup_lines > n_lines"),
    "repeated_words": ("20 * n_repeat_words <= n_words", "4 * n_repeat_words > n_words"),
    "marked_words": ("50 * n_marked <= n_words", "10 * n_marked > n_words"),
}

# First guess of how often a rule votes bad, abstains or votes good on a good and on a bad text.
FIRST_GUESS = {"good": (0.02, 0.18, 0.8), "bad": (0.4, 0.2, 0.4)}
ROUNDS = 50


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts that the rules read, for each row of ``docs``, beside the struct ``document`` of its columns.

    ``n_repeat_words`` counts the words in windows of three words that occur
    twice or more in the text, ``n_dup_lines`` the lines with a word that equal
    an earlier line.  A null text has no words.
    """
    words = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "document",
        F.regexp_replace("text", UNMARKED, " ").alias("marks"),
        F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')").alias("lines"),
    )
    counted = words.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.translate("marks", " !?", "")).cast("long").alias("n_symbols"),
        F.size(F.array_remove(F.split("marks", " "), "")).cast("long").alias("n_marked"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"
        ).alias("windows"),
    )
    # Windows are sorted only where one occurs twice; equal ones are then neighbours.
    ordered = counted.withColumn(
        "ordered",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows)"
            " THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END"
        ),
    ).drop("windows")
    places = ordered.withColumn(
        "places",
        F.expr(
            "sort_array(transform(filter(ordered, (x, k) ->"
            " x.h <=> get(ordered, k - 1).h OR x.h <=> get(ordered, k + 1).h), x -> x.i))"
        ),
    ).drop("ordered")
    return places.withColumn(
        "n_repeat_words",
        F.expr(
            "coalesce(aggregate(places, struct(0L AS n, -3 AS last),"
            " (s, p) -> struct(s.n + least(3, p - s.last) AS n, p AS last), s -> s.n), 0L)"
        ),
    ).drop("places")


def add_votes(measures: DataFrame) -> DataFrame:
    """``votes``: for each rule 1 (good), -1 (bad) or 0 (abstains)."""
    votes = [
        F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0).cast("byte") for good, bad in RULES.values()
    ]
    return measures.withColumn("votes", F.array(*votes))


def estimate_weights(patterns: list[tuple[list[int], int]]) -> tuple[float, list[list[float]]]:
    """Log odds that a text is good: before any vote, and what each vote of each rule adds.

    Expectation-maximisation estimates how each rule votes on good and on bad
    texts.  ``patterns`` holds each distinct row of votes with its number of
    texts: at most three to the power of the number of rules, however large
    the corpus.  Weights are listed for the votes bad, abstain and good.  A
    rule that turns out to vote at random weighs nothing, and none counts
    against its own vote.
    """
    guess = [math.log(g / b) for g, b in zip(FIRST_GUESS["good"], FIRST_GUESS["bad"], strict=True)]
    share, weights = 0.0, [guess] * len(RULES)
    for _ in range(ROUNDS if patterns else 0):
        good = bad = 1.0
        # One text of either kind stands behind each vote, so none is impossible.
        seen = [[[1.0, 1.0] for _ in range(3)] for _ in RULES]
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-share - sum(w[v + 1] for w, v in zip(weights, votes, strict=True))))
            good, bad = good + n * p, bad + n * (1 - p)
            for rule, v in zip(seen, votes, strict=True):
                rule[v + 1][0] += n * p
                rule[v + 1][1] += n * (1 - p)
        share = math.log(good / bad)
        weights = [[math.log(g / (good + 2)) - math.log(b / (bad + 2)) for g, b in rule] for rule in seen]
        for w in weights:
            w[0], w[2] = min(w[0], 0.0), max(w[2], 0.0)
    return share, weights


def posterior(share: float, weights: list[list[float]]) -> Column:
    """Probability that a text is good, given its ``votes``."""
    odds = F.lit(share)
    for k, w in enumerate(weights):
        odds = odds + F.array(*map(F.lit, w))[F.col("votes")[k] + 1]
    return 1 / (1 + F.exp(-odds))


def rate_quality(
    docs: DataFrame, text: str = "text", carry: list[str] | None = None, least_words: int = 50
) -> DataFrame:
    """Measures, ``quality`` (posterior), ``base_failed`` and ``kept`` of each row of ``docs``.

    The columns in ``carry`` (all, if not given) come along in the struct
    ``document``, so none can clash with a measure.  A text fails outright with
    fewer than ``least_words`` words or with over half of them in repeated
    windows; with one or more ``least_words``, so do null and empty texts.  Others are kept if they are more likely good than
    not.  Repeated rows are rated alike, and an empty table gives no rows.
    """
    measures = text_measures(docs, text)
    if carry is not None:
        measures = measures.withColumn("document", F.struct(*[F.col("document")[c].alias(c) for c in carry]))
    failed = F.expr(f"n_words < {least_words} OR 100 * n_repeat_words > 50 * n_words")
    votes = stored(add_votes(measures).withColumn("base_failed", failed), "quality-votes")
    patterns = [(list(r.votes), r["count"]) for r in votes.where("NOT base_failed").groupBy("votes").count().collect()]
    return (
        votes.withColumn("quality", posterior(*estimate_weights(patterns)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def keep_good_documents(docs: DataFrame, text: str = "text", least_words: int = 1) -> DataFrame:
    """The rows of ``docs`` that ``rate_quality`` keeps, with their columns.

    Being short doesn't make a text bad, so unless ``least_words`` says
    otherwise, the votes decide on every text with a word.
    """
    return rate_quality(docs, text, least_words=least_words).where("kept").select("document.*")
