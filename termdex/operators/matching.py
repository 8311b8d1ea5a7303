"""Searches beyond plain keywords: required and excluded ones, and wildcards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def search_boolean(postings: DataFrame, clauses: DataFrame) -> DataFrame:
    """``(list_id, doc, score)``: the documents that match each search in ``clauses (list_id, term, role)``.

    A document must hold every ``required`` term, no ``excluded`` one, and at
    least one that is required or ``optional``.  Its score counts these,
    once for each clause that names them.  A term that occurs nowhere excludes
    nothing, and leaves a search that requires it without a match.
    """
    required, excluded = F.col("role") == "required", F.col("role") == "excluded"
    terms = clauses.groupBy("list_id", "term").agg(
        F.count_if(~excluded).alias("weight"), F.bool_or(required).alias("required"), F.bool_or(excluded).alias("excluded")
    )
    needed = terms.groupBy("list_id").agg(F.count_if("required").alias("needed"))
    held = postings.join(terms, "term").groupBy("list_id", "doc").agg(
        F.sum(F.col("tf") * F.col("weight")).alias("score"), F.count_if("required").alias("held"), F.bool_or("excluded").alias("excluded")
    )
    return held.join(needed, "list_id").where("held = needed AND NOT excluded AND score > 0").select("list_id", "doc", "score")


def _letter_pairs(text: Column) -> Column:
    """Every two neighbouring characters of ``text``, apart from wildcards."""
    runs = F.filter(F.split(text, "[*?]"), lambda run: F.length(run) > 1)
    return F.flatten(F.transform(runs, lambda run: F.transform(
        F.sequence(F.lit(1), F.length(run) - 1), lambda k: F.substring(run, k, F.lit(2))
    )))


def wildcard_terms(terms: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, term)``: the distinct ``terms (term)`` that each of the distinct ``patterns (pattern)`` covers whole.

    ``?`` stands for one letter, ``*`` for any number of them or none.  Terms are
    listed under their pairs of neighbouring letters, the start ``^`` and end ``$``
    included, and a pattern is compared only with those under its rarest pair.
    One that has no pair of letters is compared with all terms.
    """
    whole = lambda column: F.concat(F.lit("^"), F.col(column), F.lit("$"))
    listed = terms.select("term", F.explode(F.concat(F.array_distinct(_letter_pairs(whole("term"))), F.array(F.lit("")))).alias("pair"))
    sizes = listed.groupBy("pair").agg(F.count("*").alias("size"))
    pairs = patterns.select("pattern", F.explode(F.concat(F.array_distinct(_letter_pairs(whole("pattern"))), F.array(F.lit("")))).alias("pair"))
    # A pair that no term has is rarer than any other.
    rarest = pairs.join(sizes, "pair", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "pair"))["pair"].alias("pair")
    )
    escaped = F.regexp_replace("pattern", r"([\\%_])", r"\\$1")
    like = F.translate(escaped, "*?", "%_")
    return rarest.withColumn("like", like).join(listed, "pair").where("term LIKE like").select("pattern", "term")


def search_wildcards(postings: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, doc, terms, score)``: matching terms in each document, and how often they occur there."""
    matching = wildcard_terms(postings.select("term").distinct(), patterns.select("pattern").distinct())
    return postings.join(matching, "term").groupBy("pattern", "doc").agg(
        F.count("*").alias("terms"), F.sum("tf").alias("score")
    )
