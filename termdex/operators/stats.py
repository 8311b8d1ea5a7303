"""Index statistics: per term, per document, the most frequent terms, and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.functions.text import term_array


def term_stats(postings: DataFrame) -> DataFrame:
    """``(term, df, cf)``: documents holding the term, and its total occurrences."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )


def doc_stats(corpus: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """``(doc, n_tokens, n_terms)`` for a corpus with one row per document.

    A pure projection: no shuffle.  Documents without tokens or with null text
    get zeros.
    """
    terms = F.coalesce(term_array(F.col(text)), F.array().cast("array<string>"))
    return corpus.select(
        F.col(doc).alias("doc"),
        F.size(terms).cast("bigint").alias("n_tokens"),
        F.size(F.array_distinct(terms)).cast("bigint").alias("n_terms"),
    )


def collection_frequencies(corpus: DataFrame, text: str = "text") -> DataFrame:
    """``(term, cf)``: total occurrences per term, counted map-side before the shuffle."""
    return (
        corpus.select(F.explode(term_array(F.col(text))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("cf"))
    )


def top_terms(corpus: DataFrame, limit: int = 100, text: str = "text") -> DataFrame:
    """``(term, cf, position)``: the ``limit`` most frequent terms, cf descending, then term."""
    order = [F.col("cf").desc(), F.col("term").asc()]
    best = collection_frequencies(corpus, text).orderBy(*order).limit(limit)
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def document_frequencies(corpus: DataFrame, text: str = "text") -> DataFrame:
    """``(term, df)`` for a corpus with one row per document.

    Each row contributes each of its distinct terms once, so the count per
    term is its document frequency without ever forming ``(term, doc)``
    pairs: partial counts are combined map-side and only ``(term, count)``
    crosses the shuffle.
    """
    distinct_terms = F.array_distinct(term_array(F.col(text)))
    return (
        corpus.select(F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def vocabulary_size_estimate(corpus: DataFrame, text: str = "text",
                             relative_error: float = 0.01) -> DataFrame:
    """``(n_terms_estimate)``: a HyperLogLog++ estimate of the number of distinct terms.

    Each task keeps one fixed-size sketch, so memory does not grow with the
    vocabulary.
    """
    distinct_terms = F.array_distinct(term_array(F.col(text)))
    return corpus.select(F.explode(distinct_terms).alias("term")).agg(
        F.approx_count_distinct("term", relative_error).cast("double").alias("n_terms_estimate")
    )


def top_terms_estimate(corpus: DataFrame, limit: int, text: str = "text", tracked: int = 1_000_000) -> DataFrame:
    """``(term, cf_estimate)`` for the ``limit`` most frequent terms, by a frequent-items sketch.

    Each task counts at most ``tracked`` terms at a time.  Rare terms make room
    for others, so the vocabulary may be larger; the counts of common terms
    stay within a few occurrences per million of the truth.
    """
    terms = corpus.select(F.explode(term_array(F.col(text))).alias("term"))
    best = terms.agg(F.expr(f"approx_top_k(term, {limit}, {tracked})").alias("best"))
    return best.select(F.inline("best")).select(
        F.col("item").alias("term"), F.col("count").cast("double").alias("cf_estimate")
    )
