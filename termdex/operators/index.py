"""Building, nesting, flattening, sharding, sorting and merging postings.

Flat postings ``(term, doc, tf)`` are the canonical index: they are what is
stored and searched.  The nested form (one row per term with its whole
posting list) and the text layout are produced only on request, because a
common term's list grows with the corpus and must fit in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdex.operators.ranking import ordinal_rank
from termdex.operators.tokenize import tokenize

DUPLICATE_POLICIES = ("sum", "last", "all")


def term_frequencies(occurrences: DataFrame) -> DataFrame:
    """Postings ``(term, doc, tf)``: the number of occurrences of each term in each doc.

    Partial counts are taken before the shuffle, so a document that holds a
    third of the corpus sends one row per distinct term per task, not one per token.
    """
    return occurrences.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def build_postings(corpus: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """Tokenize a corpus and count: the whole index build as one DataFrame."""
    return term_frequencies(tokenize(corpus, doc=doc, text=text))


def nest_postings(postings: DataFrame, block_size: int | None = None) -> DataFrame:
    """One row per term: ``postings`` = array of ``(doc, tf)``, tf descending then doc.

    The list of a term lives in one row, so its size is bounded by executor
    memory; flat postings have no such limit.  With ``block_size`` the list
    is cut into ranked blocks instead, ``(term, block, postings)`` with block
    0, 1, ... holding at most ``block_size`` entries each, so no row grows
    with the corpus; concatenating a term's blocks in order gives its list.
    """
    entry = F.struct((-F.col("tf")).alias("k"), F.col("doc"), F.col("tf"))
    if block_size is None:
        return postings.groupBy("term").agg(_ranked_list(entry).alias("postings"))
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    ranked = rank_postings(postings)
    blocks = ranked.withColumn("block", ((F.col("rank") - 1) / F.lit(block_size)).cast("int"))
    return blocks.groupBy("term", "block").agg(_ranked_list(entry).alias("postings"))


def _ranked_list(entry: Column) -> Column:
    """The group's ``(doc, tf)`` entries sorted by the leading ``k`` field (minus tf), then doc."""
    ordered = F.sort_array(F.collect_list(entry))
    return F.transform(ordered, lambda e: F.struct(e["doc"].alias("doc"), e["tf"].alias("tf")))


def flatten_index(index: DataFrame) -> DataFrame:
    """Nested index back to flat postings ``(term, doc, tf)``."""
    return index.select("term", F.inline("postings"))


def rank_postings(postings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``rank``: each term's documents numbered by tf descending, then doc ascending."""
    return ordinal_rank(
        postings, ["term"], [F.col("tf").desc(), F.col("doc").asc()], "rank", partitions
    )


def shard_index(postings: DataFrame, shards: int) -> DataFrame:
    """Cut the index into ``shards`` range partitions of terms, each sorted by term.

    A term lives in exactly one shard, and shards hold disjoint, ascending
    term ranges, so Parquet min/max statistics let a keyword lookup skip every
    shard but one.  A shard is sorted by a single task, so the documents in
    which a term occurs equally often are moved and sorted as one list, which
    takes a fraction of the memory of their postings.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Lists leave out nulls.
    unnamed = F.array_repeat(F.lit(None).cast(postings.schema["doc"].dataType), F.count_if(F.col("doc").isNull()).cast("int"))
    lists = postings.groupBy("term", "tf").agg(F.concat(unnamed, F.sort_array(F.collect_list("doc"))).alias("docs"))
    shard = lists.repartitionByRange(shards, "term").sortWithinPartitions("term", F.col("tf").desc())
    return shard.select("term", F.explode("docs").alias("doc"), "tf")


def sort_postings(postings: DataFrame, shards: int = 1, partitions: int | None = None) -> DataFrame:
    """Order postings for per-keyword output: term descending, tf descending, doc ascending.

    Terms are hashed into ``shards`` groups; ``position`` numbers the postings
    of each shard 1, 2, ... in that order.  With one shard the order, and so
    every position, is total.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    with_shard = postings.withColumn("shard", F.pmod(F.hash("term"), F.lit(shards)))
    ranked = ordinal_rank(
        with_shard,
        ["shard"],
        [F.col("term").desc(), F.col("tf").desc(), F.col("doc").asc()],
        "position",
        partitions,
        kind="bigint",
    )
    return ranked


def merge_builds(
    tagged: DataFrame,
    on_duplicate: str = "sum",
    build: str = "build",
    recency: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Treat several index builds, tagged by column ``build``, as one index.

    A pair listed twice within one build adds its counts.  Across builds:

    * ``sum``  - add the counts of every build: ``(term, doc, tf)``;
    * ``last`` - keep the count of the most recent build holding the pair,
      recency given by ``recency`` (default: the build column): ``(term, doc, tf)``;
    * ``all``  - keep each build's posting: ``(build, term, doc, tf)``.
    """
    if on_duplicate not in DUPLICATE_POLICIES:
        raise ValueError(f"on_duplicate must be one of {DUPLICATE_POLICIES}")
    if on_duplicate == "sum":
        return tagged.groupBy("term", "doc").agg(F.sum("tf").alias("tf"))
    order = [F.col(c) if isinstance(c, str) else c for c in (recency or [build])]
    recency_key = F.struct(*order).alias("__recency")
    per_build = tagged.groupBy(F.col(build), recency_key, F.col("term"), F.col("doc")).agg(
        F.sum("tf").alias("tf")
    )
    if on_duplicate == "all":
        return per_build.select(build, "term", "doc", "tf")
    return per_build.groupBy("term", "doc").agg(
        F.max_by("tf", F.struct("__recency", build)).alias("tf")
    )


def merge_indexes(indexes: Sequence[DataFrame], on_duplicate: str = "sum") -> DataFrame:
    """Merge a list of postings DataFrames; for ``last`` a later list item wins."""
    if not indexes:
        raise ValueError("at least one index is needed")
    tagged = None
    for position, postings in enumerate(indexes):
        part = postings.select("term", "doc", "tf").withColumn("build", F.lit(position))
        tagged = part if tagged is None else tagged.unionByName(part)
    return merge_builds(tagged, on_duplicate, build="build")
