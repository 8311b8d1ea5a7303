"""Keyword search over postings, ranked by raw term frequency.

Keywords are a bag: a keyword given n times counts n times in a combined
search and repeats its ranking n times in the per-keyword searches.  Several
keywords mean OR.  Matching is whole-term equality after optional
lower-casing; keywords are not otherwise cleaned, so ``thing,`` matches
nothing.  Ties rank by document ascending.

The keyword set is filtered with ``isin`` first, so on stored Parquet the
filter reaches the scan (``PushedFilters: In(term, ...)``) and row groups
whose term range holds no keyword are skipped.  The bag's weights are a map
literal, so the combined search needs no join at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.functions.text import split_keywords, term_array
from termdex.operators.index import nest_postings
from termdex.operators.joins import keep_parallel
from termdex.operators.ranking import ordinal_rank
from termdex.sources.storage import store


def keyword_bag(keywords: str | Iterable[str], fold_case: bool = True) -> list[str]:
    """The keyword occurrences in order; raises ``ValueError`` when there are none."""
    pieces = split_keywords(keywords)
    if not pieces:
        raise ValueError("no keywords given: a search needs at least one keyword")
    return [p.lower() for p in pieces] if fold_case else pieces


def lookup(postings: DataFrame, keywords: str | Iterable[str], fold_case: bool = True) -> DataFrame:
    """Postings whose term equals some keyword, each once however often it is asked."""
    terms = sorted(set(keyword_bag(keywords, fold_case)))
    return postings.where(F.col("term").isin(terms))


def match(postings: DataFrame, keywords: DataFrame | str | Iterable[str], fold_case: bool = True,
          keyword_col: str = "keyword") -> DataFrame:
    """Each posting once per keyword row naming its term (an equi-join on the term).

    ``keywords`` may be a DataFrame with column ``keyword_col`` (other columns
    are carried along) or a list/string of keywords; a list gets a
    ``position`` column.  A keyword DataFrame is joined by shuffle, letting
    adaptive execution split a hot term; a list is small and known, so it is broadcast.
    """
    if not isinstance(keywords, DataFrame):
        bag = keyword_bag(keywords, fold_case)
        spark = postings.sparkSession
        rows = [(i + 1, k) for i, k in enumerate(bag)]
        table = spark.createDataFrame(rows, "position int, term string")
        return lookup(postings, bag, fold_case=False).join(F.broadcast(table), "term")
    key = F.lower(F.col(keyword_col)) if fold_case else F.col(keyword_col)
    table = keywords.withColumn("term", key).where(F.col("term").isNotNull())
    return table.join(postings, "term")


def score_documents(matched: DataFrame, weight: str | None = None) -> DataFrame:
    """``(doc, score)``: the matched counts summed per document (times ``weight`` if given)."""
    value = F.col("tf") * F.col(weight) if weight else F.col("tf")
    return matched.groupBy("doc").agg(F.sum(value).cast("bigint").alias("score"))


def rank_documents(scores: DataFrame, limit: int | None = None) -> DataFrame:
    """Order scores by score descending, then doc; with ``limit`` keep the best and number them.

    With a limit the top rows are taken per task before the final merge, so
    no task ever sorts more than ``limit`` rows per input partition, and
    ``position`` (1..limit) is added.  Without a limit the result is a sorted
    DataFrame (range-partitioned sort).
    """
    order = [F.col("score").desc(), F.col("doc").asc()]
    if limit is None:
        return scores.orderBy(*order)
    top = scores.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def search(postings: DataFrame, keywords: str | Iterable[str], fold_case: bool = True,
           limit: int | None = None) -> DataFrame:
    """Combined search: ``(query, doc, score)`` with ``score = sum over keywords of tf``.

    ``query`` is the keywords (lower-cased when ``fold_case``) joined by single
    spaces.  Only documents with a positive score appear.  Rows come sorted by
    score descending, then doc ascending; ``limit`` keeps the best ones.
    """
    bag = keyword_bag(keywords, fold_case)
    weights = Counter(bag)
    weight_map = F.create_map(*[x for k, n in sorted(weights.items()) for x in (F.lit(k), F.lit(n))])
    hits = postings.where(F.col("term").isin(sorted(weights)))
    scores = hits.groupBy("doc").agg(
        F.sum(F.col("tf") * weight_map[F.col("term")]).cast("bigint").alias("score")
    )
    labelled = scores.select(F.lit(" ".join(bag)).alias("query"), "doc", "score")
    order = [F.col("score").desc(), F.col("doc").asc()]
    ranked = labelled.orderBy(*order)
    return ranked.limit(limit) if limit is not None else ranked


def search_per_term(postings: DataFrame, keywords: str | Iterable[str], fold_case: bool = True,
                    partitions: int | None = None) -> DataFrame:
    """One ranking per keyword occurrence: ``(term, doc, tf, rank)``.

    Ranks are computed once per distinct keyword; a keyword given n times
    then repeats its finished ranking n times through a join with the
    (small, known) list of occurrences.
    """
    bag = keyword_bag(keywords, fold_case)
    ranked = ordinal_rank(
        postings.where(F.col("term").isin(sorted(set(bag)))).select("term", "doc", "tf"),
        ["term"], [F.col("tf").desc(), F.col("doc").asc()], "rank", partitions,
    )
    spark = postings.sparkSession
    occurrences = spark.createDataFrame([(i + 1, k) for i, k in enumerate(bag)],
                                        "occurrence int, term string")
    return ranked.join(F.broadcast(occurrences), "term").select("term", "doc", "tf", "rank")


def search_doc_lists(postings: DataFrame, keywords: str | Iterable[str],
                     fold_case: bool = False) -> DataFrame:
    """Per keyword occurrence: ``(term, docs)``, the documents by tf descending, then doc.

    Case-sensitive by default: a capitalised keyword finds nothing, since
    terms are lower case.  Each list is one row, so its length is bounded by
    executor memory.
    """
    bag = keyword_bag(keywords, fold_case)
    nested = nest_postings(postings.where(F.col("term").isin(sorted(set(bag)))))
    lists = nested.select("term", F.transform("postings", lambda e: e["doc"]).alias("docs"))
    spark = postings.sparkSession
    occurrences = spark.createDataFrame([(i + 1, k) for i, k in enumerate(bag)],
                                        "occurrence int, term string")
    return lists.join(F.broadcast(occurrences), "term").select("term", "docs")


def results_pages(lines: DataFrame, bags: DataFrame, size: int = 10) -> DataFrame:
    """Each list's best documents, with the line of each that matches best.

    ``lines`` is ``(path, line_offset, doc, line)``, ``bags`` is ``(list_id,
    term, weight)``.  Returns ``(list_id, position, doc, score, path,
    line_offset, line, hits)``.  Documents are scored by their word counts, and
    only the lines of those that are shown are then compared with the list.
    """
    lines = store(lines.select("doc", "path", "line_offset", "line"), "page-lines")
    bags = store(bags, "page-keywords")
    words = lines.select("doc", F.explode(term_array(F.col("line"))).alias("term"))
    counts = words.join(bags.select("term").distinct(), "term", "left_semi").groupBy("doc", "term").agg(F.count("*").alias("tf"))
    scores = counts.join(bags, "term").groupBy("list_id", "doc").agg(F.sum(F.col("tf") * F.col("weight")).alias("score"))
    order = Window.partitionBy("list_id").orderBy(F.col("score").desc(), F.col("doc").asc())
    page = store(scores.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= size), "page-documents")
    wanted = store(page.select("list_id", "doc").join(bags, "list_id"), "page-words")

    # Each line lies in one task, so its hits are added up there and never shuffled.
    placed = keep_parallel(lines, "path", "line_offset").select("doc", "path", "line_offset", F.explode(term_array(F.col("line"))).alias("term"))
    hits = placed.join(wanted, ["doc", "term"]).groupBy("list_id", "doc", "path", "line_offset").agg(F.sum("weight").alias("hits"))
    most = store(hits.groupBy("list_id", "doc").agg(F.max("hits").alias("hits")), "page-hits")
    best = store(hits.join(most, ["list_id", "doc", "hits"]).groupBy("list_id", "doc", "hits").agg(
        F.min(F.struct("path", "line_offset")).alias("best")
    ).select("list_id", "doc", "hits", "best.*"), "page-best")
    return lines.select("path", "line_offset", "line").join(best, ["path", "line_offset"]).join(page, ["list_id", "doc"]).select(
        "list_id", "position", "doc", "score", "path", "line_offset", "line", "hits"
    )
