"""Jobs over the main corpus, a table with one row per document ``(doc_id, text)``.

Each job is a function of ``(spark, tables_dir)`` that reads the tables it
needs from ``tables_dir`` and returns a DataFrame.  Jobs that store output
write under a fresh folder below the session's storage root
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.operators.index import (
    build_postings,
    flatten_index,
    nest_postings,
    rank_postings,
    shard_index,
    sort_postings,
)
from termdex.operators.search import (
    keyword_bag,
    lookup,
    rank_documents,
    score_documents,
    search,
    search_doc_lists,
    search_per_term,
)
from termdex.operators.stats import (
    doc_stats,
    document_frequencies,
    term_stats,
    top_terms,
    top_terms_estimate,
    vocabulary_size_estimate,
)
from termdex.operators.tokenize import normalize, tokenize
from termdex.plans.common import spread
from termdex.sources import tables
from termdex.sources.results import result_lines
from termdex.sources.storage import (
    load_postings,
    load_text,
    run_folder,
    save_postings,
    save_table,
    save_text,
)
from termdex.sources.text_index import export_index, import_index

# The standing example query of the engine's documentation and reports.
EXAMPLE_QUERY = "The que thing"
# Combined-search example with a repeated keyword: repeats add their counts again.
WEIGHTED_QUERY = "que thing thing"
# Keyword-filter example: a repeat, and a keyword with a trailing comma that matches nothing.
FILTER_KEYWORDS = ["The", "que", "thing", "que", "thing,"]
# Per-term example: 'que' is given twice, so its ranking appears twice.
PER_TERM_QUERY = "The que thing que"
# Document-list example: case-sensitive, so 'Que' finds nothing.
DOC_LIST_QUERY = "the Que thing"
# Shards of the sharded-index job.
INDEX_SHARDS = 8
# Length of the top lists.
TOP_LIMIT = 100


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a corpus ``(doc, text)``, spread over all cores when small."""
    docs = tables.documents(spark, tables_dir).select(F.col("doc_id").alias("doc"), "text")
    return spread(docs)


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings ``(term, doc, tf)`` of the documents."""
    return build_postings(corpus(spark, tables_dir))


def normalized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, text)`` with text cleaned as the indexer sees it."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text")
    return normalize(docs)


def document_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc)``: one row per token occurrence."""
    return tokenize(corpus(spark, tables_dir))


def document_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc, tf)``: the postings of the documents."""
    return postings(spark, tables_dir)


def build_and_store_documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the documents' index, store it as Parquet, and return it read back."""
    target = run_folder(spark, "documents-index")
    save_postings(postings(spark, tables_dir), target)
    return load_postings(spark, target)


def save_and_load_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the postings for later searches and load them."""
    target = run_folder(spark, "saved-index")
    save_postings(postings(spark, tables_dir), target)
    return load_postings(spark, target)


def shard_documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index in 8 term-range shards; report per term its postings and shard count."""
    target = run_folder(spark, "sharded-index")
    save_table(shard_index(postings(spark, tables_dir), INDEX_SHARDS), target)
    stored = load_postings(spark, target).withColumn("shard_file", F.col("_metadata.file_path"))
    return stored.groupBy("term").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("shard_file").cast("int").alias("shards"),
    )


def nested_documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, postings)``: each term's whole posting list, tf descending, then doc."""
    return nest_postings(postings(spark, tables_dir))


def flattened_documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested index flattened back to ``(term, doc, tf)``."""
    return flatten_index(nested_documents_index(spark, tables_dir))


def filter_example_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose term is one of the filter example's keywords."""
    return lookup(postings(spark, tables_dir), FILTER_KEYWORDS).select("term", "doc", "tf")


def weighted_document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, score)`` for the bag 'que thing thing'."""
    result = search(postings(spark, tables_dir), WEIGHTED_QUERY)
    return result.select("doc", "score")


def top_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, score, position)``: the best 100 documents for the example query."""
    weights = Counter(keyword_bag(EXAMPLE_QUERY))
    index = postings(spark, tables_dir)
    hits = lookup(index, EXAMPLE_QUERY)
    weight = F.create_map(*[x for k, n in sorted(weights.items()) for x in (F.lit(k), F.lit(n))])
    scores = score_documents(hits.withColumn("w", weight[F.col("term")]), weight="w")
    return rank_documents(scores, limit=TOP_LIMIT).select("doc", "score", "position")


def ranked_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc, tf, rank)`` for every posting."""
    return rank_postings(postings(spark, tables_dir))


def sorted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc, tf, position)``: postings in one shard, term and tf descending."""
    return sort_postings(postings(spark, tables_dir), shards=1).select(
        "term", "doc", "tf", "position"
    )


def combined_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: documents ranked by the summed counts of 'The que thing'."""
    return search(postings(spark, tables_dir), EXAMPLE_QUERY)


def per_term_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranking per keyword occurrence of 'The que thing que'."""
    return search_per_term(postings(spark, tables_dir), PER_TERM_QUERY)


def doc_list_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked document ids per keyword of 'the Que thing', case-sensitive."""
    return search_doc_lists(postings(spark, tables_dir), DOC_LIST_QUERY)


def _written_lines(spark: SparkSession, lines: DataFrame, job: str, key: str) -> DataFrame:
    target = run_folder(spark, job)
    save_text(lines, target)
    back = load_text(spark, target)
    return back.select(F.substring_index("line", "\t", 1).alias(key), "line")


def export_combined_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined result line for 'The que thing', written and read back."""
    lines = result_lines(combined_search(spark, tables_dir), "combined")
    return _written_lines(spark, lines, "combined-result", "query")


def export_per_term_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term result lines for 'que thing', written and read back."""
    rows = search_per_term(postings(spark, tables_dir), "que thing")
    return _written_lines(spark, result_lines(rows, "per_term"), "per-term-result", "term")


def export_doc_list_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doc-list result lines for 'thing', written and read back."""
    rows = search_doc_lists(postings(spark, tables_dir), "thing")
    return _written_lines(spark, result_lines(rows, "doc_list"), "doc-list-result", "term")


def export_and_reimport_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index in the text layout, read it back and parse it to postings."""
    target = run_folder(spark, "text-index")
    export_index(postings(spark, tables_dir), target)
    back = import_index(spark, target)
    return back.select("term", F.col("doc").cast("bigint").alias("doc"), "tf")


def documents_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, df, cf)`` over the documents' index."""
    return term_stats(postings(spark, tables_dir))


def documents_doc_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, n_tokens, n_terms)`` for every document."""
    return doc_stats(corpus(spark, tables_dir))


def documents_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, cf, position)``: the 100 most frequent terms."""
    return top_terms(corpus(spark, tables_dir), TOP_LIMIT)


def documents_vocabulary_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the estimated number of distinct terms."""
    return vocabulary_size_estimate(corpus(spark, tables_dir))


def documents_df_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, df_estimate)`` per term (exact: one row per document lets each row count once)."""
    df = document_frequencies(corpus(spark, tables_dir))
    return df.select("term", F.col("df").cast("double").alias("df_estimate"))


def documents_top_terms_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, cf_estimate)`` for the 100 most frequent terms, in bounded memory."""
    return top_terms_estimate(corpus(spark, tables_dir), TOP_LIMIT)
