"""Jobs over a document store's change feed ``doc_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.operators.changes import (
    StoredIndex,
    apply_by_day,
    invalid_changes,
    live_documents,
)
from termdex.operators.history import index_history
from termdex.operators.index import build_postings
from termdex.operators.search import search
from termdex.sources import tables
from termdex.sources.storage import job_folder, publish, run_folder, save_table, sorted_by

# Example keywords of the search over live documents.
EXAMPLE_QUERY = "The que thing"
SNAPSHOT_COLUMNS = ["doc_id", "version", "changed_at", "lang", "title", "body"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.doc_changes(spark, tables_dir)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot of the store, written as a table (replacing the last one).

    Upserts without a body are set aside in a quarantine table.  Returns the
    stored snapshot ``(doc_id, version, changed_at, lang, title, body)``.
    """
    root = job_folder(spark, "snapshot", tables_dir)
    feed = _feed(spark, tables_dir)
    publish(invalid_changes(feed), f"{root}/quarantine")
    return publish(live_documents(feed).select(*SNAPSHOT_COLUMNS), f"{root}/snapshot")


def change_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(change_id, doc_id, version, reason)`` of records that cannot be applied; also stored."""
    target = f"{run_folder(spark, 'change-validation')}/quarantine"
    save_table(invalid_changes(_feed(spark, tables_dir)), target)
    return spark.read.parquet(target)


def refreshed_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored index of the documents up to date with their change feed; return its postings."""
    index = StoredIndex(spark, job_folder(spark, "refreshed-index", tables_dir))
    index.apply(_feed(spark, tables_dir))
    return index.postings()


def live_documents_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined search for the example keywords over the live documents only."""
    live = live_documents(_feed(spark, tables_dir))
    postings = build_postings(live.select(F.col("doc_id").alias("doc"), F.col("body").alias("text")))
    return search(postings, EXAMPLE_QUERY)


def daily_index_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(as_of, live_docs, postings, tokens)``: the size of the stored index after each capture day.

    The index stays in the job's folder: a later run, or one after a stop,
    applies only the days that are missing.
    """
    index = StoredIndex(spark, job_folder(spark, "daily-sizes", tables_dir))
    return apply_by_day(index, _feed(spark, tables_dir))


def index_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc, valid_from, valid_to, tf)``: the postings of the documents at all times, stored by term.

    :func:`termdex.operators.history.postings_as_of` picks those of one moment for a search.
    """
    history = index_history(_feed(spark, tables_dir))
    return publish(sorted_by(history, "term", "doc", "valid_from"), job_folder(spark, "index-history", tables_dir))
