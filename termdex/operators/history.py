"""The index of a document store with its whole past, to search it as of any moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.operators.changes import is_valid, winner_key
from termdex.operators.tokenize import tokenize


def index_history(feed: DataFrame) -> DataFrame:
    """``(term, doc, valid_from, valid_to, tf)``: each posting with the time for which it held.

    At any moment a document is in the state of the valid record that wins among
    those changed up to then, whenever they were captured.  ``valid_to`` is excluded,
    and null while a posting still holds.  Successive versions with the same
    count of a term share one row.
    """
    valid = feed.where(is_valid())
    # Bodies join only once the winners are known, so a document with many versions is no large group.
    records = valid.select("doc_id", "op", winner_key().alias("key")).distinct()
    until_then = Window.partitionBy("doc_id").orderBy("key.changed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = records.withColumn("best", F.max("key").over(until_then)).where("key = best")
    following = F.lead("key.changed_at").over(Window.partitionBy("doc_id").orderBy("key.changed_at"))
    lasting = states.select("doc_id", "op", "key.change_id", F.col("key.changed_at").alias("valid_from"), following.alias("valid_to"))
    bodies = valid.where("op = 'upsert'").groupBy("change_id").agg(F.first("body").alias("text"))
    period = F.struct("doc_id", "valid_from", "valid_to").alias("doc")
    counts = tokenize(lasting.where("op = 'upsert'").join(bodies, "change_id").select(period, "text")).groupBy("term", "doc").agg(F.count("*").alias("tf"))
    postings = counts.select("term", F.col("doc.doc_id").alias("doc"), "doc.valid_from", "doc.valid_to", "tf")

    in_time = Window.partitionBy("term", "doc").orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(in_time) == F.col("valid_from")) & (F.lag("tf").over(in_time) == F.col("tf"))
    stretch = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return postings.withColumn("goes_on", goes_on).withColumn("stretch", stretch).groupBy("term", "doc", "stretch", "tf").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")
    ).select("term", "doc", "valid_from", "valid_to", "tf")


def postings_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The postings ``(term, doc, tf)`` that held at ``moment``, for any search."""
    held = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return history.where(held).select("term", "doc", "tf")
