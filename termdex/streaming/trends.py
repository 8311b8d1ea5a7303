"""Daily counts of searched keywords, kept current from an endless request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termdex.operators.changes import utc_day
from termdex.operators.requests import parse_requests
from termdex.sources.storage import read_or_empty
from termdex.streaming.common import landing_stream, run_available

SEEN = "request_id bigint, day date, batch_id bigint"
COUNTS = "day date, keyword string, requests bigint, batch_id bigint"


class KeywordTrends:
    """Count in how many requests of a day each keyword was searched.

    The ids of counted requests lie in a stored table by day of submission, not in the
    stream's memory.  A copy of a request has the same day, however late it comes, so
    a batch is compared only with the ids of the days that it holds.  A batch
    that is run again after a stop ignores and replaces what it had written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.seen = f"{self.folder}/seen"
        self.counts = f"{self.folder}/counts"
        self.checkpoint = f"{self.folder}/_checkpoint"

    def run(self, landing: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Count every request that has landed and not been counted yet, then stop."""
        return run_available(landing_stream(self.spark, landing, "search_requests", files_per_batch), self.count, self.checkpoint)

    def count(self, batch: DataFrame, batch_id: int) -> None:
        """Add the requests of one batch that no earlier one held."""
        days = batch.groupBy("request_id").agg(F.min(utc_day("submitted_at")).alias("day"))
        valid = parse_requests(batch).where("valid").join(days, "request_id")
        wanted = [r.day for r in days.select("day").distinct().collect()]
        earlier = read_or_empty(self.spark, self.seen, SEEN).where(F.col("day").isin(wanted) & (F.col("batch_id") < batch_id))
        new = valid.join(earlier, ["day", "request_id"], "left_anti").select(
            "request_id", "day", F.array_distinct(F.transform("keywords", F.lower)).alias("keywords")
        )
        self._write(new.select("request_id", "day"), self.seen, batch_id, "day", "batch_id")
        counts = new.select("day", F.explode("keywords").alias("keyword")).groupBy("day", "keyword").agg(F.count("*").alias("requests"))
        self._write(counts, self.counts, batch_id, "batch_id")

    @staticmethod
    def _write(rows: DataFrame, path: str, batch_id: int, *folders: str) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*folders).parquet(path)

    def results(self) -> DataFrame:
        """``(day, keyword, requests)`` over all requests so far."""
        return read_or_empty(self.spark, self.counts, COUNTS).groupBy("day", "keyword").agg(F.sum("requests").alias("requests"))
