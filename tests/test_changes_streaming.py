import datetime as dt
import os

import pytest
from termdex.streaming import  KeywordTrends

from conftest import rows

CHANGE_SCHEMA = ("change_id bigint, doc_id bigint, version bigint, op string, changed_at timestamp, "
                 "captured_at timestamp, lang string, title string, body string")
FILE_SCHEMA = "path string, line_offset bigint, line string, modified_at timestamp, listed_at timestamp"


def day(n, h=0):
    return dt.datetime(2026, 3, n, h)


# A made-up change feed: a repeated delivery, a late lower version, a delete
# that wins, a document that comes back, an upsert without a body and a bad op.
FEED = [
    (1, 10, 1, "upsert", day(1), day(1), "en", None, "alpha beta"),
    (1, 10, 1, "upsert", day(1), day(1), "en", None, "alpha beta"),
    (2, 10, 3, "upsert", day(2), day(2), "en", None, "gamma gamma"),
    (3, 10, 2, "upsert", day(1, 5), day(3), "en", None, "late lower"),
    (4, 20, 1, "upsert", day(1), day(1), "en", None, "delta"),
    (5, 20, 2, "delete", day(2), day(2), None, None, None),
    (6, 30, 1, "upsert", day(1), day(1), "en", None, "eps"),
    (7, 30, 2, "delete", day(2), day(2), None, None, None),
    (8, 30, 3, "upsert", day(3), day(3), "en", None, "eps back"),
    (9, 40, 1, "upsert", day(3), day(3), "en", None, None),
    (10, 40, 1, "Upsert", day(3), day(3), "en", None, "x"),
    (11, 50, 1, "upsert", day(2), day(2), "en", None, ""),
]


class Stopped(Exception):
    pass


def _land(spark, data, schema, folder):
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(folder)


def test_keyword_trends_count_each_request_once(spark, scratch):
    schema = ("request_id bigint, submitted_at timestamp, received_at timestamp, user_id bigint, mode string, "
              "index_name string, args string")
    # Made-up requests: a copy that comes months later, a late request, one without keywords, one of an unknown mode.
    ask = lambda i, at, words, mode=" Combined": (i, at, at, None, mode, "idx", f"idx out 1 1 {words}".strip())
    batches = [
        [ask(1, day(1), "The the que"), ask(1, day(1), "The the que"), ask(2, day(2), "que", "per_term")],
        [ask(3, day(1), "que"), ask(4, day(2), ""), ask(5, day(2), "que", "other"), ask(2, day(2), "que", "per_term")],
        [ask(1, day(1), "The the que")],
    ]
    want = [(day(1).date(), "que", 2), (day(1).date(), "the", 1), (day(2).date(), "que", 1)]
    job, landing = KeywordTrends(spark, os.path.join(scratch, "trends")), os.path.join(scratch, "trends-landing")
    for k, batch in enumerate(batches):
        _land(spark, batch, schema, os.path.join(landing, f"b{k}"))
        job.run(os.path.join(landing, "*"), 1)
    assert rows(job.results()) == want
    # A batch that a stop cut short is run again under its number.
    for k in (1, 2):
        job.count(spark.createDataFrame(batches[k], schema), k)
        assert rows(job.results()) == want
