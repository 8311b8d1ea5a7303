"""Laws of the index checked on generated corpora."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termdex.operators.index import build_postings, flatten_index, merge_indexes, nest_postings
from termdex.operators.search import search, search_per_term
from termdex.sources.text_index import index_postings, index_text_lines, parse_index_lines

from conftest import rows

WORDS = ["the", "que", "Thing", "don't", "a\tb", "café", "x1y", "  ", "\r", "\n", "ünï", "42"]
TEXTS = st.lists(st.lists(st.sampled_from(WORDS + [" "]), max_size=12).map("".join),
                 min_size=1, max_size=6)
RUN = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _corpus(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc bigint, text string")


@RUN
@given(TEXTS)
def test_indexing_lines_equals_indexing_texts(spark, texts):
    whole = rows(build_postings(_corpus(spark, texts)))
    lines = [(i, line) for i, t in enumerate(texts) for line in t.split("\n")]
    per_line = spark.createDataFrame(lines, "doc bigint, text string")
    assert rows(build_postings(per_line)) == whole


@RUN
@given(TEXTS, TEXTS)
def test_merging_halves_equals_indexing_the_whole(spark, first, second):
    both = first + second
    a = build_postings(_corpus(spark, both).where(F.col("doc") < len(first)))
    b = build_postings(_corpus(spark, both).where(F.col("doc") >= len(first)))
    assert rows(merge_indexes([a, b], "sum")) == rows(build_postings(_corpus(spark, both)))


@RUN
@given(TEXTS)
def test_round_trips(spark, texts):
    postings = build_postings(_corpus(spark, texts))
    assert rows(flatten_index(nest_postings(postings))) == rows(postings)
    parsed = parse_index_lines(index_text_lines(postings.withColumn("doc", F.col("doc").cast("string"))))
    back = index_postings(parsed).withColumn("doc", F.col("doc").cast("bigint"))
    assert rows(back) == rows(postings)


@RUN
@given(TEXTS)
def test_combined_score_is_sum_of_per_term_counts(spark, texts):
    postings = build_postings(_corpus(spark, texts))
    combined = {r.doc: r.score for r in search(postings, "the que thing").collect()}
    summed = {}
    for r in search_per_term(postings, "the que thing").collect():
        summed[r.doc] = summed.get(r.doc, 0) + r.tf
    assert combined == summed
