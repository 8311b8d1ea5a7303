"""Small cases with expected rows written by hand."""

import datetime

from pyspark.sql import functions as F

from termdex.functions.text import legacy_line_tokens
from termdex.operators.stats import top_terms_estimate
from termdex.plans.text_indexes import build_changes


def test_carriage_returns_in_legacy_lines(spark):
    lines = {"a\r": ["a"], "a\r\r": ["a", ""], "\r": [""], "a\rb": ["a", "b"], "": [""], "12 34": []}
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.t for r in frame.select("line", legacy_line_tokens(F.col("line")).alias("t")).collect()}
    assert got == lines


def test_frequent_terms(spark):
    text = " ".join(f"t{c} " * n for c, n in (("a", 9), ("b", 7), ("c", 2)))
    frame = spark.createDataFrame([(text,), (None,)], "text string")
    assert [tuple(r) for r in top_terms_estimate(frame, 2).collect()] == [("ta", 9.0), ("tb", 7.0)]


def test_builds_are_compared_across_missing_numbers(spark, scratch):
    lines = [("x-v1", "a\t{d=1, e=2}"), ("x-v3", "a\t{d=5}"), ("x-v3", "bad line"), ("other", "a\t{d=1}")]
    spark.createDataFrame([(n, "part-00000", k, t) for k, (n, t) in enumerate(lines)],
                          "index_name string, shard string, line_no long, line string") \
        .withColumn("built_at", F.current_timestamp()).write.parquet(f"{scratch}/index_lines.parquet")
    got = sorted(tuple(r) for r in build_changes(spark, scratch).collect())
    assert got == [("x-v3", "a", "d", "changed", 1, 5), ("x-v3", "a", "e", "removed", 2, None)]
