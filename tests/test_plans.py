"""Properties of the physical plans and of partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from termdex.operators.index import build_postings, rank_postings, shard_index
from termdex.plans import documents, legacy

from conftest import rows

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(documents.combined_search(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_results_do_not_depend_on_partitioning(spark):
    corpus = spark.createDataFrame(
        [(i, " ".join(["alpha"] * (i % 5) + ["beta", "gamma" * (i % 2)])) for i in range(300)],
        "doc bigint, text string",
    )
    base = rows(rank_postings(build_postings(corpus), partitions=1))
    for n in (2, 5, 9):
        spread = corpus.repartition(n)
        assert rows(rank_postings(build_postings(spread), partitions=n)) == base


def test_sum_of_counts_is_number_of_tokens(spark, data_dir):
    postings = documents.postings(spark, f"{data_dir}/sf0.001")
    assert postings.agg(F.sum("tf")).first()[0] == 77801
    assert postings.count() == 47218


def test_top_lists_take_ordered_rows(spark, data_dir):
    plan = _plan(documents.top_documents(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_entries_of_builds_are_moved_once_to_be_compared(spark, data_dir):
    plan = _plan(legacy.build_parity(spark, f"{data_dir}/sf0.001")).split("== Initial Plan ==")[-1]
    assert len(re.findall(r"hashpartitioning\(index_name#\d+, term#\d+, doc#\d+", plan)) == 1


def test_shards_are_sorted_as_lists_and_keep_every_posting(spark):
    postings = spark.createDataFrame(
        [("b", 2, 1), ("a", None, 1), ("b", 1, 1), ("a", 3, 1), ("a", 3, 1), ("a", 9, 4), ("a", None, 1)], "term string, doc bigint, tf bigint"
    )
    shard = shard_index(postings, 1)
    assert re.search(r"Generate explode\(docs#", _plan(shard))
    assert [tuple(r) for r in shard.collect()] == [
        ("a", 9, 4), ("a", None, 1), ("a", None, 1), ("a", 3, 1), ("a", 3, 1), ("b", 1, 1), ("b", 2, 1)
    ]
