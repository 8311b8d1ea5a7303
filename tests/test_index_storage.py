import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termdex.operators.index import build_postings, shard_index, sort_postings
from termdex.operators.ranking import ordinal_rank
from termdex.operators.search import search
from termdex.sources.storage import load_postings, save_postings, save_table
from termdex.sources.text_index import export_index, import_index, parse_index_lines

from conftest import rows


def test_ordinal_rank_matches_window_with_a_hot_key(spark):
    # A hot key with most rows plus many small keys, ranked over several partitions.
    data = [("hot", i, i % 7) for i in range(3000)] + [(f"k{i % 50}", i, i % 3) for i in range(500)]
    df = spark.createDataFrame(data, "key string, doc int, tf int")
    order = [F.col("tf").desc(), F.col("doc").asc()]
    got = ordinal_rank(df, ["key"], order, "rank", partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert rows(got, "key", "doc", "rank") == rows(want, "key", "doc", "rank")
    overall = ordinal_rank(df, [], [F.col("key"), F.col("doc")], "pos", partitions=5)
    assert sorted(r.pos for r in overall.collect()) == list(range(1, 3501))


def test_sort_postings_one_shard(spark):
    df = spark.createDataFrame([("b", 1, 1), ("b", 2, 3), ("a", 3, 2), ("c", 4, 1)], "term string, doc int, tf int")
    got = [(r.term, r.doc) for r in sort_postings(df, 1, partitions=3).orderBy("position").collect()]
    assert got == [("c", 4), ("b", 2), ("b", 1), ("a", 3)]


def test_save_twice_replaces_and_guard_refuses_own_input(spark, scratch):
    corpus = spark.createDataFrame([(1, "a b b"), (2, "b c")], "doc bigint, text string")
    postings = build_postings(corpus)
    target = os.path.join(scratch, "index")
    save_postings(postings.limit(1), target)
    save_postings(postings, target)
    stored = load_postings(spark, target)
    assert rows(stored) == rows(postings)
    with pytest.raises(ValueError):
        save_postings(stored, target)


def test_shards_hold_each_term_once_and_keyword_filter_reaches_scan(spark, scratch):
    words = [chr(97 + i % 26) + chr(97 + i // 26 % 26) for i in range(400)]
    corpus = spark.createDataFrame([(i, f"{w} common") for i, w in enumerate(words)], "doc bigint, text string")
    target = os.path.join(scratch, "sharded")
    save_table(shard_index(build_postings(corpus), 4), target)
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(files) == 4
    stored = load_postings(spark, target).withColumn("f", F.col("_metadata.file_path"))
    per_term = stored.groupBy("term").agg(F.count_distinct("f").alias("n"))
    assert per_term.where("n > 1").count() == 0
    plan = search(load_postings(spark, target), "common")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,common)]" in plan


def test_text_index_round_trip_and_guard(spark, scratch):
    postings = spark.createDataFrame(
        [("love", "a=b.txt", 2), ("love", "a,b.txt", 1), ("", "file1", 2)], "term string, doc string, tf bigint")
    target = os.path.join(scratch, "text")
    export_index(postings, target, shards=2)
    assert rows(import_index(spark, target)) == rows(postings)
    bad = spark.createDataFrame([("love", "x, y", 1)], "term string, doc string, tf bigint")
    with pytest.raises(Exception):
        export_index(bad, os.path.join(scratch, "bad"))


def test_index_line_parsing(spark):
    lines = ["\t{file1=2}", "z\t{a=b.txt=2}", "w\t{a,b.txt=2}", "broken", "x\t{file1=many}",
             "y\t{}", "v\t{f=1}\r", "u\t{f=1, g="]
    parsed = parse_index_lines(spark.createDataFrame([(s,) for s in lines], "line string"))
    good = {r.line: [(e.doc, e.tf) for e in r.entries] for r in parsed.where("well_formed").collect()}
    assert good == {"\t{file1=2}": [("file1", 2)], "z\t{a=b.txt=2}": [("a=b.txt", 2)],
                    "w\t{a,b.txt=2}": [("a,b.txt", 2)]}
    assert parsed.where("not well_formed").count() == 5


def test_very_long_index_line_parses(spark):
    # A made-up line with 20,000 entries, longer than any the tables promise.
    line = "term\t{" + ", ".join(f"doc{i}.txt={i % 7 + 1}" for i in range(20000)) + "}"
    parsed = parse_index_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert parsed.well_formed and len(parsed.entries) == 20000


def test_keyword_search_skips_row_groups_of_the_stored_index(spark, scratch):
    # Made-up postings: one term in a third of them, the others rare.
    terms = "CASE WHEN id % 3 = 0 THEN 'mmm' ELSE concat(chr(97 + id % 26), chr(97 + id div 26 % 26), 'x') END AS term"
    postings = spark.range(60_000).selectExpr(terms, "id AS doc", "1L AS tf")
    target = os.path.join(scratch, "sorted")
    # So few rows would otherwise share one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        save_postings(postings, target)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = []
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            footer = pq.read_metadata(os.path.join(target, name))
            groups += [footer.row_group(k).column(0).statistics for k in range(footer.num_row_groups)]
    holding = lambda term: sum(s.min <= term <= s.max for s in groups)
    assert len(groups) >= 4 and holding("abx") <= 2 and holding("zyx") <= 2
    assert load_postings(spark, target).where("term = 'abx'").count() == postings.where("term = 'abx'").count() > 0


def test_number_of_text_files_follows_the_size_of_the_index(spark, scratch):
    def files(n):
        path = os.path.join(scratch, f"text-{n}")
        export_index(spark.range(n).selectExpr("md5(CAST(id AS STRING)) AS term", "id AS doc", "1L AS tf"), path)
        return sum(f.startswith("part-") for f in os.listdir(path))

    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        assert files(100) == 1 < files(60_000)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
