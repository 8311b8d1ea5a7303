"""Searches in batches and over stored indexes, on small rows with the answers written out."""

import datetime as dt
import os
import re
import sys

from termdex.__main__ import main
from termdex.operators.search import results_pages
from termdex.sources.storage import store

from conftest import rows
from test_cli import _lines

POSTINGS = "index_name string, term string, doc string, tf bigint"
REQUESTS = "request_id bigint, mode string, index_name string, keywords array<string>"


def test_results_pages_add_up_a_lines_hits_without_a_shuffle(spark, monkeypatch):
    plans = {}

    def watched(df, job):
        stored = store(df, job)
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return stored

    monkeypatch.setattr(sys.modules[results_pages.__module__], "store", watched)
    lines = spark.createDataFrame([("/x", 0, "x", "a b a"), ("/x", 6, "x", "b")], "path string, line_offset bigint, doc string, line string")
    bags = spark.createDataFrame([(1, "a", 1), (1, "b", 1)], "list_id bigint, term string, weight bigint")
    assert rows(results_pages(lines, bags)) == [(1, 1, "x", 4, "/x", 0, "a b a", 3)]
    assert "hashpartitioning(list_id" in plans["page-hits"]
    assert not re.search(r"hashpartitioning\(list_id[^)]*line_offset", plans["page-hits"])


def test_results_pages_show_the_best_line(spark):
    lines = spark.createDataFrame(
        [("/a/x", 0, "x", "one two"), ("/a/x", 8, "x", "Two, two"), ("/b/x", 0, "x", "two two one"), ("/a/y", 0, "y", "one"), ("/a/z", 0, "z", "no")],
        "path string, line_offset bigint, doc string, line string",
    )
    bags = spark.createDataFrame([(1, "two", 2), (1, "one", 1), (2, "none", 1)], "list_id bigint, term string, weight bigint")
    assert rows(results_pages(lines, bags)) == [
        (1, 1, "x", 12, "/b/x", 0, "two two one", 5), (1, 2, "y", 1, "/a/y", 0, "one", 1),
    ]
    assert [r.doc for r in results_pages(lines, bags, size=1).collect()] == ["x"]


def test_searches_settle_repeats_alike_in_both_layouts(spark, scratch):
    for version, text in (("v1", "love love person\n"), ("v2", "love\n")):
        os.makedirs(f"{scratch}/corpus-{version}")
        with open(f"{scratch}/corpus-{version}/f", "w") as f:
            f.write(text)
        main(["index", f"{scratch}/corpus-{version}", f"{scratch}/text/{version}"], spark)
        main(["index", f"{scratch}/corpus-{version}", f"{scratch}/table/{version}", "--parquet"], spark)
    for layout in ("text", "table"):
        def answer(search, *options):
            out = f"{scratch}/{layout}-{search}-{len(options)}"
            main([search, f"{scratch}/{layout}/*", out, "love", *options], spark)
            return _lines(out)

        assert answer("combined") == ["love\t{f=3}"]
        assert answer("per-term") == ["love\t{f=1}"]
        assert answer("doc-lists") == ["love\t -> f,  f,  "]
        assert answer("per-term", "--repeats", "sum") == ["love\t{f=3}"]
