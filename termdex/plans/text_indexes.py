"""Jobs over text index files written by earlier builds.

``index_lines`` holds the lines of several builds (``index_name``, ``shard``,
``line_no``, ``line``, ``built_at``).  A line is parsed with built-in string
functions into typed postings; malformed lines either fail the import or are
set aside in a quarantine table.  A later build of a corpus repeats most
pairs of the earlier one, so reading several builds together needs a policy
for a repeated ``(term, doc)``: add the counts, keep the latest, or keep all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termdex.operators.index import DUPLICATE_POLICIES, merge_builds
from termdex.operators.search import search, search_doc_lists, search_per_term
from termdex.plans.common import spread
from termdex.sources import tables
from termdex.sources.results import result_lines
from termdex.sources.storage import run_folder, save_table, save_text
from termdex.sources.text_index import (
    index_postings,
    load_indexes,
    malformed_lines,
    parse_index_lines,
    require_well_formed,
)

# The build the single-index import example reads.
FIRST_BUILD = "idx-vol000-v1"
# The build the whole-job searches read.
LATEST_BUILD = "idx-vol000-v2"
# Builds read together by the multi-build searches: every build of volume 000.
VOLUME_PREFIX = "idx-vol000-"
# Keywords of the whole-job and multi-build searches.
COMBINED_QUERY = "The of river"
PER_TERM_QUERY = "The of river the"
DOC_LIST_QUERY = "the Of river"

LOCATION = ["index_name", "shard", "line_no"]


def parsed_lines(spark: SparkSession, tables_dir: str, build: str | None = None,
                 prefix: str | None = None) -> DataFrame:
    """Index lines (optionally of one build, or builds with a name prefix), parsed."""
    lines = spread(tables.index_lines(spark, tables_dir))
    if build is not None:
        lines = lines.where(F.col("index_name") == build)
    if prefix is not None:
        lines = lines.where(F.col("index_name").startswith(prefix))
    return parse_index_lines(lines)


def quarantine(parsed: DataFrame, target: str) -> None:
    """Write the malformed lines with their location to a quarantine table."""
    save_table(malformed_lines(parsed, LOCATION + ["line"]), target)


def import_first_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import one build as postings, failing with the location of a malformed line."""
    parsed = parsed_lines(spark, tables_dir, build=FIRST_BUILD)
    require_well_formed(parsed, LOCATION)
    return index_postings(parsed)


def import_all_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every build, setting malformed lines aside instead of failing.

    Writes the malformed lines to ``quarantine`` and the number of malformed
    lines per build to ``report`` under the run folder, and returns the
    postings ``(index_name, term, doc, tf)`` of the well-formed lines.
    """
    root = run_folder(spark, "index-import")
    parsed = parsed_lines(spark, tables_dir)
    quarantine(parsed, f"{root}/quarantine")
    report = (
        parsed.groupBy("index_name")
        .agg(F.count(F.when(~F.col("well_formed"), 1)).alias("malformed_lines"))
    )
    save_table(report, f"{root}/report")
    return index_postings(parsed, ["index_name"])


def _tagged_builds(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    return index_postings(parsed_lines(spark, tables_dir, prefix=prefix), ["index_name", "built_at"])


def merged_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All builds as one index, counts of a repeated pair added."""
    return merge_builds(_tagged_builds(spark, tables_dir), "sum", build="index_name")


def merged_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All builds as one index, the latest build (built_at, then name) holding a pair wins."""
    return merge_builds(_tagged_builds(spark, tables_dir), "last", build="index_name",
                        recency=["built_at", "index_name"])


def merged_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All builds as one index, every build's posting kept."""
    return merge_builds(_tagged_builds(spark, tables_dir), "all", build="index_name")


def volume_combined_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined search over every build of volume 000 read together, counts added."""
    merged = merge_builds(_tagged_builds(spark, tables_dir, VOLUME_PREFIX), "sum",
                          build="index_name")
    return search(merged, COMBINED_QUERY)


def volume_per_term_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term search over the volume's builds; the last build in name order wins a pair."""
    merged = merge_builds(_tagged_builds(spark, tables_dir, VOLUME_PREFIX), "last",
                          build="index_name", recency=["index_name"])
    return search_per_term(merged, COMBINED_QUERY)


def volume_doc_list_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doc-list search over the volume's builds; a document is listed once per build holding it."""
    every = merge_builds(_tagged_builds(spark, tables_dir, VOLUME_PREFIX), "all",
                         build="index_name")
    return search_doc_lists(every, DOC_LIST_QUERY)


def _search_job(spark: SparkSession, tables_dir: str, job: str, keywords: str, layout: str):
    root = run_folder(spark, job)
    parsed = parsed_lines(spark, tables_dir, build=LATEST_BUILD)
    quarantine(parsed, f"{root}/quarantine")
    postings = index_postings(parsed)
    if layout == "combined":
        result = search(postings, keywords)
    elif layout == "per_term":
        result = search_per_term(postings, keywords)
    else:
        result = search_doc_lists(postings, keywords)
    save_text(result_lines(result, layout), f"{root}/result")
    return result


def combined_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole combined-search job on the latest build: quarantine, search, write the line."""
    return _search_job(spark, tables_dir, "combined-job", COMBINED_QUERY, "combined")


def per_term_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole per-term search job on the latest build, one line per keyword occurrence."""
    return _search_job(spark, tables_dir, "per-term-job", PER_TERM_QUERY, "per_term")


def doc_list_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole document-list search job on the latest build, case-sensitive."""
    return _search_job(spark, tables_dir, "doc-list-job", DOC_LIST_QUERY, "doc_list")


def stored_index_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term search of the volume's builds, stored in both layouts, under each policy for repeats.

    ``(format, policy, term, rank, doc, tf)``; both formats give the same answer.
    """
    root = run_folder(spark, "stored-indexes")
    parsed = parsed_lines(spark, tables_dir, prefix=VOLUME_PREFIX)
    parsed.where("well_formed").select("index_name", "line").write.partitionBy("index_name").text(f"{root}/text")
    save_table(index_postings(parsed, ["index_name"]), f"{root}/table", partition_by=["index_name"])
    found = []
    for layout in ("text", "table"):
        stored = load_indexes(spark, f"{root}/{layout}/*")
        for policy in DUPLICATE_POLICIES:
            answer = search_per_term(merge_builds(stored, policy), COMBINED_QUERY)
            found.append(answer.select(F.lit(layout).alias("format"), F.lit(policy).alias("policy"), "term", "rank", "doc", "tf"))
    return reduce(DataFrame.unionByName, found)


def build_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each build changed against the previous build of the same corpus.

    Builds are named ``<corpus>-vK``; the previous build is the one with the
    next lower K, whether or not numbers are missing between them.  Builds
    named otherwise are left out.
    One row per ``(index_name, term, doc)`` that was added, removed or got
    another count: ``change`` is ``added``, ``removed`` or ``changed`` with the
    previous and new counts (null where absent).
    """
    name = F.col("index_name")
    corpus_name = F.regexp_extract(name, r"^(.*)-v[0-9]+$", 1)
    number = F.regexp_extract(name, r"-v([0-9]+)$", 1).try_cast("bigint")
    tagged = _tagged_builds(spark, tables_dir).select(
        corpus_name.alias("corpus"), number.alias("k"), "term", "doc", "tf"
    ).where(F.col("k").isNotNull() & (F.col("corpus") != ""))
    names = tables.index_lines(spark, tables_dir).select(corpus_name.alias("corpus"), number.alias("k")).distinct()
    pairs = names.where("k IS NOT NULL AND corpus <> ''").withColumn(
        "previous", F.lag("k").over(Window.partitionBy("corpus").orderBy("k"))
    ).where("previous IS NOT NULL")
    new = tagged.join(pairs.drop("previous"), ["corpus", "k"]).withColumnRenamed("tf", "new_tf")
    old = tagged.withColumnRenamed("k", "previous").join(pairs, ["corpus", "previous"]) \
        .drop("previous").withColumnRenamed("tf", "old_tf")
    both = new.join(old, ["corpus", "k", "term", "doc"], "full_outer")
    change = (F.when(F.col("old_tf").isNull(), F.lit("added"))
              .when(F.col("new_tf").isNull(), F.lit("removed"))
              .when(F.col("old_tf") != F.col("new_tf"), F.lit("changed")))
    return both.select(
        F.concat(F.col("corpus"), F.lit("-v"), F.col("k").cast("string")).alias("index_name"),
        "term", "doc", change.alias("change"), "old_tf", "new_tf",
    ).where(F.col("change").isNotNull())
