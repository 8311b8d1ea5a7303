"""Compare stored index builds with a new index of their files.

Before old builds are replaced, every one is compared, entry by entry, with an
index of the files it was made from.  The files are indexed line by line as
the legacy programs did, with an empty term for blank or space-led lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.functions.layout import braces_line, entry_text
from termdex.operators.index import term_frequencies
from termdex.operators.tokenize import tokenize_keep_empty
from termdex.plans.files import file_corpus
from termdex.plans.text_indexes import parsed_lines, quarantine
from termdex.sources import tables
from termdex.sources.storage import load_postings, run_folder, save_table
from termdex.sources.text_index import index_entries

# A build's name, around the name of its corpus, and the folder that holds the corpora.
BUILD_NAME = r"(?s)^idx-(.*)-v[0-9]+\z"
CORPORA = "/data/corpus/"


def _lines_of(postings: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, term, line)``: an index line for each term, entries in name order."""
    per_term = postings.groupBy(*keys, "term").agg(F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("l"))
    entries = F.transform("l", lambda x: entry_text(x["doc"], x["tf"]))
    return per_term.select(*keys, "term", braces_line(F.col("term"), entries).alias("line"))


def _corpus_postings(lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """``(corpus, term, doc, tf)`` of the files in the folder of each of ``corpora``, empty term included."""
    folders = F.split(F.substring("path", len(CORPORA) + 1, 2**31 - 1), "/")
    # The name of a corpus may itself hold slashes, so every folder above the file is looked up.
    above = F.transform(
        F.slice(folders, 1, F.size(folders) - 1), lambda _, k: F.array_join(F.slice(folders, 1, k + 1), "/")
    )
    placed = lines.where(F.startswith("path", F.lit(CORPORA))).select(F.explode(above).alias("corpus"), "doc", "line")
    # The corpus and the document are one key until the terms are counted.
    keyed = placed.join(F.broadcast(corpora), "corpus").select(F.struct("corpus", "doc").alias("doc"), "line")
    return term_frequencies(tokenize_keep_empty(keyed, doc="doc", line="line")).select("doc.corpus", "term", "doc.doc", "tf")


def build_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every build named ``idx-<corpus>-v<number>`` with an index of the corpus's files.

    Returns ``(index_name, term, same, changed, missing, added)``: documents
    with equal counts, with different ones, in the build only, and in the files
    only.  Also writes the new index in the text layout, a folder for each
    corpus, and the builds' malformed lines to a quarantine table.
    """
    root = run_folder(spark, "build-parity")
    parsed = parsed_lines(spark, tables_dir).where(F.col("index_name").rlike(BUILD_NAME))
    quarantine(parsed, f"{root}/quarantine")
    builds = tables.index_lines(spark, tables_dir).select("index_name").distinct().where(F.col("index_name").rlike(BUILD_NAME))
    builds = builds.withColumn("corpus", F.regexp_extract("index_name", BUILD_NAME, 1))

    save_table(_corpus_postings(file_corpus(spark, tables_dir), builds.select("corpus").distinct()), f"{root}/postings")
    new = load_postings(spark, f"{root}/postings")
    _lines_of(new, "corpus").select("corpus", "line").write.partitionBy("corpus").text(f"{root}/index")

    none = F.lit(None).cast("bigint")
    # Entries are added up and compared in one go, so that they move between tasks once.
    old = index_entries(parsed, ["index_name"]).withColumnRenamed("tf", "old").withColumn("new", none)
    now = new.join(F.broadcast(builds), "corpus").select("index_name", "term", "doc", none.alias("old"), F.col("tf").alias("new"))
    pairs = old.unionByName(now).groupBy("index_name", "term", "doc").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return pairs.groupBy("index_name", "term").agg(
        F.count_if(F.expr("old = new")).alias("same"), F.count_if(F.expr("old != new")).alias("changed"),
        F.count_if(F.expr("new IS NULL")).alias("missing"), F.count_if(F.expr("old IS NULL")).alias("added"),
    )
