"""From raw documents to training tokens, in five stages.

``STAGES`` lists each stage with its function ``(spark, docs, tables_dir)``,
which returns a DataFrame.  The stages run in this order:

1. quality rules drop documents that weighted rules find bad;
2. quality classifier drops documents graded toxic or poor;
3. near duplicates keeps one document of each group of near copies;
4. benchmark overlap drops documents that hold benchmark passages;
5. tokens encodes what is left.

All but the last return documents with the columns they came with.  Each
stage's result is written as Parquet, so a lost executor or a restart never
costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termdex.llm import benchmark_overlap, byte_pairs, grade_model, quality_rules, shingle_join
from termdex.llm.store import stored
from termdex.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return grade_model.keep_top_grade(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return shingle_join.keep_one_of_each_group(docs, percent=80, words=5)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return benchmark_overlap.drop_overlapping(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encode_and_decode(docs, rank_file).select("doc_id", "ids")


STAGES = [
    ("quality rules", good_documents),
    ("quality classifier", safe_documents),
    ("near duplicates", distinct_documents),
    ("benchmark overlap", unseen_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables_dir``: token ids of every document kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
