"""Jobs over the document tables, each a function of the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.llm import (
    benchmark_overlap,
    byte_pairs,
    chat_format,
    fill_in_middle,
    grade_model,
    license_scan,
    page_text,
    piece_counts,
    pitman_yor,
    quality_rules,
    repeated_runs,
    shingle_join,
    token_store,
)
from termdex.sources.storage import run_folder
from termdex.sources.tables import table_path


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token ids and list each stored document's place, size and checksum."""
    path = run_folder(spark, "tokens")
    docs = _documents(spark, tables_dir)
    token_store.write_tokens(docs, path, _tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.token_checksums(token_store.read_tokens(spark, path))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return shingle_join.similarity_components(_documents(spark, tables_dir), percent=90)


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = byte_pairs.encode_and_decode(_documents(spark, tables_dir), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether weighted quality rules keep it."""
    rated = quality_rules.rate_quality(_documents(spark, tables_dir), carry=["doc_id"])
    return rated.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state, with the places of their sentences."""
    return license_scan.scan_licenses(_documents(spark, tables_dir))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it most likely has the top one."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = grade_model.fit_on_ratings(docs, grade_model.safety_grades(labels))
    graded = grade_model.grade_documents(docs, model, carry=["doc_id"])
    return graded.select(
        "document.doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("kept")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, whole or in pieces."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return benchmark_overlap.find_overlaps(_documents(spark, tables_dir), benchmark)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document under the pieces of a public vocabulary."""
    pieces = piece_counts.read_pieces(_tokenizer_file("piece_bpe_32k.model"))
    return piece_counts.count_tokens(_documents(spark, tables_dir), pieces)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return page_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under a language model that learns from six sevenths of them."""
    held_out = F.expr("crc32(coalesce(cast(doc_id AS string), '')) % 7 = 2")
    return pitman_yor.score_texts(_documents(spark, tables_dir), held_out)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and digest their turns and what is learned from."""
    chats = chat_format.format_conversations(conversations)
    read = chats.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("parts")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, restore it, and digest both texts."""
    rearranged = fill_in_middle.fill_in_middle(_documents(spark, tables_dir), fill_in_middle.Cuts(seed=7))
    return fill_in_middle.restore(rearranged).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its most repetitive run, and digests of all runs and of the text without their repeats."""
    found = repeated_runs.collapse_runs(docs)
    # Equal ratios are equal doubles, as the division is rounded correctly.
    ranked = F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("k"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    best = found.withColumn("best", F.array_min(ranked))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
