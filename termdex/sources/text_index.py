"""The text layout of an index: export, import and quarantine of malformed lines.

An index line is ``term<TAB>{doc=tf, doc=tf}``.  Export nests postings per
term and writes term-sorted shards; import parses lines back into typed
postings with built-in string functions (no per-row Python).  Malformed lines
either fail the import with a message naming one of them, or are set aside
in a quarantine table while the rest is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.functions.layout import (
    braces_line,
    checked_name,
    entry_text,
    index_line_entries,
    index_line_term,
    index_line_well_formed,
)
from termdex.sources.storage import load_text, save_text


def index_text_lines(postings: DataFrame) -> DataFrame:
    """``(term, line)``: one index line per term, entries in tf-descending order.

    Fails the job on a document name holding ``", "`` or a line end, which
    the layout cannot represent.
    """
    entry = F.struct(
        (-F.col("tf")).alias("k"), F.col("doc"), entry_text(checked_name(F.col("doc")), F.col("tf")).alias("e")
    )
    per_term = postings.groupBy("term").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return per_term.select(
        "term", braces_line(F.col("term"), F.transform("entries", lambda x: x["e"])).alias("line")
    )


def export_index(postings: DataFrame, path: str, shards: int | None = None) -> None:
    """Write the index as text, one line per term, in term-sorted shards.

    Each shard is a file with a range of terms, so a term lives in one shard.
    There are as many as the size of the index needs, or exactly ``shards``.
    """
    lines = index_text_lines(postings)
    ranges = lines.repartitionByRange(shards, "term") if shards else lines.repartitionByRange("term")
    save_text(ranges.sortWithinPartitions("term"), path)


def parse_index_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``term``, ``entries`` and ``well_formed`` to a DataFrame of index lines."""
    entries = index_line_entries(F.col(line))
    return (
        lines.withColumn("term", index_line_term(F.col(line)))
        .withColumn("entries", entries)
        .withColumn("well_formed", index_line_well_formed(F.col(line), F.col("entries")))
    )


def index_postings(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Postings of the well-formed lines: ``(*keys, term, doc, tf)``, a pair listed twice summed."""
    keys = keys or []
    return index_entries(parsed, keys).groupBy(*keys, "term", "doc").agg(F.sum("tf").alias("tf"))


def index_entries(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Entries of the well-formed lines as they stand: ``(*keys, term, doc, tf)``."""
    # Malformed lines yield no entries.  A filter would be pushed down and parse every line again.
    return parsed.select(*keys, "term", F.inline(F.when(F.col("well_formed"), F.col("entries"))))


def malformed_lines(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The malformed lines with the given locating columns."""
    return parsed.where(~F.col("well_formed")).select(*columns)


def require_well_formed(parsed: DataFrame, locate: list[str], line: str = "line") -> None:
    """Raise ``ValueError`` naming one malformed line, if there is any.

    One small job that stops at the first malformed row it finds.
    """
    bad = parsed.where(~F.col("well_formed")).select(*locate, line).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        where = ", ".join(f"{k}={row[k]!r}" for k in locate)
        raise ValueError(f"malformed index line ({where}): {row[line]!r}")


def import_index(spark: SparkSession, path: str) -> DataFrame:
    """Load text index files as typed postings ``(term, doc, tf)``; fail on a malformed line."""
    parsed = parse_index_lines(load_text(spark, path))
    require_well_formed(parsed, [], "line")
    return index_postings(parsed)


def load_indexes(spark: SparkSession, path: str) -> DataFrame:
    """Postings ``(build, term, doc, tf)`` of the stored indexes at ``path``, a folder or a glob of folders.

    Parquet and text layout are told apart by file name; ``build`` is the
    folder that holds a posting's file.  Fails on a malformed text line.
    """
    build = F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("build")
    text = spark.read.text(path)
    if any(f.endswith(".parquet") for f in text.inputFiles()):
        return spark.read.parquet(path).select(build, "term", "doc", "tf")
    parsed = parse_index_lines(text.select(build, F.col("value").alias("line")))
    require_well_formed(parsed, ["build"])
    return index_postings(parsed, ["build"])
