"""Where jobs write, and the guarded writers and readers of stored indexes.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor (and a restarted driver)
sees the same files.  Only a local session with no such setting gets a fresh
folder of its own, for tests and one-machine use.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
VERSIONS = "number bigint, path string"
# Parquet's own limit of 1 MB holds only a few long result lines.
DICTIONARY_BYTES = 64 << 20


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs: ``spark.checkpoint.dir``.

    On a local master with the setting unset, a new folder is made and set as
    the session's checkpoint folder; on a cluster an unset setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="termdex-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_SETTING, root)
    except Exception:
        # Core settings may be read-only at runtime; the context's folder is then the root.
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a frame reading it.

    Cuts the lineage: later uses read the written rows instead of
    recomputing them, so nondeterministic steps (sampled range bounds,
    partition ids) are fixed once, also when an executor is lost.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/checkpoints")
    # Kept while the checkpoint is written, so the rows are computed once, not twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/termdex-runs/{job}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table of its own for this run and return a frame reading it.

    Rows are computed once and kept compressed.  Spark also knows the table's true
    size then, and sends a small one to every task instead of shuffling what it is joined with.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder where ``job`` keeps what it knows of the tables in ``tables_dir`` from run to run."""
    return f"{storage_root(spark)}/termdex-jobs/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Replace the table published in ``folder`` by ``df``; returns the stored rows.

    Each version is written beside the earlier ones, and a row that names it
    then makes it the current one, so readers never see a half-written table.
    """
    spark = df.sparkSession
    path = f"{folder}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    versions = read_or_empty(spark, f"{folder}/versions", VERSIONS)
    number = (versions.agg(F.max("number").alias("n")).first()["n"] or 0) + 1
    spark.createDataFrame([(number, path)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return read_published(spark, folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The table last published in ``folder``."""
    newest = spark.read.schema(VERSIONS).parquet(f"{folder}/versions").orderBy(F.desc("number")).first()
    return spark.read.parquet(newest["path"])


def _local_path(uri: str) -> str:
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path.rstrip("/")
    return uri.rstrip("/")


def refuse_own_input(df: DataFrame, target: str) -> None:
    """Raise ``ValueError`` when ``target`` holds one of the files ``df`` reads.

    Overwriting a folder a job reads would delete its input before it is read.
    The check uses ``inputFiles()``, which lists nothing for a cached frame.
    """
    goal = _local_path(target)
    for f in df.inputFiles():
        path = _local_path(f)
        if path == goal or path.startswith(goal + "/"):
            raise ValueError(f"refusing to write to {target}: it holds the input file {f}")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, after the input guard."""
    refuse_own_input(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_repeated(df: DataFrame, path: str) -> None:
    """Write rows that repeat long texts, such as one answer given to many requests, as Parquet at ``path``.

    A file keeps each different text once, in a dictionary that may grow to ``DICTIONARY_BYTES``.
    """
    refuse_own_input(df, path)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    writer.option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(path)


def save_postings(postings: DataFrame, path: str) -> None:
    """Store flat postings ``(term, doc, tf)`` as Parquet, replacing earlier output.

    Files cover ascending ranges of terms and are sorted inside, so a keyword
    search skips all files and row groups but those that hold its terms.  A
    frequent term may span several files.
    """
    save_table(sorted_by(postings.select("term", "doc", "tf"), "term", "doc"), path)


def sorted_by(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` cut into ascending ranges of ``columns``, as many as its size needs, each sorted."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def load_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read stored postings back; the schema is the one written."""
    return spark.read.parquet(path)


def save_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row of ``column``, replacing earlier output at ``path``."""
    refuse_own_input(lines, path)
    lines.select(column).write.mode("overwrite").text(path)


def load_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as lines ``(line)``; LF, CRLF and CR all end a line."""
    return spark.read.text(path).withColumnRenamed("value", "line")
