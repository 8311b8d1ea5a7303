"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from termdex.sources.storage import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet for this run of ``job`` and return a frame that reads it.

    What follows neither repeats the work nor depends on the executors that
    did it.
    """
    return kept(df, job)[1]


def kept(df: DataFrame, job: str) -> tuple[str, DataFrame]:
    """Like :func:`stored`, with the new folder's path, for :func:`discard`."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return path, df.sparkSession.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`kept` made in this run, and the shuffle files behind it.

    Nothing that is still to be computed may read it.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space of shuffles that no frame needs any more.

    Spark removes their files once both garbage collectors have found the frames unused.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
