"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan gives fewer tasks than cores.

    A corpus stored as one large row group is read by a single task; the
    tokenizing that follows is the expensive part, so it is worth one shuffle
    of the raw rows to use every core.  A large input already yields many
    splits and is left alone, so no full shuffle happens at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
