"""Gapless ranks within groups that stay parallel when one group is huge.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of
a key to one task.  A common term holds postings for most of the corpus, so
that task would sort a large share of the whole index alone.  Instead:

1. range-partition the rows on ``(key, order...)`` so each partition holds a
   contiguous slice of the global order and a huge key is cut across many
   partitions;
2. number rows inside each ``(partition, key)`` slice with a window, which is
   bounded by one range partition;
3. add, per slice, the number of rows of the same key in earlier partitions.

Range bounds come from a random sample, so two executions of the same
range shuffle may cut the rows differently.  The numbered rows are therefore
checkpointed (to the shared checkpoint folder) before the slice sizes are
counted, so both uses see one and the same cut, also after a lost executor.

Only keys that span several partitions need an offset, and each partition
has at most two such keys (its first and its last), so the offset table holds
at most ``2 * partitions`` rows and is broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termdex.sources.storage import materialize

_PART = "__rank_part"
_LOCAL = "__rank_local"
_ROWS = "__rank_rows"
_PARTS = "__rank_parts"
_OFFSET = "__rank_offset"


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    conf = df.sparkSession.conf
    return int(conf.get("spark.sql.shuffle.partitions", "200"))


def ordinal_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add column ``name``: 1, 2, 3, ... within each ``keys`` group in ``order``.

    ``order`` must make the order total within a group (end it with a unique
    column), so ranks are deterministic.  With no ``keys`` the rank is a global
    position over all rows.  ``kind`` is the column's type; ranks that may pass
    two billion need ``bigint``.
    """
    return _accumulate(df, keys, order, F.row_number(), name, partitions, kind)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value``, which is never negative, over a group's rows up to this one.

    Groups and order are those of :func:`ordinal_rank`, and large groups are shared by many tasks alike.
    """
    return _accumulate(df, keys, order, F.sum(value), name, None, "bigint")


def _accumulate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], total: Column, name: str, partitions: int | None, kind: str
) -> DataFrame:
    n = _partitions(df, partitions)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn(
        _PART, F.spark_partition_id()
    )
    local_window = Window.partitionBy(_PART, *keys).orderBy(*order)
    numbered = materialize(ranged.withColumn(_LOCAL, total.over(local_window)))

    slices = numbered.groupBy(_PART, *keys).agg(F.max(_LOCAL).alias(_ROWS))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    spanning = slices.withColumn(_PARTS, F.count(F.lit(1)).over(by_key)).where(
        F.col(_PARTS) > 1
    )
    earlier = by_key.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = spanning.select(
        _PART, *keys, F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)).alias(_OFFSET)
    )
    joined = numbered.join(F.broadcast(offsets), [_PART, *keys], "left")
    rank = (F.col(_LOCAL) + F.coalesce(F.col(_OFFSET), F.lit(0).cast("bigint"))).cast(kind)
    return joined.withColumn(name, rank).drop(_PART, _LOCAL, _OFFSET)
