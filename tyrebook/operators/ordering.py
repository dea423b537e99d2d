"""Positions and prefix scans in a global or per-key order, without a single task.

A window with ``orderBy`` and no ``partitionBy`` runs in one task, and one
partitioned by a hot key puts that key in one task.  These operators instead
range-partition the rows on (key, order), number rows inside each partition,
and add per-(partition, key) offsets computed from a table whose size is
bounded by the number of partitions plus keys, not by the rows.

The order columns must give a total order (end them with a unique column) so
that a recomputed partition after an executor loss gets the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tyrebook.session import cut_lineage

_PID = "_pid"
_LOCAL = "_local"


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _ranged(df: DataFrame, sort_cols: Sequence[str], n: int | None) -> DataFrame:
    """Range-partitioned, sorted inside partitions, with partition id and local index.

    The numbered rows are checkpointed: they are used twice (per-partition
    counts and the rows themselves), and both uses must see the same
    partitions, which a recomputed shuffle read (or adaptive execution's
    local reads) would not guarantee; it also keeps the numbers fixed when
    an executor is lost.
    """
    parts = _partitions(df, n)
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return cut_lineage(ranged.withColumn(_PID, pid).withColumn(_LOCAL, local))


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position",
              n_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its key, in ``order``.

    With no keys the position is global.  Row counts per (partition, key) are
    the only thing aggregated; their prefix sums give each partition's offset.
    """
    keys = list(keys)
    ranged = _ranged(df, keys + list(order), n_partitions)
    counts = (ranged.groupBy(_PID, *keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first")))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, *keys, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = ranged.join(offsets, [_PID, *keys], "inner") if keys else ranged.join(
        F.broadcast(offsets), [_PID], "inner")
    return (joined.withColumn(name, F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1)
            .drop(_PID, _LOCAL, "_first", "_offset"))


def max_of_earlier(df: DataFrame, order: str, value: str, name: str,
                   n_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = largest ``value`` over all rows earlier in the global ``order``.

    Each range partition's maximum is combined with a prefix over the
    partitions (one row per partition, broadcast) and a window inside the
    partition.
    """
    ranged = _ranged(df, [order], n_partitions)
    per_part = ranged.groupBy(_PID).agg(F.max(value).alias("_pmax"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select(_PID, F.max("_pmax").over(before).alias("_prefix"))
    inside = Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(prefix), _PID, "inner")
            .withColumn(name, F.greatest(F.col("_prefix"), F.max(value).over(inside)))
            .drop(_PID, _LOCAL, "_prefix"))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of every key in ascending ``order`` (a deterministic ``TOP 1`` per key).

    A ``min_by`` aggregate over an ordering struct: it aggregates partially
    before the shuffle, so a key with many rows is not gathered in one task.
    Nulls in the order columns sort first, as in an ascending sort.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of every key in ascending ``order`` (partial aggregation, as ``first_by``)."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   values: Sequence[str], suffix: str = "_run") -> DataFrame:
    """Add cumulative sums of ``values`` per key in ``order`` (current row included).

    A plain cumulative window holds a whole key in one task.  Here the rows
    of a key are split by ``bucket`` (a column that grows with the order,
    e.g. the day or a request-id block): bucket totals give each bucket's
    opening sums through a small window, and the running sum inside a
    (key, bucket) window partition is added to it.  Exact for sums.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    opening = totals.select(*keys, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0))
                              .alias(f"_o_{v}") for v in values])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = b.join(opening, [*keys, "_bucket"], "inner")
    for v in values:
        out = out.withColumn(f"{v}{suffix}",
                             F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{v}" for v in values])
