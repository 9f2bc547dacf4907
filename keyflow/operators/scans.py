"""Per-key scans in arrival order: running aggregates and last-seen values.

Each scan is a window over ``(keys, segment)`` ordered by ``order`` plus a
carry-in from earlier segments, computed from a per-(key, segment) summary.
The input then feeds two branches (rows and summary), so it is materialised
once with a reliable checkpoint (into ``spark.checkpoint.dir``) instead of
being recomputed, deduplication and parsing included, for each branch.
Segments hold about equally many rows, whatever gaps the order has.  Keys must
be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.segments import Segments
from keyflow.session import shared_root

SEGMENT = "_segment"


def range_count(df: DataFrame, segments: Segments | None) -> int:
    """As many ranges as segments, and at least one for each core."""
    return max(segments.count if segments else 1, df.sparkSession.sparkContext.defaultParallelism)


def by_key(df: DataFrame, key: str, segments: Segments | None = None) -> DataFrame:
    """The rows with each key's in one partition; there are as many as ranges, if segments are given."""
    return df.repartition(range_count(df, segments), key) if segments else df.repartition(key)


def in_segments(df: DataFrame, order: str | Column, segments: Segments | None, keys: Sequence[str | Column] = (), least: int = 1) -> DataFrame:
    """The rows, stored once, with the number of the range of ``order`` they fall in.

    Rows of many keys with one and the same ``order`` are split by ``keys``.
    There are at least ``least`` ranges.
    """
    shared_root(df.sparkSession)
    ranges = df.repartitionByRange(max(least, range_count(df, segments)), order, *keys)
    return ranges.withColumn(SEGMENT, F.spark_partition_id()).checkpoint(eager=True)


def _window(keys: Sequence[str], order: Sequence[str | Column], frame_end: int):
    return (Window.partitionBy(*keys).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       aggs: dict[str, tuple[str, Column | None]],
                       segments: Segments | None = None) -> DataFrame:
    """Add, per row, aggregates over the key's rows up to and including it.

    ``aggs`` maps an output name to ``("count", None)``, ``("sum", col)`` or
    ``("max", col)``.  Segments are ranges of key and order, so they split hot
    keys only; counts and sums of earlier segments are added, maxima combined.
    Rows without a key are left out.
    """
    keys = list(keys)
    order = list(order)

    def within(name: str, kind: str, col: Column | None, w) -> Column:
        if kind == "count":
            return F.count(F.lit(1)).over(w)
        if kind == "sum":
            return F.sum(col).over(w)
        return F.max(col).over(w)

    keyed = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    # Ranges of key, then order: only a key that goes on into a further range needs a carry-in.
    # Above one segment's rows there is a range for each shuffle partition, so a busy key's part is no more than a task's usual share.
    large = segments is not None and segments.count > 1
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) if large else 1
    d = in_segments(keyed, keys[0], segments, [*keys[1:], order[0]], least=tasks)
    summary_aggs = []
    for n, (kind, col) in aggs.items():
        if kind == "count":
            summary_aggs.append(F.count(F.lit(1)).alias(f"_s_{n}"))
        elif kind == "sum":
            summary_aggs.append(F.sum(col).alias(f"_s_{n}"))
        else:
            summary_aggs.append(F.max(col).alias(f"_s_{n}"))
    summary = d.groupBy(*keys, SEGMENT).agg(*summary_aggs)
    earlier = _window(keys, [SEGMENT], -1)
    carry_cols = []
    for n, (kind, _) in aggs.items():
        f = F.max if kind == "max" else F.sum
        carry_cols.append(f(F.col(f"_s_{n}")).over(earlier).alias(f"_c_{n}"))
    # At most one key goes on into each range, so this stays as small as their number.
    carry = summary.select(*keys, SEGMENT, F.count(F.lit(1)).over(earlier).alias("_earlier"), *carry_cols).where("_earlier > 0")
    joined = d.join(F.broadcast(carry), [*keys, SEGMENT], "left")
    w = _window([*keys, SEGMENT], order, Window.currentRow)
    outs = []
    for n, (kind, col) in aggs.items():
        run = within(n, kind, col, w)
        carried = F.col(f"_c_{n}")
        outs.append((F.greatest(carried, run) if kind == "max" else F.coalesce(carried + run, carried, run)).alias(n))
    return joined.select(*df.columns, *outs)


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: Column,
               out: str, inclusive: bool = True, segments: Segments | None = None) -> DataFrame:
    """Add ``out``: the key's last non-null ``value`` up to the row (or strictly before it).

    With ``inclusive=False`` and a value that is never null this is the previous
    row's value (a lag); over a union of table updates and lookups it is the
    table version live at each lookup (an as-of match).
    """
    keys = list(keys)
    order = list(order)
    end = Window.currentRow if inclusive else -1
    d = in_segments(df.withColumn("_v", value), order[0], segments, keys)
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    summary = d.groupBy(*keys, SEGMENT).agg(
        F.max(F.when(F.col("_v").isNotNull(), F.struct(order_struct.alias("o"), F.col("_v").alias("v")))).alias("_last"))
    before = _window(keys, [SEGMENT], -1)
    carry = summary.select(*keys, SEGMENT,
                           F.last(F.col("_last.v"), ignorenulls=True).over(before).alias("_carry"))
    joined = d.join(carry, [*keys, SEGMENT], "inner")
    w = _window([*keys, SEGMENT], order, end)
    return joined.select(*df.columns,
                         F.coalesce(F.last(F.col("_v"), ignorenulls=True).over(w), F.col("_carry")).alias(out))
