"""Tables derived from keyed logs: counts, latest values, regrouped counts, folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Records per key over all time (partial counts are combined before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def latest_by_key(df: DataFrame, key: str, values: Sequence[str], order: str = "seq") -> DataFrame:
    """Each key's record with the largest ``order``: ``key, order, *values``.

    A null value is kept (it is the key's latest state, a delete); filter it
    afterwards to get the live table.  The maximum of ``struct(order, values)``
    is pre-aggregated per partition, so a hot key costs one row per task.
    """
    latest = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_latest")
    return (df.groupBy(key).agg(latest)
            .select(F.col(key), F.col(f"_latest.{order}").alias(order),
                    *[F.col(f"_latest.{v}").alias(v) for v in values]))


def live_rows(latest: DataFrame, value: str = "value") -> DataFrame:
    """Drop keys whose latest record is a delete (a null value)."""
    return latest.where(F.col(value).isNotNull())


def regroup_count(table: DataFrame, group: str, ever: DataFrame | None = None,
                  out: str = "count") -> DataFrame:
    """Count a table's current rows per derived group.

    ``ever`` lists every group that ever held a row (one column ``group``); such
    groups that are empty now stay with a count of 0.  It must be small and
    bounded (for example an allow-list), as it is broadcast.
    """
    counts = table.groupBy(group).agg(F.count(F.lit(1)).alias(out))
    if ever is None:
        return counts
    return (F.broadcast(ever.select(group).distinct()).join(counts, group, "left")
            .select(group, F.coalesce(F.col(out), F.lit(0).cast("long")).alias(out)))


def aggregate_by_key(df: DataFrame, key: str, amount: Column | str, time_ms: Column | str,
                     floor_ms: int | None = 0, valid: Column | None = None) -> DataFrame:
    """Per key: record count, sum of amounts (64-bit) and greatest time in milliseconds.

    Starts from ``(0, 0, floor_ms)`` as the balance fold does, so the time never
    falls below ``floor_ms``.  With ``valid``, only rows where it holds are
    folded and keys without such a row are dropped; the other rows stay in the
    input, which keeps the optimizer from copying an expensive validity test
    into a filter below earlier shuffles.  Pure built-in aggregates: partial
    per task, final after one shuffle of the partial rows.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    ok = F.lit(True) if valid is None else valid
    mx = F.max(F.when(ok, t))
    if floor_ms is not None:
        mx = F.greatest(mx, F.lit(floor_ms).cast("long"))
    agg = df.groupBy(key).agg(F.count(F.when(ok, F.lit(1))).alias("count"),
                              F.sum(F.when(ok, a.cast("long"))).cast("long").alias("balance"),
                              mx.alias("time_ms"))
    return agg if valid is None else agg.where(F.col("count") > 0)
