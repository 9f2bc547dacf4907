"""Fixed-memory summaries of large token streams."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import shared_root

# Functions here run inside Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of distinct ``col`` values and the exact row count.

    Each task keeps a sketch of fixed size; the sketches merge into one final
    row, whatever the vocabulary or the split of the input.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct_words"),
                  F.count(F.lit(1)).alias("tokens"))


_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType()),
                         T.StructField("total", T.LongType())])


def _reduce(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: keep at most k counters, lowering all by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {w: c - cut for w, c in counts.items() if c > cut}


def _partition_summary(col: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for b in batches:
            items = b[col]
            total += len(items)
            for w, c in items.value_counts(dropna=True).items():
                counts[w] = counts.get(w, 0) + int(c)
            if len(counts) > 2 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        rows = [(w, c, 0) for w, c in counts.items()] + [(None, 0, total)]
        yield pd.DataFrame(rows, columns=["item", "count", "total"])
    return run


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items making up at least ``support`` of all rows, with counts within ``error`` of the total.

    Every task builds a Misra-Gries summary of at most ``k = ceil(1/error)``
    counters over its rows; summaries are merged by adding counters and
    subtracting the (k+1)-th largest, which keeps the undercount below
    ``total / (k + 1)``.  Memory per task and the merged size depend on ``k``
    only, never on the number of distinct items.  Items whose estimate reaches
    ``support - error`` of the total are reported, so every item at the support
    is found and none below ``support - error`` is.

    Returns ``item, count_estimate, share`` where ``count_estimate`` is a lower
    bound at most ``error * total`` below the exact count.
    """
    k = int(-(-1 // error))
    shared_root(df.sparkSession)
    summaries = df.select(F.col(col).cast("string").alias(col)).mapInPandas(_partition_summary(col, k), _SUMMARY)
    # The merged summaries (at most k rows per task) are reused three times, so
    # they are written once to the checkpoint folder instead of recomputed.
    merged = (summaries.groupBy("item").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
              .checkpoint(eager=True))
    n = merged.where(F.col("item").isNull()).agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    counters = merged.where(F.col("item").isNotNull())
    top = counters.orderBy(F.desc("count")).limit(k + 1).agg(F.count(F.lit(1)), F.min("count")).first()
    cut = top[1] if top[0] > k else 0
    if not n:
        return counters.select("item", F.lit(0.0).alias("count_estimate"), F.lit(0.0).alias("share")).limit(0)
    est = counters.select("item", (F.col("count") - F.lit(cut)).cast("double").alias("count_estimate"))
    return (est.where((F.col("count_estimate") > 0) & (F.col("count_estimate") >= F.lit((support - error) * n)))
            .select("item", "count_estimate", (F.col("count_estimate") / F.lit(float(n))).alias("share")))
