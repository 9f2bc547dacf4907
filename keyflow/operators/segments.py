"""Cutting a log's arrival order into consecutive segments.

Order-dependent results per key (running counts, previous values, as-of
matches) need a key's rows in order.  Partitioning a window by the key alone
puts a hot key (one account, one colour, one common word) into a single task.
Segments cut the order column into consecutive ranges; a window then runs per
(key, segment) in parallel, and a small per-(key, segment) summary carries each
segment's starting state in from the segments before it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SEGMENT = 2_000_000


@dataclass(frozen=True)
class Segments:
    """``count`` consecutive ranges of the order column, each ``width`` wide from ``low``."""

    low: int
    width: int
    count: int

    def range(self, i: int) -> tuple[int, int]:
        """The first and last order value of a segment."""
        return self.low + i * self.width, self.low + (i + 1) * self.width - 1

    def of(self, col: Column | str) -> Column:
        """The segment number of an order value; monotone in the value.

        Never null (a null order value falls in segment 0), so joins on it need
        no inferred null filter.
        """
        c = F.col(col) if isinstance(col, str) else col
        seg = F.floor((c - F.lit(self.low)).cast("double") / F.lit(float(self.width))).cast("long")
        return F.coalesce(seg, F.lit(0).cast("long"))


def plan_segments(dfs: DataFrame | list[DataFrame], order: str = "seq",
                  rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
                  count: int | None = None, least: int = 1) -> Segments:
    """Size segments from the data: one small aggregate over the order column.

    ``count`` forces the number of segments; otherwise there is one segment per
    ``rows_per_segment`` rows, and ``least`` at least.  Only three numbers reach the driver.
    """
    frames = dfs if isinstance(dfs, list) else [dfs]
    lo = hi = None
    rows = 0
    for df in frames:
        r = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
        if r["n"]:
            lo = r["lo"] if lo is None else min(lo, r["lo"])
            hi = r["hi"] if hi is None else max(hi, r["hi"])
            rows += r["n"]
    if lo is None:
        return Segments(0, 1, 1)
    n = count if count is not None else max(least, math.ceil(rows / rows_per_segment))
    n = max(1, int(n))
    width = max(1, math.ceil((hi - lo + 1) / n))
    return Segments(int(lo), int(width), n)
