"""Record-level operators on raw logs: copies, retries and projections."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A function built here runs inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_records(df: DataFrame, order: str = "seq") -> DataFrame:
    """One row per record: rows that share ``order`` are whole copies of one record.

    In batch, copies are equal in every column, so a plain ``distinct`` over
    the selected columns removes them with a hash aggregate (no sort), shuffled
    on an almost-unique key and so evenly spread whatever the key skew.  In a
    stream the deduplication state is keyed on ``order`` alone, which keeps it
    small.  Select the needed columns first so only those cross the shuffle.
    """
    return df.dropDuplicates([order]) if df.isStreaming else df.distinct()


def drop_redelivered(df: DataFrame, send_cols: Sequence[str] = ("producer_id", "producer_seq"),
                     order: str = "seq", *, time: str = "ts", remember: str = "60 days") -> DataFrame:
    """Keep one record per producer send, the one that arrived first.

    A retried send repeats ``send_cols`` with a later ``order``; records with
    equal payloads but different sends all stay.  Planned as a partial and final
    aggregate of the earliest row per send, so retries never widen a task.

    A stream forgets a send once the latest ``time`` read is ``remember`` past
    the send's own.  A retry that comes later still is taken for late and
    dropped, and so is a first record that old.
    """
    if df.isStreaming:
        return _first_in_stream(df, list(send_cols), order, time, remember)
    others = [c for c in df.columns if c not in (*send_cols, order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(*send_cols).agg(first)
            .select(F.col(f"_first.{order}").alias(order),
                    *[F.col(c) for c in send_cols],
                    *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*df.columns))


def _first_in_stream(df: DataFrame, send_cols: list[str], order: str, time: str, remember: str) -> DataFrame:
    """Spark's own deduplication keeps any of the copies that meet in a batch, so only the first of these may reach it."""
    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in (*send_cols, order)])
            sends = [rows[c].combine_chunks() for c in send_cols]
            changed = [pc.fill_null(pc.not_equal(c[1:], c[:-1]), True) for c in sends]
            new = reduce(pc.or_, changed)
            yield from rows.filter(pa.concat_arrays([pa.array([True]), new])).to_batches()

    kept = df.repartition(*send_cols).mapInArrow(firsts, df.schema)
    return kept.withColumn("_clock", F.col(time).cast("timestamp")).withWatermark("_clock", remember).dropDuplicatesWithinWatermark(send_cols).drop("_clock")


def redelivery_summary(df: DataFrame, producer: str = "producer_id", send: str = "producer_seq",
                       order: str = "seq") -> DataFrame:
    """Per producer: sends, records, sends delivered twice or more, and extra copies.

    Copies of one record (equal ``order``) count once.  Records are first made
    distinct on ``(producer, send, order)`` (shuffled on all three, so a send
    retried very often still spreads), then counted per send and per producer
    with partial aggregation before each shuffle.
    """
    per_send = (df.select(producer, send, order).distinct()
                .groupBy(producer, send).agg(F.count(F.lit(1)).alias("n")))
    return (per_send.groupBy(producer)
            .agg(F.count(F.lit(1)).alias("sends"), F.sum("n").alias("records"),
                 F.count(F.when(F.col("n") >= 2, True)).alias("retried_sends"))
            .select(producer, "sends", "records", "retried_sends",
                    (F.col("records") - F.col("sends")).alias("extra_copies")))
