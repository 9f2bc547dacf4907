"""Reading record logs.

A record log is a dump of one message topic: ``seq`` (arrival order),
``log_partition``, ``log_offset``, ``ts``, ``producer_id``, ``producer_seq``,
``key`` and ``value``.  Readers select only the columns a job needs, so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.records import distinct_records

LOG_COLUMNS = ("seq", "log_partition", "log_offset", "ts", "producer_id", "producer_seq", "key", "value")

#: What a micro-batch of a followed table reads at most (or one file), in bytes.
BATCH_BYTES = 256 << 30


def table_path(folder: str, name: str) -> str:
    """Where a named table lies in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def follow_table(spark: SparkSession, folder: str, name: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table as a stream, read where it lies: what is there first, then files as they are added.

    Files come in the order of their age, up to ``batch_bytes`` in a
    micro-batch, so records are not in arrival order across batches.
    """
    path = table_path(folder, name)
    pattern = f"{path[:-1]}[{path[-1]}]"  # unlike a plain path, a pattern may stand for a single file as well as a folder
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(pattern)


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None, *,
             stream: bool = False, **options) -> DataFrame:
    """A log in any format that Spark reads, as a table or as a stream."""
    reader = (spark.readStream if stream else spark.read).format(fmt).options(**options)
    return (reader.schema(schema) if schema else reader).load(path)


def topic_records(messages: DataFrame, partitions: int) -> DataFrame:
    """``(seq, key, value)`` records of a message topic with that many partitions.

    ``messages`` has the columns of Spark's Kafka source.  ``seq`` is unique and
    rises with the offset, so it orders the records of a key, which share a
    partition.
    """
    seq = F.col("offset") * partitions + F.col("partition")
    return messages.select(seq.cast("long").alias("seq"), F.col("key").cast("string"), F.col("value").cast("string"))


def read_records(spark: SparkSession, folder: str, name: str,
                 columns: Sequence[str] = ("seq", "key", "value")) -> DataFrame:
    """One row per record of a log (copies sharing ``seq`` collapsed), with ``columns`` only."""
    return distinct_records(read_table(spark, folder, name, columns))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than the cluster's parallelism.

    A small log file may be a single scan split; CPU-heavy work on it (JSON
    parsing) would then run in one task.  Large inputs already have many
    splits and are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def up_to(df: DataFrame, cutoff: int | None, order: str = "seq") -> DataFrame:
    """Records at or before an arrival point (all records when ``cutoff`` is None)."""
    return df if cutoff is None else df.where(F.col(order) <= F.lit(cutoff))


def midpoint_cutoff(df: DataFrame, order: str = "seq") -> int | None:
    """A replay point halfway between the first and last arrival: ``lo + (hi - lo) // 2``."""
    r = df.agg(F.min(order), F.max(order)).first()
    if r[0] is None:
        return None
    return int(r[0] + (r[1] - r[0]) // 2)
