"""Writing tables and logs.

``write_table`` persists a result and hands back the written copy, which cuts
the lineage of later work.  ``write_keyed_log`` lays records out the way a
keyed topic does: one folder per hash bucket of the key, so a reader of a
bucket sees every record of its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def lay_out_by_key(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Add a ``bucket`` column (a hash of ``key``) and spread rows for a write partitioned by it.

    Written with ``partitionBy("bucket")``, all records of a key land in one
    bucket folder, like a topic's partition.  The tasks take even ranges of
    bucket and record hash: a key holding a large share of the log is written by
    as large a share of the tasks, and there are few more files than tasks.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")
    return df.withColumn("bucket", bucket).repartitionByRange(n, F.col("bucket"), F.xxhash64(*[F.col(c) for c in df.columns]))


def write_keyed_log(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Append records to a log folder laid out by key (see ``lay_out_by_key``).

    Returns the whole log read back, with its ``bucket`` column.
    """
    lay_out_by_key(df, key, buckets).write.partitionBy("bucket").mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_records(df: DataFrame, key, value, order: str = "seq") -> DataFrame:
    """Shape rows as log records ``(order, key, value)``; a null value is a delete."""
    return df.select(F.col(order), key.alias("key"), value.alias("value"))
