"""Keeping record logs as text files that other tools can read, and restoring them.

An archive holds one JSON object per line, in a folder for each log and UTC day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.common import output_dir
from keyflow.sources.logs import LOG_COLUMNS, read_log, read_records

# The jobs of this module that take (spark, folder).
JOBS = ("archive_and_restore_logs",)

LOGS = ("bank_txns", "unkeyed_txns", "text_lines", "colour_inputs", "user_profiles", "user_purchases")
RECORD = ("seq long, log_partition int, log_offset long, ts timestamp, producer_id long, producer_seq long, "
          "key string, value string, log string, date string")
#: Times to the microsecond; lines end with \n alone; values of any length.
FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "lineSep": "\n", "encoding": "UTF-8"}


def archive(records: DataFrame, folder: str) -> None:
    """Write records(log, and the columns of a log) below a new folder.

    Rows are gathered by log and day, so each writer has few folders; adaptive
    execution deals a busy day to many writers.  The records are computed once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")).cast("string")
    rows = records.withColumn("date", day).hint("rebalance", "log", "date")
    rows.write.partitionBy("log", "date").options(**FORMAT).json(folder)


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive as they were; a damaged line is an error."""
    return read_log(spark, folder, "json", RECORD, mode="FAILFAST", maxStringLen=2**31 - 1, **FORMAT).select("log", *LOG_COLUMNS)


def archive_and_restore_logs(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """All six record logs, each record once, as restored from an archive that this job writes."""
    folder = f"{output_dir(spark, 'archive', out)}/logs"
    logs = [read_records(spark, sf_dir, name, LOG_COLUMNS).select(F.lit(name).alias("log"), "*") for name in LOGS]
    archive(reduce(DataFrame.unionByName, logs), folder)
    return restore(spark, folder)
