"""Loading raw record logs into clean, typed tables, with an account of every record.

Of each producer send the first record stays.  What can't be used goes to a
quarantine with its reason; the rest is written as typed columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.fields import field, has_two_fields
from keyflow.functions.text import fold_lower
from keyflow.operators.records import drop_redelivered
from keyflow.plans.balances import parse_transactions
from keyflow.plans.common import output_dir
from keyflow.plans.purchases import PURCHASE_TEXT
from keyflow.sources.logs import LOG_COLUMNS, read_table, table_path
from keyflow.sources.sinks import write_table

# The jobs of this module that take (spark, folder).
JOBS = ("load_clean_logs",)

OTHERS = tuple(c for c in LOG_COLUMNS if c not in ("seq", "key", "value"))


def _typed(records: DataFrame, reason: Column, **columns: Column) -> DataFrame:
    """``(seq, ts, reason, clean, rejected)``: the typed columns, and the whole record where there is a reason to reject it."""
    typed = records.select(*LOG_COLUMNS, reason.alias("reason"), F.struct(*[c.alias(n) for n, c in columns.items()]).alias("clean"))
    return typed.select("seq", "ts", "reason", "clean", F.when(F.col("reason").isNotNull(), F.struct(*LOG_COLUMNS)).alias("rejected"))


def _transactions(records: DataFrame) -> DataFrame:
    parsed = parse_transactions(records, OTHERS)
    return _typed(parsed, F.col("reason"), account=F.col("key"), name=F.col("name"), amount=F.col("amount"), time=F.timestamp_millis("time_ms"))


def _unkeyed_transactions(records: DataFrame) -> DataFrame:
    """Only a null value keeps one of these from being counted; what else can't be read is null."""
    keyed = records.withColumn("stored_key", F.col("key")).withColumn("key", F.lit(""))
    parsed = parse_transactions(keyed, (*OTHERS, "stored_key"), "Name").withColumn("key", F.col("stored_key"))
    return _typed(parsed, F.when(F.col("value").isNull(), "null_value"), name=F.col("name"), amount=F.col("amount"), time=F.timestamp_millis("time_ms"))


def _lines(records: DataFrame) -> DataFrame:
    return _typed(records, F.when(F.col("value").isNull(), "null_value"), line=F.col("value"))


def _choices(records: DataFrame) -> DataFrame:
    reason = F.when(F.col("value").isNull(), "null_value").when(~F.col("value").contains(":"), "no_delimiter").when(~has_two_fields("value"), "missing_colour")
    return _typed(records, reason, user=fold_lower(field("value", 0)), colour=fold_lower(field("value", 1)))


def _profiles(records: DataFrame) -> DataFrame:
    """A null value is a delete, which is loaded like any other change."""
    part = lambda name: F.nullif(F.regexp_extract(F.col("value"), f"(?:^|,){name}=([^,]*)", 1), F.lit(""))
    return _typed(records, F.when(F.col("key").isNull(), "null_key"), user=F.col("key"), deleted=F.col("value").isNull(),
                  first_name=part("First"), last_name=part("Last"), email=part("Email"), profile=F.col("value"))


def _purchases(records: DataFrame) -> DataFrame:
    reason = F.when(F.col("key").isNull(), "null_key").when(F.col("value").isNull(), "null_value")
    return _typed(records, reason, user=F.col("key"), quantity=F.regexp_extract(F.col("value"), PURCHASE_TEXT, 1).try_cast("long"),
                  item=F.nullif(F.regexp_extract(F.col("value"), PURCHASE_TEXT, 2), F.lit("")), purchase=F.col("value"))


#: How each log is read.
LOGS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "bank_txns": _transactions, "unkeyed_txns": _unkeyed_transactions, "text_lines": _lines,
    "colour_inputs": _choices, "user_profiles": _profiles, "user_purchases": _purchases}


def load_clean_logs(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Load all six logs; per log and UTC day of arrival: ``replays``, ``retries``, ``rejected`` and ``loaded`` records.

    The output folder holds a table for each log under its name and the
    records that can't be used under ``rejected``.  Replays are further rows of
    a record, retries further records of a send.
    """
    folder = output_dir(spark, "load_clean_logs", out)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")).alias("day")
    n, one, none = F.col("n"), F.lit(1).cast("long"), F.lit(0).cast("long")
    seen, kept = [], []
    for name, read in LOGS.items():
        log = F.lit(name).alias("log")
        raw = read_table(spark, sf_dir, name, LOG_COLUMNS)
        firsts = write_table(read(drop_redelivered(raw)), f"{folder}/first_sends/{name}")
        write_table(firsts.where("reason is null").select("seq", "ts", "clean.*"), table_path(folder, name))
        # One pass counts the loaded records of each day and keeps every rejected one.
        kept.append(firsts.groupBy(log, day, "reason", "rejected").agg(F.count(F.lit(1)).alias("n")))
        copies = raw.groupBy("seq", day).agg(F.count(F.lit(1)).alias("n"))
        # Every record counts as a retry until it turns up among the first sends.
        seen.append(copies.select(log, "day", (n - 1).alias("replays"), one.alias("retries"), none.alias("rejected"), none.alias("loaded")))
    outcomes = write_table(reduce(DataFrame.unionByName, kept), f"{folder}/outcomes")
    write_table(outcomes.where("reason is not null").select("log", "reason", "rejected.*"), f"{folder}/rejected")
    ends = {"replays": none, "retries": -n, "rejected": F.when(F.col("reason").isNotNull(), n).otherwise(none),
            "loaded": F.when(F.col("reason").isNull(), n).otherwise(none)}
    kept = outcomes.select("log", "day", *[c.alias(k) for k, c in ends.items()])
    return reduce(DataFrame.unionByName, seen, kept).groupBy("log", "day").agg(*[F.sum(k).alias(k) for k in ends])
