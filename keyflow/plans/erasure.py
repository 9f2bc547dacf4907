"""Erasing the data of deleted users from the profile and purchase logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.common import output_dir
from keyflow.sources.logs import LOG_COLUMNS, read_records, read_table, table_path
from keyflow.sources.sinks import write_table

# The jobs of this module that take (spark, folder).
JOBS = ("forget_deleted_users",)

EVER = 2**63 - 1


def erasures(profiles: DataFrame) -> DataFrame:
    """``(erased_key, erased_to)`` for each user who was ever deleted: up to which ``seq`` their records go.

    That is the last delete, or everything if the user was not created again.
    """
    deleted = F.max(F.when(F.col("value").isNull(), F.col("seq")))
    last = profiles.where("key is not null").groupBy(F.col("key").alias("erased_key")).agg(deleted.alias("deleted"), F.max("seq").alias("last"))
    return last.where("deleted is not null").select("erased_key", F.when(F.col("deleted") == F.col("last"), EVER).otherwise(F.col("deleted")).alias("erased_to"))


def without_erased(records: DataFrame, erased: DataFrame) -> DataFrame:
    """The records that stay; those without a key always do."""
    found = records.join(erased, F.col("key") == F.col("erased_key"), "left")
    return found.where("erased_to is null or seq > erased_to").select(*records.columns)


def forget_deleted_users(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Write both logs anew without the records of deleted users, those after the delete included, and return what stays.

    The written folder holds the two logs under their names, so other jobs can read it.
    """
    folder = output_dir(spark, "forget_deleted_users", out)
    erased = write_table(erasures(read_table(spark, sf_dir, "user_profiles", ["seq", "key", "value"])), f"{folder}/erasures")
    kept = [write_table(without_erased(read_records(spark, sf_dir, name, LOG_COLUMNS), erased), table_path(folder, name)).select(F.lit(name).alias("log"), "*")
            for name in ("user_profiles", "user_purchases")]
    return kept[0].unionByName(kept[1])


FORGET_DELETED_USERS_SQL = """
WITH e AS (SELECT key, max(seq) FILTER (value IS NULL) AS deleted, max(seq) AS last FROM user_profiles WHERE key IS NOT NULL GROUP BY key),
r AS (SELECT DISTINCT 'user_profiles' AS log, * FROM user_profiles UNION ALL SELECT DISTINCT 'user_purchases' AS log, * FROM user_purchases)
SELECT log, seq, log_partition, log_offset, ts, producer_id, producer_seq, key, value FROM r
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.key = r.key AND (r.seq <= deleted OR deleted = last))
"""
