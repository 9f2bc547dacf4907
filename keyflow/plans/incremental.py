"""Stored tables kept current by merging each new slice of a log, run after run.

Each run reads only the stored tables and one new slice, merges them with a
single keyed aggregate and commits a new version.  A slice is named by the last
``seq`` it covers, and a run takes only records beyond the last one committed.
So a log that has grown, or is cut another way, adds each record once.  The
``*_incremental`` jobs cut what is new in a log into slices, run them in order
and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.instants import millis_to_iso
from keyflow.operators.records import distinct_records
from keyflow.operators.tables import aggregate_by_key, latest_by_key
from keyflow.plans import balances, colours, words
from keyflow.plans.common import output_dir
from keyflow.session import new_work_dir
from keyflow.sources.logs import read_table
from keyflow.sources.replay import SlicedLog
from keyflow.sources.store import VersionedStore

# The jobs of this module that take (spark, folder).
JOBS = (
    "word_count_incremental",
    "account_balance_incremental",
    "latest_profiles_incremental",
    "favourite_colour_counts_incremental",
)


def merge_word_counts(store: VersionedStore, run_id: str, lines: DataFrame) -> bool:
    """Add a slice's word counts to the stored ``counts`` table."""
    new = words.count_words(lines)
    old = store.read("counts")
    merged = new if old is None else old.unionByName(new).groupBy("word").agg(F.sum("count").alias("count"))
    return store.commit(run_id, {"counts": merged})


def merge_balances(store: VersionedStore, run_id: str, records: DataFrame) -> bool:
    """Add a slice's transactions to the stored ``balances``; keep the slice's rejects with it."""
    # Both stored outputs come from the same parsed slice: parse it once.
    parsed = balances.parse_transactions(records).persist()
    new = aggregate_by_key(parsed, "key", "amount", "time_ms", floor_ms=None, valid=F.col("reason").isNull())
    old = store.read("balances")
    merged = new if old is None else (old.unionByName(new).groupBy("key")
                                      .agg(F.sum("count").alias("count"), F.sum("balance").alias("balance"),
                                           F.max("time_ms").alias("time_ms")))
    rejects = parsed.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
    try:
        return store.commit(run_id, {"balances": merged}, {"rejects": rejects})
    finally:
        parsed.unpersist()


def stored_balances(store: VersionedStore) -> DataFrame:
    table = store.read("balances")
    return table.select("key", "count", "balance",
                        millis_to_iso(F.greatest(F.col("time_ms"), F.lit(0).cast("long"))).alias("time"))


def merge_profiles(store: VersionedStore, run_id: str, updates: DataFrame) -> bool:
    """Upsert or delete users by the slice's last record per key."""
    latest = latest_by_key(updates.where(F.col("key").isNotNull()), "key", ["value"])
    old = store.read("users")
    combined = latest if old is None else latest_by_key(old.unionByName(latest), "key", ["value"])
    return store.commit(run_id, {"users": combined.where(F.col("value").isNotNull()).select("key", "value", "seq")})


def merge_colour_choices(store: VersionedStore, run_id: str, records: DataFrame) -> bool:
    """Upsert users' latest valid choices and move their counts from the old colour to the new one."""
    valid = colours.valid_choices(records)
    latest = latest_by_key(valid, "user", ["colour"])
    users = store.read("users")
    counts = store.read("counts")
    if users is None:
        moved = latest.select("user", "colour", "seq", F.lit(None).cast("string").alias("old"))
    else:
        moved = latest.join(users.select("user", F.col("colour").alias("old")), "user", "left")
    deltas = moved.select(F.explode(F.array(
        F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("colour"), F.lit(-1).alias("d"))),
        F.struct(F.col("colour").alias("colour"), F.lit(1).alias("d")))).alias("x")).where(F.col("x").isNotNull())
    # A colour that users left again within the slice is still a colour, of no user.
    chosen = valid.select(F.struct("colour", F.lit(0).alias("d")).alias("x")).distinct()
    change = deltas.unionByName(chosen).groupBy("x.colour").agg(F.sum("x.d").cast("long").alias("count"))
    new_counts = change if counts is None else (counts.unionByName(change).groupBy("colour")
                                                .agg(F.sum("count").alias("count")))
    new_users = latest if users is None else latest_by_key(users.unionByName(latest.select(*users.columns)),
                                                           "user", ["colour"])
    return store.commit(run_id, {"users": new_users.select("user", "colour", "seq"), "counts": new_counts})


def merge_new_records(log: DataFrame, merge, store: VersionedStore, slices: int | None = None) -> None:
    """Merge what a log has beyond the last committed ``seq``, slice by slice.

    The new records are cut in one pass; each run then reads its own slice only.
    """
    done = store.newest()
    new = log if done is None else log.where(F.col("seq") > int(done["run_id"]))
    newest = new.agg(F.max("seq")).first()[0]
    if newest is None:
        return
    sliced = SlicedLog(new, new_work_dir(log.sparkSession, "new-records"), slices)
    for i in range(sliced.slices):
        merge(store, str(min(sliced.segments.range(i)[1], newest)), distinct_records(sliced.slice(i)))


def word_count_incremental(spark: SparkSession, sf_dir: str, slices: int | None = None, out: str | None = None) -> DataFrame:
    """Word counts of ``text_lines`` maintained slice by slice in a stored table."""
    store = VersionedStore(spark, output_dir(spark, "word_count_store", out))
    log = read_table(spark, sf_dir, "text_lines", ["seq", "value"])
    merge_new_records(log, merge_word_counts, store, slices)
    return store.read("counts")


def account_balance_incremental(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                out: str | None = None) -> DataFrame:
    """Balances of ``bank_txns`` maintained slice by slice; each slice's rejects are kept."""
    store = VersionedStore(spark, output_dir(spark, "balance_store", out))
    log = read_table(spark, sf_dir, "bank_txns", ["seq", "key", "value"])
    merge_new_records(log, merge_balances, store, slices)
    return stored_balances(store)


def latest_profiles_incremental(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                out: str | None = None) -> DataFrame:
    """The user table maintained slice by slice from ``user_profiles``."""
    store = VersionedStore(spark, output_dir(spark, "profile_store", out))
    log = read_table(spark, sf_dir, "user_profiles", ["seq", "key", "value"])
    merge_new_records(log, merge_profiles, store, slices)
    return store.read("users")


def favourite_colour_counts_incremental(spark: SparkSession, sf_dir: str, slices: int | None = None,
                                        out: str | None = None) -> DataFrame:
    """Per-user choices and per-colour counts maintained slice by slice from ``colour_inputs``."""
    store = VersionedStore(spark, output_dir(spark, "colour_store", out))
    log = read_table(spark, sf_dir, "colour_inputs", ["seq", "value"])
    merge_new_records(log, merge_colour_choices, store, slices)
    return store.read("counts")
