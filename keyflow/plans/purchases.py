"""Profiles and purchases: a changing user table and the purchase log joined to it.

``user_profiles`` is the user table as a changelog (a null value deletes the
user); ``user_purchases`` are records keyed by the same handle.  Both share one
arrival order, so a purchase can be matched with the profile version live when
it arrived (as of its ``seq``) or with the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.render import enriched_text
from keyflow.operators.changelogs import table_changelog
from keyflow.operators.joins import asof_join, final_table, lookup_join
from keyflow.operators.scans import carry_last, running_aggregates
from keyflow.operators.segments import Segments
from keyflow.operators.tables import count_by_key
from keyflow.plans.common import log_segments, output_dir
from keyflow.sources.logs import midpoint_cutoff, read_records, read_table, up_to
from keyflow.sources.sinks import write_table

# The jobs of this module that take (spark, folder).
JOBS = (
    "latest_profiles",
    "profile_changelog",
    "profiles_as_of",
    "profile_churn_by_day",
    "lookup_join_inner",
    "lookup_join_left",
    "asof_join_inner",
    "asof_join_left",
    "enrich_purchases_inner",
    "enrich_purchases_left",
    "purchase_match_report",
    "purchases_by_profile_version",
    "purchase_items_by_user",
    "purchase_count_by_user",
    "user_profile_history",
    "buyer_retention_by_signup_day",
)


def profile_updates(spark: SparkSession, sf_dir: str, copies: bool = False) -> DataFrame:
    """``(seq, key, value)`` profile records with a key (null keys are skipped).

    ``copies=True`` keeps copies of a record and skips the shuffle that
    removes them, for results a copy cannot change: the latest record per key
    and the profile version live at a purchase.
    """
    if copies:
        return read_table(spark, sf_dir, "user_profiles", ["seq", "key", "value"]).where(F.col("key").isNotNull())
    return read_records(spark, sf_dir, "user_profiles").where(F.col("key").isNotNull())


def usable_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(seq, key, purchase)`` for purchases with a key and a value."""
    return (read_records(spark, sf_dir, "user_purchases")
            .where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("seq", "key", F.col("value").alias("purchase")))


def current_profiles(updates: DataFrame) -> DataFrame:
    """``(key, value, seq)``: last write per key, deletes removed."""
    return final_table(updates).select("key", "value", "seq")


def profile_history(updates: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(seq, key, value, old_value, is_delete)`` for every profile record."""
    log = table_changelog(updates, "key", "value", "seq", segments)
    return log.select("seq", "key", "value", "old_value", F.col("value").isNull().alias("is_delete"))


def match_as_of(purchases: DataFrame, updates: DataFrame, how: str, segments: Segments | None,
                live_order: str | None = None) -> DataFrame:
    return asof_join(purchases, updates, how=how, segments=segments, live_order=live_order)


def latest_profiles(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """The current user table from the profile changelog; writes it."""
    table = current_profiles(profile_updates(spark, sf_dir, copies=True))
    return write_table(table, f"{output_dir(spark, 'latest_profiles', out)}/users")


def profile_changelog(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Every upsert and delete of the user table with the value it replaced."""
    updates = profile_updates(spark, sf_dir)
    return profile_history(updates, log_segments(spark, sf_dir, ["user_profiles"], segments))


def profile_churn_by_day(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Per UTC day of record time: users created (or re-created), updated and deleted.

    A record with a value creates the user when the key had no live value
    before it (never seen, or deleted), and updates it otherwise; a null value
    deletes a live user (tombstones of absent users are not counted).
    """
    updates = read_records(spark, sf_dir, "user_profiles", ("seq", "key", "value", "ts")).where(F.col("key").isNotNull())
    log = table_changelog(updates, "key", "value", "seq", log_segments(spark, sf_dir, ["user_profiles"], segments))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")).alias("day")
    live_before = F.col("old_value").isNotNull()
    is_delete = F.col("value").isNull()
    return (log.groupBy(day)
            .agg(F.count(F.when(~is_delete & ~live_before, F.lit(1))).alias("created"),
                 F.count(F.when(~is_delete & live_before, F.lit(1))).alias("updated"),
                 F.count(F.when(is_delete & live_before, F.lit(1))).alias("deleted")))


def profile_versions(updates: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(key, version, value, from_seq, from_ts, to_seq)`` of updates(seq, key, value, ts).

    A version lasts from the record that brings a new value to the one that
    replaces or deletes it; sending the live value again changes nothing.
    """
    seen = table_changelog(updates, "key", "value", "seq", segments)
    changes = seen.where(~F.col("value").eqNullSafe(F.col("old_value"))).select("seq", "key", "value", "ts", (-F.col("seq")).alias("back"))
    numbered = running_aggregates(changes, ["key"], ["seq"], {"version": ("sum", F.col("value").isNotNull().cast("long"))}, segments=segments)
    ended = carry_last(numbered, ["key"], ["back"], F.col("seq"), "to_seq", inclusive=False, segments=segments)
    return ended.where(F.col("value").isNotNull()).select(
        "key", "version", "value", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"), "to_seq")


def user_profile_history(spark: SparkSession, sf_dir: str, segments: int | None = None, out: str | None = None) -> DataFrame:
    """Every version of every user's profile and the span in which it was valid; writes the table."""
    updates = read_records(spark, sf_dir, "user_profiles", ("seq", "key", "value", "ts")).where(F.col("key").isNotNull())
    versions = profile_versions(updates, log_segments(spark, sf_dir, ["user_profiles"], segments))
    return write_table(versions, f"{output_dir(spark, 'user_profile_history', out)}/versions")


def buyer_retention_by_signup_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the users who signed up on a UTC day, how many bought something in each week after it.

    A user signs up with their first profile record; weeks are counted from that moment.
    """
    def moments(name: str) -> DataFrame:  # copies of a record change neither a first moment nor who bought
        usable = F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("ts").isNotNull()
        return read_table(spark, sf_dir, name, ["key", "value", "ts"]).where(usable).select("key", F.unix_micros("ts").alias("at"))

    whole = lambda span, unit: ((span - F.pmod(span, F.lit(unit))) / unit).cast("long")
    day = F.date_from_unix_date(whole(F.col("signup"), 86_400_000_000).cast("int"))
    users = moments("user_profiles").groupBy("key").agg(F.min("at").alias("signup")).withColumn("signup_day", day)
    since = F.col("at") - F.col("signup")
    weeks = moments("user_purchases").join(users, "key").where(since >= 0).select(
        "key", "signup_day", whole(since, 7 * 86_400_000_000).alias("week")).distinct()
    buyers = weeks.groupBy("signup_day", "week").agg(F.count(F.lit(1)).alias("buyers"))
    return buyers.join(users.groupBy("signup_day").agg(F.count(F.lit(1)).alias("users")), "signup_day").select(
        "signup_day", "week", "users", "buyers")


def profiles_as_of(spark: SparkSession, sf_dir: str, cutoff: int | None = None) -> DataFrame:
    """The user table at an arrival point (default: the log's midpoint)."""
    updates = profile_updates(spark, sf_dir, copies=True)
    if cutoff is None:
        cutoff = midpoint_cutoff(read_table(spark, sf_dir, "user_profiles", ["seq"]))
    return current_profiles(up_to(updates, cutoff))


def lookup_join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases with their user's final profile; users without one are dropped."""
    return lookup_join(usable_purchases(spark, sf_dir), profile_updates(spark, sf_dir, copies=True), "inner") \
        .select("seq", "key", "purchase", "profile")


def lookup_join_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases with their user's final profile, null when the user has none."""
    return lookup_join(usable_purchases(spark, sf_dir), profile_updates(spark, sf_dir, copies=True), "left") \
        .select("seq", "key", "purchase", "profile")


def _asof(spark: SparkSession, sf_dir: str, how: str, segments: int | None,
          live_order: str | None = None) -> DataFrame:
    purchases = usable_purchases(spark, sf_dir)
    updates = profile_updates(spark, sf_dir, copies=True)
    cut = log_segments(spark, sf_dir, ["user_purchases", "user_profiles"], segments)
    return match_as_of(purchases, updates, how, cut, live_order)


def asof_join_inner(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Purchases with the profile version live when they arrived; unmatched ones dropped."""
    return _asof(spark, sf_dir, "inner", segments).select("seq", "key", "purchase", "profile", "profile_seq")


def asof_join_left(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Purchases with the profile version live when they arrived, null when there was none."""
    return _asof(spark, sf_dir, "left", segments).select("seq", "key", "purchase", "profile", "profile_seq")


def render(matched: DataFrame, left_style: bool) -> DataFrame:
    """``(seq, key, value)`` enrichment text of as-of matches."""
    text = enriched_text(F.col("purchase"), F.col("profile"), F.col("profile_seq").isNotNull(), left_style)
    return matched.select("seq", "key", text.alias("value"))


def enrich_purchases_inner(spark: SparkSession, sf_dir: str, segments: int | None = None,
                           out: str | None = None) -> DataFrame:
    """Inner-join text of purchases by users live when they bought; written to the inner output log."""
    rows = render(_asof(spark, sf_dir, "inner", segments), left_style=False)
    return write_table(rows, f"{output_dir(spark, 'enriched_inner', out)}/records")


def enrich_purchases_left(spark: SparkSession, sf_dir: str, segments: int | None = None,
                          out: str | None = None) -> DataFrame:
    """Left-join text of every purchase; written to the left output log."""
    rows = render(_asof(spark, sf_dir, "left", segments), left_style=True)
    return write_table(rows, f"{output_dir(spark, 'enriched_left', out)}/records")


def purchase_match_report(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Why purchases found no live profile: ``unknown``, ``not_yet`` or ``deleted``."""
    matched = _asof(spark, sf_dir, "left", segments, live_order="live_seq")
    misses = matched.where(F.col("profile_seq").isNull())
    known = profile_updates(spark, sf_dir, copies=True).select("key").distinct().withColumn("_known", F.lit(True))
    reason = (F.when(F.col("live_seq").isNotNull(), "deleted")
              .when(F.col("_known").isNull(), "unknown")
              .otherwise("not_yet"))
    return misses.join(known, "key", "left").select("seq", "key", reason.alias("reason"))


# The shape of a purchase text: "order <number>: <quantity> x <item>", the item running to the very end.
PURCHASE_TEXT = r"(?s)^order \d+: (\d+) x (.+)\z"


def purchase_items_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user key and item: purchase records and total quantity, from texts like ``order 17: 2 x lamp``.

    Texts of another shape are left out; the item is taken as written.
    """
    buys = usable_purchases(spark, sf_dir).where(F.col("purchase").rlike(PURCHASE_TEXT))
    items = buys.select("key", F.regexp_extract("purchase", PURCHASE_TEXT, 2).alias("item"),
                        F.regexp_extract("purchase", PURCHASE_TEXT, 1).cast("long").alias("quantity"))
    return items.groupBy("key", "item").agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"))


def purchases_by_profile_version(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Per profile version ``(key, profile_seq)``: the purchases made while it was live.

    Built on the as-of match, so each purchase counts for exactly the version
    it was matched with; versions without purchases are not listed.
    """
    matched = _asof(spark, sf_dir, "inner", segments)
    return (matched.groupBy("key", "profile_seq")
            .agg(F.count(F.lit(1)).alias("purchases"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def purchase_count_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases per user key over the whole log."""
    return count_by_key(usable_purchases(spark, sf_dir), "key")


# ---- SQL stating each job's result (DuckDB dialect) over the raw tables, used to check the jobs ---------------

_PURCHASE_INPUTS = """
WITH p AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
u AS (SELECT DISTINCT seq, key, value AS purchase FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL),
m AS (SELECT u.seq, u.key, u.purchase, p.value AS v, p.seq AS vseq
      FROM u ASOF LEFT JOIN p ON u.key = p.key AND u.seq >= p.seq)
"""

ASOF_JOIN_LEFT_SQL = _PURCHASE_INPUTS + """
SELECT seq, key, purchase, v AS profile, CASE WHEN v IS NOT NULL THEN vseq END AS profile_seq FROM m
"""

ASOF_JOIN_INNER_SQL = _PURCHASE_INPUTS + """
SELECT seq, key, purchase, v AS profile, vseq AS profile_seq FROM m WHERE v IS NOT NULL
"""

ENRICH_PURCHASES_LEFT_SQL = _PURCHASE_INPUTS + """
SELECT seq, key, CASE WHEN v IS NOT NULL THEN 'Purchase = ' || purchase || ', UserInfo=[ ' || v || ']'
                      ELSE 'Purchase = ' || purchase || ', UserInfo=[NULL]' END AS value FROM m
"""

ENRICH_PURCHASES_INNER_SQL = _PURCHASE_INPUTS + """
SELECT seq, key, 'Purchase = ' || purchase || ', UserInfo=[' || v || ']' AS value FROM m WHERE v IS NOT NULL
"""

PURCHASE_MATCH_REPORT_SQL = _PURCHASE_INPUTS + """
SELECT seq, key, CASE WHEN vseq IS NOT NULL THEN 'deleted'
                      WHEN key IN (SELECT key FROM p) THEN 'not_yet' ELSE 'unknown' END AS reason
FROM m WHERE v IS NULL
"""

_FINAL_PROFILES = """
WITH p AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
f AS (SELECT key, value FROM p QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
live AS (SELECT key, value FROM f WHERE value IS NOT NULL),
u AS (SELECT DISTINCT seq, key, value AS purchase FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL)
"""

LOOKUP_JOIN_LEFT_SQL = _FINAL_PROFILES + """
SELECT u.seq, u.key, u.purchase, live.value AS profile FROM u LEFT JOIN live ON u.key = live.key
"""

LOOKUP_JOIN_INNER_SQL = _FINAL_PROFILES + """
SELECT u.seq, u.key, u.purchase, live.value AS profile FROM u JOIN live ON u.key = live.key
"""

LATEST_PROFILES_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
f AS (SELECT key, value, seq FROM p QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT key, value, seq FROM f WHERE value IS NOT NULL
"""

PROFILES_AS_OF_SQL = """
WITH c AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS cutoff FROM user_profiles),
p AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL AND seq <= (SELECT cutoff FROM c)),
f AS (SELECT key, value, seq FROM p QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT key, value, seq FROM f WHERE value IS NOT NULL
"""

PROFILE_CHANGELOG_SQL = """
WITH p AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL)
SELECT seq, key, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old_value, value IS NULL AS is_delete
FROM p
"""

PURCHASE_COUNT_BY_USER_SQL = """
SELECT key, count(*) AS count
FROM (SELECT DISTINCT seq, key, value FROM user_purchases) WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key
"""

PURCHASES_BY_PROFILE_VERSION_SQL = _PURCHASE_INPUTS + """
SELECT key, vseq AS profile_seq, count(*) AS purchases, min(seq) AS first_seq, max(seq) AS last_seq
FROM m WHERE v IS NOT NULL GROUP BY key, vseq
"""

PURCHASE_ITEMS_BY_USER_SQL = r"""
WITH u AS (SELECT DISTINCT seq, key, value FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT key, regexp_extract(value, '(?s)^order \d+: (\d+) x (.+)$', 2) AS item,
             CAST(regexp_extract(value, '(?s)^order \d+: (\d+) x (.+)$', 1) AS BIGINT) AS quantity
      FROM u WHERE regexp_full_match(value, '(?s)order \d+: (\d+) x (.+)'))
SELECT key, item, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity FROM p GROUP BY key, item
"""
