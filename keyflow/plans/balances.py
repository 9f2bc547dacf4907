"""Account balances from JSON transaction records.

A transaction is a record keyed by account whose value is a JSON object with
``amount`` and ``time``.  Records the job cannot use are quarantined with one
reason instead of stopping it.  The balance table is a keyed fold of count, sum
and greatest time, planned as partial and final built-in aggregates, so a hot
account is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.instants import epoch_floor, iso_to_millis, millis_to_iso
from keyflow.functions.ints import wrap_int32
from keyflow.functions.jsonvalues import json_object, json_type, lenient_int, member, string_member
from keyflow.operators.records import drop_redelivered, redelivery_summary
from keyflow.operators.scans import running_aggregates
from keyflow.operators.segments import Segments
from keyflow.operators.tables import aggregate_by_key
from keyflow.plans.common import log_segments, output_dir
from keyflow.sources.logs import LOG_COLUMNS, midpoint_cutoff, read_records, read_table, spread_small_input, up_to
from keyflow.sources.sinks import write_table

# The jobs of this module that take (spark, folder).
JOBS = (
    "account_balance",
    "account_balance_json",
    "account_balance_int32",
    "account_balance_changelog",
    "account_balance_deduplicated",
    "drop_redelivered_transactions",
    "redelivery_summary_of_transactions",
    "late_transactions",
    "late_transactions_summary",
    "balance_by_channel",
    "balance_as_of",
    "transaction_rejects",
    "parsed_transactions",
    "transaction_count_by_name",
)


def parse_transactions(records: DataFrame, keep: tuple[str, ...] = (), name: str = "name") -> DataFrame:
    """``(seq, key, value, name, amount, time_ms, reason)`` for every record, and the columns to ``keep``.

    ``name`` is the JSON field that holds the name.

    ``reason`` is the first that applies of ``null_key``, ``null_value``,
    ``bad_json``, ``missing_amount``, ``missing_time``, ``bad_time``; amount and
    time are null exactly when it is set.  Amounts are read leniently; times
    must be ISO-8601 UTC text naming a real instant and are cut to milliseconds.
    """
    # Each stage computes a member or its type once; later stages refer to it by name.
    parsed = records.select("seq", "key", "value", *keep, json_object(F.col("value")).alias("_obj"))
    members = parsed.select("seq", "key", "value", *keep, F.col("_obj").isNull().alias("_bad"),
                            member(F.col("_obj"), "amount").alias("_a"), member(F.col("_obj"), "time").alias("_t"),
                            member(F.col("_obj"), name).alias("_n"))
    typed = members.select("seq", "key", "value", *keep, "_bad", "_a", "_t", "_n",
                           json_type(F.col("_a")).alias("_at"), json_type(F.col("_t")).alias("_tt"),
                           json_type(F.col("_n")).alias("_nt"))
    fields = typed.select("seq", "key", "value", *keep, F.col("_bad"),
                          string_member(F.col("_n"), F.col("_nt")).alias("name"),
                          F.col("_a").isNull().alias("_no_amount"),
                          lenient_int(F.col("_a"), F.col("_at")).alias("_amount"),
                          F.col("_t").isNull().alias("_no_time"),
                          iso_to_millis(string_member(F.col("_t"), F.col("_tt"))).alias("_ms"))
    reason = (F.when(F.col("key").isNull(), "null_key")
              .when(F.col("value").isNull(), "null_value")
              .when(F.col("_bad"), "bad_json")
              .when(F.col("_no_amount"), "missing_amount")
              .when(F.col("_no_time"), "missing_time")
              .when(F.col("_ms").isNull(), "bad_time"))
    row = F.struct("seq", "key", "value", "name",
                   F.when(reason.isNull(), F.col("_amount")).alias("amount"),
                   F.when(reason.isNull(), F.col("_ms")).alias("time_ms"),
                   reason.alias("reason"), *keep)
    # As a generated row, a record is parsed once: later filters can't be merged with the parse.
    return fields.select(F.inline(F.array(row)))


def all_valid(parsed: DataFrame) -> DataFrame:
    """The parsed transactions; the first one that can't be used ends the run with an error."""
    fault = F.concat(F.lit("transaction "), F.col("seq").cast("string"), F.lit(" can't be used: "), F.col("reason"))
    return parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(fault).cast("string")))


def balances(parsed: DataFrame) -> DataFrame:
    """``(key, count, balance, time)`` over the valid rows of parsed transactions.

    Invalid rows stay in the input and simply contribute nothing: the counts
    are conditional aggregates and keys without a valid row are dropped after
    aggregating.  (Filtering first would let the optimizer copy the whole JSON
    parse into a filter below the deduplication.)  The time is floored at the
    epoch and printed as ISO text.
    """
    agg = aggregate_by_key(parsed, "key", "amount", "time_ms", floor_ms=0, valid=F.col("reason").isNull())
    return agg.select("key", "count", "balance", millis_to_iso("time_ms").alias("time"))


def _keyed_scan(parsed: DataFrame, aggs: dict, segments: Segments | None) -> DataFrame:
    """A running scan per key over all keyed rows; the caller keeps the valid ones afterwards."""
    return running_aggregates(parsed.where(F.col("key").isNotNull()), ["key"], ["seq"], aggs, segments=segments)


def balance_changelog(parsed: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(key, seq, count, balance, time)`` right after each valid transaction, in seq order."""
    valid = parsed.where(F.col("reason").isNull()).select("key", "seq", "amount", "time_ms")
    run = _keyed_scan(valid, {"count": ("count", None), "balance": ("sum", F.col("amount")), "max_ms": ("max", F.col("time_ms"))}, segments)
    return run.select("key", "seq", F.col("count").cast("long"),
                      F.coalesce(F.col("balance"), F.lit(0)).cast("long").alias("balance"),
                      millis_to_iso(epoch_floor("max_ms")).alias("time"))


def bank_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(seq, key, value)``, one row per transaction record."""
    return read_records(spark, sf_dir, "bank_txns", ("seq", "key", "value"))


def compact_parsed(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed rows with copies dropped, keeping the raw value only for rejects.

    Copies of a record parse to equal rows, so deduplicating after the parse
    gives the same records while the shuffle carries a few fixed-width fields
    instead of the raw JSON.
    """
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return parsed.select("seq", "key", "name", "amount", "time_ms", "reason", value, *extra).distinct()


def parsed_log(spark: SparkSession, sf_dir: str, cutoff: int | None = None) -> DataFrame:
    """Every transaction record parsed (map-side, before any shuffle), one row per record."""
    raw = up_to(read_table(spark, sf_dir, "bank_txns", ["seq", "key", "value"]), cutoff)
    return compact_parsed(parse_transactions(spread_small_input(raw)))


def account_balance(spark: SparkSession, sf_dir: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Balances of ``bank_txns``; writes the rejects and the balance table keyed by account.

    The records are parsed once into a staged table (the raw value kept only
    for rejects); the rejects and the balances are both read from it.  With
    ``strict``, a record that would be rejected fails the run instead.
    """
    folder = output_dir(spark, "account_balance", out)
    parsed = parsed_log(spark, sf_dir)
    staged = write_table(all_valid(parsed) if strict else parsed, f"{folder}/parsed")
    write_table(staged.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason"),
                f"{folder}/rejects")
    return write_table(balances(staged), f"{folder}/balances")


def account_balance_json(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Balances published as keyed JSON records ``{"count":..,"balance":..,"time":..}``."""
    table = balances(parsed_log(spark, sf_dir))
    records = table.select("key", F.to_json(F.struct("count", "balance", "time")).alias("value"))
    return write_table(records, f"{output_dir(spark, 'account_balance_json', out)}/records")


def account_balance_int32(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balances with 32-bit count and balance that wrap on overflow."""
    table = balances(parsed_log(spark, sf_dir))
    return table.select("key", wrap_int32("count").alias("count"), wrap_int32("balance").alias("balance"), "time")


def account_balance_changelog(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """The balance row after every valid transaction."""
    return balance_changelog(parsed_log(spark, sf_dir), log_segments(spark, sf_dir, ["bank_txns"], segments))


def account_balance_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balances after dropping producer retries (the first arrival of each send is kept)."""
    firsts = drop_redelivered(read_table(spark, sf_dir, "bank_txns", ("seq", "producer_id", "producer_seq",
                                                                      "key", "value")))
    return balances(parse_transactions(firsts.select("seq", "key", "value")))


def drop_redelivered_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One record per producer send of ``bank_txns``, the earliest to arrive, all columns."""
    return drop_redelivered(read_table(spark, sf_dir, "bank_txns", LOG_COLUMNS))


def redelivery_summary_of_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer: sends, records, retried sends and extra copies in ``bank_txns``."""
    return redelivery_summary(read_table(spark, sf_dir, "bank_txns", ("seq", "producer_id", "producer_seq")))


def late_transactions(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Valid transactions older than their account's latest earlier time, and by how much."""
    valid = F.col("reason").isNull()
    run = _keyed_scan(parsed_log(spark, sf_dir), {"max_ms": ("max", F.when(valid, F.col("time_ms")))},
                      log_segments(spark, sf_dir, ["bank_txns"], segments))
    late = run.where(valid & (F.col("time_ms") < F.col("max_ms")))
    return late.select("key", "seq", "time_ms", (F.col("max_ms") - F.col("time_ms")).alias("behind_ms"))


def late_transactions_summary(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Per account: valid transactions, how many arrived late, and the largest lag in milliseconds.

    A late transaction has a time older than the account's latest earlier
    time (as in ``late_transactions``); ``max_behind_ms`` is null when none was.
    """
    valid = F.col("reason").isNull()
    run = _keyed_scan(parsed_log(spark, sf_dir), {"max_ms": ("max", F.when(valid, F.col("time_ms")))},
                      log_segments(spark, sf_dir, ["bank_txns"], segments))
    late = valid & (F.col("time_ms") < F.col("max_ms"))
    return (run.groupBy("key")
            .agg(F.count(F.when(valid, F.lit(1))).alias("transactions"), F.count(F.when(late, F.lit(1))).alias("late"),
                 F.max(F.when(late, F.col("max_ms") - F.col("time_ms"))).alias("max_behind_ms"))
            .where(F.col("transactions") > 0))


def balance_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account and channel: valid transactions and their balance.

    ``channel`` is the optional JSON string field of the transaction (null when
    absent or not a string), so accounts can be split by where money moved.
    """
    raw = spread_small_input(read_table(spark, sf_dir, "bank_txns", ["seq", "key", "value"]))
    channel = string_member(member(json_object(F.col("value")), "channel")).alias("channel")
    with_channel = compact_parsed(parse_transactions(raw).select("*", channel), extra=("channel",))
    valid = F.col("reason").isNull()
    return (with_channel.groupBy("key", "channel")
            .agg(F.count(F.when(valid, F.lit(1))).alias("count"),
                 F.sum(F.when(valid, F.col("amount"))).cast("long").alias("balance"))
            .where(F.col("count") > 0))


def balance_as_of(spark: SparkSession, sf_dir: str, cutoff: int | None = None) -> DataFrame:
    """Balances over the records up to an arrival point (default: the log's midpoint)."""
    if cutoff is None:
        cutoff = midpoint_cutoff(read_table(spark, sf_dir, "bank_txns", ["seq"]))
    return balances(parsed_log(spark, sf_dir, cutoff))


def transaction_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction records the balance job cannot use, with one reason each."""
    return parsed_log(spark, sf_dir).where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")


def parsed_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed transaction rows with a reject reason where parsing fails."""
    return parsed_log(spark, sf_dir).select("seq", "key", "name", "amount", "time_ms",
                                                                  "reason")


def names_of(records: DataFrame, field_name: str = "Name") -> DataFrame:
    """``(seq, name)``: the JSON string field ``field_name``, or '' when unreadable."""
    obj = json_object(F.col("value"))
    name = F.coalesce(string_member(member(obj, field_name)), F.lit(""))
    return records.where(F.col("value").isNotNull()).select("seq", name.alias("name"))


def transaction_count_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unkeyed transactions counted per JSON ``Name``; unreadable records count under ''."""
    records = read_records(spark, sf_dir, "unkeyed_txns", ("seq", "value"))
    return names_of(records).groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def transaction_records(txns: DataFrame) -> DataFrame:
    """Keyed JSON transaction records in the producer format.

    ``txns`` holds ``seq, key, name, amount, time_us`` (epoch microseconds).
    The value is ``{"name":..,"amount":..,"time":..}`` with no white space and
    the time printed with 0, 3 or 6 fraction digits.
    """
    from keyflow.functions.instants import micros_to_iso

    value = F.to_json(F.struct(F.col("name"), F.col("amount").cast("long").alias("amount"),
                               micros_to_iso("time_us").alias("time")))
    return txns.select("seq", "key", value.alias("value"))


# ---- SQL stating each job's result (DuckDB dialect) over the raw tables, used to check the jobs ---------------

PARSED_TRANSACTIONS_SQL_BODY = r"""
WITH r AS (SELECT DISTINCT seq, key, value FROM bank_txns),
j AS (SELECT seq, key, value,
             coalesce(regexp_matches(value, '^[ \t\r\n]*\{') AND json_valid(value), false) AS obj FROM r),
f AS (SELECT seq, key, value, obj,
             CASE WHEN obj THEN json_type(value, '$.amount') END AS atype,
             CASE WHEN obj THEN json_type(value, '$.time') END AS ttype,
             CASE WHEN obj AND json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
             CASE WHEN obj THEN json_extract_string(value, '$.amount') END AS astr,
             CASE WHEN obj THEN json_extract_string(value, '$.time') END AS tstr
      FROM j),
g AS (SELECT *,
             CASE WHEN atype IN ('BIGINT', 'UBIGINT', 'INTEGER') THEN TRY_CAST(astr AS BIGINT)
                  WHEN atype = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(astr AS DOUBLE)) AS BIGINT)
                  WHEN atype = 'VARCHAR' AND regexp_full_match(trim(astr, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       THEN TRY_CAST(trunc(TRY_CAST(trim(astr, ' ') AS DOUBLE)) AS BIGINT)
                  WHEN atype = 'BOOLEAN' THEN CASE WHEN astr = 'true' THEN 1 ELSE 0 END
             END AS amt,
             CASE WHEN ttype = 'VARCHAR' AND regexp_full_match(tstr, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                  THEN epoch_ms(try_strptime(substr(tstr, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                       + CASE WHEN length(tstr) > 20 THEN CAST(rpad(substr(tstr, 21, 3), 3, '0') AS BIGINT) ELSE 0 END
             END AS ms
      FROM f),
h AS (SELECT seq, key, value, name,
             CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value' WHEN NOT obj THEN 'bad_json'
                  WHEN atype IS NULL THEN 'missing_amount' WHEN ttype IS NULL THEN 'missing_time'
                  WHEN ms IS NULL THEN 'bad_time' END AS reason,
             coalesce(amt, 0) AS amt, ms
      FROM g)
"""

PARSED_TRANSACTIONS_SQL = PARSED_TRANSACTIONS_SQL_BODY + """
SELECT seq, key, name, CASE WHEN reason IS NULL THEN amt END AS amount,
       CASE WHEN reason IS NULL THEN ms END AS time_ms, reason FROM h
"""

TRANSACTION_REJECTS_SQL = PARSED_TRANSACTIONS_SQL_BODY + """
SELECT seq, key, value, reason FROM h WHERE reason IS NOT NULL
"""

ACCOUNT_BALANCE_SQL = PARSED_TRANSACTIONS_SQL_BODY + """,
b AS (SELECT key, count(*) AS count, CAST(sum(amt) AS BIGINT) AS balance, greatest(max(ms), 0) AS ms
      FROM h WHERE reason IS NULL GROUP BY key)
SELECT key, count, balance,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ms % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') END || 'Z' AS time
FROM b
"""

TRANSACTION_COUNT_BY_NAME_SQL = r"""
WITH r AS (SELECT DISTINCT seq, value FROM unkeyed_txns WHERE value IS NOT NULL)
SELECT CASE WHEN regexp_matches(value, '^[ \t\r\n]*\{') AND json_valid(value)
                 AND json_type(value, '$.Name') = 'VARCHAR' THEN json_extract_string(value, '$.Name')
            ELSE '' END AS name,
       count(*) AS count
FROM r GROUP BY 1
"""

DROP_REDELIVERED_TRANSACTIONS_SQL = """
SELECT seq, log_partition, log_offset, ts, producer_id, producer_seq, key, value
FROM (SELECT DISTINCT * FROM bank_txns)
QUALIFY row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY seq) = 1
"""

REDELIVERY_SUMMARY_SQL = """
WITH s AS (SELECT producer_id, producer_seq, count(DISTINCT seq) AS n FROM bank_txns GROUP BY 1, 2)
SELECT producer_id, count(*) AS sends, CAST(sum(n) AS BIGINT) AS records,
       count(*) FILTER (WHERE n >= 2) AS retried_sends, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM s GROUP BY producer_id
"""

_ISO_MS_SQL = ("strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN ms % 1000 = 0 THEN '' "
               "ELSE '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') END || 'Z'")

ACCOUNT_BALANCE_JSON_SQL = ACCOUNT_BALANCE_SQL.replace(
    "SELECT key, count, balance,\n       strftime(",
    "SELECT key, '{\"count\":' || count || ',\"balance\":' || balance || ',\"time\":\"' || strftime(").replace(
    "|| 'Z' AS time\nFROM b", "|| 'Z\"}' AS value\nFROM b")

ACCOUNT_BALANCE_INT32_SQL = ACCOUNT_BALANCE_SQL.replace(
    "SELECT key, count, balance,",
    "SELECT key, CAST((count + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS count,\n"
    "       CAST(((balance + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS balance,")

BALANCE_AS_OF_SQL = ACCOUNT_BALANCE_SQL.replace(
    "WITH r AS (SELECT DISTINCT seq, key, value FROM bank_txns)",
    "WITH r AS (SELECT DISTINCT seq, key, value FROM bank_txns WHERE seq <= "
    "(SELECT min(seq) + (max(seq) - min(seq)) // 2 FROM bank_txns))")

ACCOUNT_BALANCE_DEDUPLICATED_SQL = ACCOUNT_BALANCE_SQL.replace(
    "WITH r AS (SELECT DISTINCT seq, key, value FROM bank_txns)",
    "WITH r AS (SELECT seq, key, value FROM (SELECT DISTINCT * FROM bank_txns)\n"
    "           QUALIFY row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY seq) = 1)")

ACCOUNT_BALANCE_CHANGELOG_SQL = PARSED_TRANSACTIONS_SQL_BODY + f""",
v AS (SELECT key, seq, count(*) OVER w AS count, CAST(sum(amt) OVER w AS BIGINT) AS balance,
             greatest(max(ms) OVER w, 0) AS ms
      FROM h WHERE reason IS NULL WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT key, seq, count, balance, {_ISO_MS_SQL} AS time FROM v
"""

LATE_TRANSACTIONS_SQL = PARSED_TRANSACTIONS_SQL_BODY + """,
v AS (SELECT key, seq, ms, max(ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS before FROM h WHERE reason IS NULL)
SELECT key, seq, ms AS time_ms, before - ms AS behind_ms FROM v WHERE ms < before
"""

LATE_TRANSACTIONS_SUMMARY_SQL = PARSED_TRANSACTIONS_SQL_BODY + """,
v AS (SELECT key, seq, ms, max(ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS before FROM h WHERE reason IS NULL)
SELECT key, count(*) AS transactions, count(*) FILTER (WHERE ms < before) AS late,
       max(before - ms) FILTER (WHERE ms < before) AS max_behind_ms
FROM v GROUP BY key
"""

BALANCE_BY_CHANNEL_SQL = PARSED_TRANSACTIONS_SQL_BODY + """
SELECT h.key, CASE WHEN json_type(h.value, '$.channel') = 'VARCHAR' THEN json_extract_string(h.value, '$.channel')
                   END AS channel,
       count(*) AS count, CAST(sum(amt) AS BIGINT) AS balance
FROM h WHERE reason IS NULL GROUP BY 1, 2
"""
