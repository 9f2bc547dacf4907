"""What happened on each account: daily statements, declined withdrawals and what paid for the others, unusual amounts, runs of withdrawals and reminders.

All jobs start from the valid transactions of ``bank_txns``, one row per record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.instants import millis_to_iso
from keyflow.operators.fold import fold_by_key
from keyflow.operators.scans import by_key, running_aggregates
from keyflow.operators.segments import Segments
from keyflow.plans.balances import compact_parsed, parse_transactions, parsed_log
from keyflow.plans.common import log_segments, output_dir
from keyflow.sources.logs import read_table, spread_small_input
from keyflow.sources.sinks import write_table

# The grouped functions built here run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The jobs of this module that take (spark, folder).
JOBS = (
    "daily_account_statement",
    "restated_day_closings",
    "account_balance_with_declines",
    "unusual_transactions",
    "longest_withdrawal_run",
    "trace_withdrawals_to_deposits",
    "overdraft_reminders",
)

DAY_MS = 86_400_000


def valid_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(seq, key, amount, time_ms)`` of every record that a balance counts."""
    return parsed_log(spark, sf_dir).where(F.col("reason").isNull()).select("seq", "key", "amount", "time_ms")


def day_number(millis: Column) -> Column:
    """The UTC day of a time, counted from 1970-01-01."""
    return ((millis - F.pmod(millis, F.lit(DAY_MS))) / DAY_MS).cast("int")


def daily_account_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account and UTC day of the transactions' own times: opening balance, money in and out, closing balance.

    Late transactions are booked on the day they were made.  Days are summed
    before anything is ordered, so only an account's days meet in one window.
    """
    day = F.date_from_unix_date(day_number(F.col("time_ms")))
    amount = F.col("amount")
    days = valid_transactions(spark, sf_dir).groupBy("key", day.alias("day")).agg(
        F.sum(F.greatest(amount, F.lit(0))).alias("money_in"), F.sum(F.least(amount, F.lit(0))).alias("money_out"),
        F.count(F.lit(1)).alias("transactions"))
    change = F.col("money_in") + F.col("money_out")
    closing = F.sum(change).over(Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("closing", closing).select(
        "key", "day", (F.col("closing") - change).alias("opening"), "money_in", "money_out", "transactions", "closing")


def restated_closings(parsed: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(key, day, reported, closing, late)`` where late transactions changed a closing balance.

    ``parsed`` are parsed transactions with their record's ``ts``.  A day's books
    close with the first record of a later day, usable or not.  So a transaction
    is in the books from its own day on or, if it came later, from the latest
    day that any record up to it had: a running maximum over the log.  Amounts
    are summed by these two days before a key's days are put in order.
    """
    rows = parsed.select("seq", "key", "amount", "time_ms", "reason", day_number(F.unix_millis("ts")).alias("arrival"), F.lit(0).alias("log"))
    dated = running_aggregates(rows, ["log"], ["seq"], {"open_day": ("max", F.col("arrival"))}, segments)
    own, last = day_number(F.col("time_ms")), Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = dated.where("reason is null").groupBy("key", own.alias("own"), F.greatest(own, "open_day").alias("booked")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    entry = lambda day, reported, closing, late, listed: F.struct(
        F.col(day).alias("day"), reported.alias("reported"), closing.alias("closing"), late.alias("late"), F.lit(listed).alias("listed"))
    none, amount, n = F.lit(0).cast("long"), F.col("amount"), F.col("n")
    entries = sums.select("key", F.inline(F.array(entry("own", none, amount, n, True), entry("booked", amount, none, -n, False))))
    days = entries.groupBy("key", "day").agg(*[F.sum(c).alias(c) for c in ("reported", "closing", "late")], F.max("listed").alias("listed"))
    totals = days.select("key", "day", "listed", *[F.sum(c).over(last).alias(c) for c in ("reported", "closing", "late")])
    newest = dated.agg(F.max("arrival")).first()[0]
    changed = totals.where(F.col("listed") & (F.col("day") < F.lit(newest)) & (F.col("reported") != F.col("closing")))
    return changed.select("key", F.date_from_unix_date("day").alias("day"), "reported", "closing", "late")


def restated_day_closings(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Closing balances that changed after their day's books were closed, because transactions arrived late."""
    raw = spread_small_input(read_table(spark, sf_dir, "bank_txns", ["seq", "key", "value", "ts"]))
    parsed = compact_parsed(parse_transactions(raw, ("ts",)), ("ts",))
    return restated_closings(parsed, log_segments(spark, sf_dir, ["bank_txns"], segments))


# ---- declined withdrawals ---------------------------------------------------------------------

def _decide(state: tuple, row) -> tuple:
    """Accepted and declined transactions of an account and its balance after one more."""
    accepted, declined, balance = state
    if row.amount < 0 and balance + row.amount < 0:
        return accepted, declined + 1, balance
    return accepted + 1, declined, balance + row.amount


def balances_with_declines(txns: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(key, accepted, declined, balance)`` of txns(seq, key, amount), declining what an account can't cover.

    Each decision depends on the ones before it, so an account's transactions
    are folded one after the other.
    """
    return fold_by_key(txns.select("seq", "key", "amount"), "key", ["seq"], (0, 0, 0), _decide, None,
                       "accepted long, declined long, balance long", segments)


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each accepted amount lies among its account's deposits or withdrawals laid end to end; rows come sorted by key and seq."""
    key, paid_in, paid_out = None, 0, 0
    for rows in batches:
        kept, begin, end = [], [], []
        for i, (own, amount) in enumerate(zip(rows["key"].tolist(), rows["amount"].tolist())):
            if own != key:
                key, paid_in, paid_out = own, 0, 0
            if amount > 0:
                begin.append(paid_in)
                paid_in += amount
                end.append(paid_in)
                kept.append(i)
            elif amount < 0 and paid_out - amount <= paid_in:
                begin.append(paid_out)
                paid_out -= amount
                end.append(paid_out)
                kept.append(i)
        placed = rows.iloc[kept]
        yield pd.DataFrame({"seq": placed["seq"].array, "key": placed["key"].array, "out": placed["amount"].array < 0, "at": begin, "end": end})


def payments(txns: DataFrame, segments: Segments | None = None) -> DataFrame:
    """``(withdrawal_seq, deposit_seq, key, amount)``: which deposits of txns(seq, key, amount) paid for each withdrawal, oldest money first.

    Laid end to end, an account's deposits fill a line, and its accepted
    withdrawals fill it again from the start.  A deposit pays what a withdrawal
    shares with it, so wherever either begins, the two in force there are a
    pair.  Running maxima find these; no deposit meets all withdrawals.
    """
    rows = by_key(txns.select("seq", "key", "amount"), "key", segments).sortWithinPartitions("key", "seq")
    placed = rows.mapInPandas(_place, "seq long, key string, out boolean, at long, end long")
    begun = placed.select("key", "out", "at", F.struct("end", "seq").alias("move"))
    both = running_aggregates(begun, ["key"], ["at", "out"], {"deposit": ("max", F.when(~F.col("out"), F.col("move"))),
                                                              "withdrawal": ("max", F.when(F.col("out"), F.col("move")))}, segments=segments)
    paid = F.when(F.col("deposit").isNotNull() & F.col("withdrawal").isNotNull(), F.least("deposit.end", "withdrawal.end") - F.col("at"))
    return both.withColumn("amount", paid).where("amount > 0").select(
        F.col("withdrawal.seq").alias("withdrawal_seq"), F.col("deposit.seq").alias("deposit_seq"), "key", "amount")


def trace_withdrawals_to_deposits(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Which deposits of ``bank_txns`` paid for each accepted withdrawal, to trace where the money came from."""
    return payments(valid_transactions(spark, sf_dir), log_segments(spark, sf_dir, ["bank_txns"], segments))


def account_balance_with_declines(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Account balances when a withdrawal that the account can't cover is declined."""
    return balances_with_declines(valid_transactions(spark, sf_dir), log_segments(spark, sf_dir, ["bank_txns"], segments))


# ---- unusual amounts --------------------------------------------------------------------------

def medians(counts: DataFrame, value: str, segments: Segments | None = None) -> DataFrame:
    """``(key, total, median)`` of counts(key, value, n), exactly; the mean of the middle two for an even total.

    A running count over the distinct values finds the middle, so no account's
    values are gathered in one place.
    """
    upto = running_aggregates(counts, ["key"], [value], {"upto": ("sum", F.col("n"))}, segments=segments)
    ranked = upto.join(upto.groupBy("key").agg(F.max("upto").alias("total")), "key")
    reach = lambda place: F.min(F.when(F.col("upto") >= F.expr(place), F.col(value))).cast("double")
    middle = (reach("(total + 1) div 2") + reach("total div 2 + 1")) / 2
    return ranked.groupBy("key", "total").agg(middle.alias("median"))


def unusual_transactions(spark: SparkSession, sf_dir: str, *, least: int = 10, times: float = 5.0,
                         segments: int | None = None) -> DataFrame:
    """Transactions far from their account's median amount, for fraud checks.

    Far is more than ``times`` the median distance from it.  Accounts with
    fewer than ``least`` transactions are not judged.
    """
    cut = log_segments(spark, sf_dir, ["bank_txns"], segments)
    txns = write_table(valid_transactions(spark, sf_dir).select("seq", "key", "amount"),
                       f"{output_dir(spark, 'unusual_transactions', None)}/valid")
    amounts = txns.groupBy("key", "amount").agg(F.count(F.lit(1)).alias("n"))
    usual = medians(amounts, "amount", cut).where(F.col("total") >= least).select("key", F.col("median").alias("usual"))
    away = F.abs(F.col("amount") - F.col("usual"))
    distances = amounts.join(usual, "key").groupBy("key", away.alias("away")).agg(F.sum("n").alias("n"))
    spread = medians(distances, "away", cut).select("key", F.col("median").alias("spread"))
    return txns.join(usual.join(spread, "key"), "key").where(away > times * F.col("spread")).select(
        "seq", "key", "amount", "usual", "spread")


# ---- runs of withdrawals ----------------------------------------------------------------------

def _extend(run: tuple, row) -> tuple:
    """Runs of withdrawals after one more transaction: all, and those at the start, at the end and the longest."""
    count, first, last, longest = run
    last = last + 1 if row.amount < 0 else 0
    return count + 1, first + 1 if first == count and last else first, last, max(longest, last)


def _join_runs(a: tuple, b: tuple) -> tuple:
    return (a[0] + b[0], a[0] + b[1] if a[1] == a[0] else a[1], a[2] + b[0] if b[2] == b[0] else b[2],
            max(a[3], b[3], a[2] + b[1]))


def longest_withdrawal_run(spark: SparkSession, sf_dir: str, segments: int | None = None) -> DataFrame:
    """Per account: valid transactions, and the most withdrawals that arrived in a row."""
    runs = fold_by_key(valid_transactions(spark, sf_dir).select("seq", "key", "amount"), "key", ["seq"], (0, 0, 0, 0), _extend,
                       _join_runs, "transactions long, first long, last long, longest long",
                       log_segments(spark, sf_dir, ["bank_txns"], segments))
    return runs.select("key", "transactions", "longest")


# ---- reminders --------------------------------------------------------------------------------

_NEVER = -(2**62)


def _remind(state: tuple, row) -> tuple:
    """An account's balance, reminders and the time of the last one after one more transaction."""
    balance, reminders, last = state
    balance += row.amount
    if balance < 0 and row.time_ms - last >= DAY_MS:
        return balance, reminders + 1, row.time_ms
    return balance, reminders, last


def overdraft_reminders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account: its balance, and the reminders sent when each transaction into or within debt sends one, but no more than one a day.

    Whether a reminder is due depends on when the last one was sent, so an
    account's transactions are folded one after the other.
    """
    folded = fold_by_key(valid_transactions(spark, sf_dir), "key", ["seq"], (0, 0, _NEVER), _remind, None,
                         "balance long, reminders long, last_ms long")
    return folded.select("key", "balance", "reminders", millis_to_iso(F.when(F.col("reminders") > 0, F.col("last_ms"))).alias("last_reminder"))
