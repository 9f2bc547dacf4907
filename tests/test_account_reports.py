"""Account statements, declines, unusual amounts, trends, profile spans and archives against row-by-row versions."""

import glob
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest

import brute
from keyflow.operators.segments import plan_segments
from keyflow.plans import accounts, archive, balances, purchases
from keyflow.sources.logs import read_log, topic_records
from keyflow.streaming import jobs

EPOCH = date(1970, 1, 1)


@pytest.fixture(scope="module")
def txns(odd_dir):
    """Valid transactions in arrival order: seq, key, amount, time in milliseconds."""
    rows = []
    for r in sorted(brute.records(brute.load(odd_dir, "bank_txns")), key=lambda r: r["seq"]):
        _, amount, ms, reason = brute.parse_txn(r["key"], r["value"])
        if reason is None:
            rows.append((r["seq"], r["key"], amount, ms))
    return rows


def test_daily_statement(spark, odd_dir, txns):
    days = defaultdict(list)
    for _, key, amount, ms in txns:
        days[key, EPOCH + timedelta(days=ms // 86_400_000)].append(amount)
    exp, closing = {}, Counter()
    for (key, day), amounts in sorted(days.items()):
        opening = closing[key]
        closing[key] += sum(amounts)
        exp[key, day] = (opening, sum(a for a in amounts if a > 0), sum(a for a in amounts if a < 0), len(amounts), closing[key])
    got = {(r[0], r[1]): tuple(r[2:]) for r in accounts.daily_account_statement(spark, odd_dir).collect()}
    assert got == exp


def declines(txns):
    exp = {}
    for _, key, amount, *_ in txns:
        yes, no, balance = exp.get(key, (0, 0, 0))
        exp[key] = (yes, no + 1, balance) if amount < 0 and balance + amount < 0 else (yes + 1, no, balance + amount)
    return exp


@pytest.mark.parametrize("segments", [None, 7])
def test_declined_withdrawals(spark, odd_dir, txns, segments):
    got = {r[0]: tuple(r[1:]) for r in accounts.account_balance_with_declines(spark, odd_dir, segments).collect()}
    assert got == declines(txns)


def paid(txns):
    """Payments by queues: the oldest deposit goes first."""
    balance, queues, out = Counter(), defaultdict(list), {}
    for seq, key, amount, *_ in txns:
        if amount >= 0 or balance[key] + amount >= 0:
            balance[key] += amount
            if amount > 0:
                queues[key].append([seq, amount])
            while amount < 0:
                deposit = queues[key][0]
                part = min(deposit[1], -amount)
                out[seq, deposit[0]] = (key, part)
                amount, deposit[1] = amount + part, deposit[1] - part
                if not deposit[1]:
                    queues[key].pop(0)
    return out


@pytest.mark.parametrize("segments", [None, 7])
def test_withdrawals_are_traced_to_the_oldest_deposits(spark, odd_dir, txns, segments):
    got = accounts.trace_withdrawals_to_deposits(spark, odd_dir, segments).collect()
    assert {(r.withdrawal_seq, r.deposit_seq): (r.key, r.amount) for r in got} == paid(txns) and len(got) == len(paid(txns))


def test_payments_of_one_busy_account(spark):
    # Made-up amounts, zeros among them, that often empty the account.
    rows = [(i, "busy" if i % 9 else "other", (i * 7919) % 41 - 20) for i in range(600)]
    got = accounts.payments(spark.createDataFrame(rows, "seq long, key string, amount long"))
    assert {(r.withdrawal_seq, r.deposit_seq): (r.key, r.amount) for r in got.collect()} == paid(rows)


def test_reminders_come_once_a_day_at_most(spark, odd_dir, txns):
    exp = {}
    for _, key, amount, ms in txns:
        balance, sent = exp.get(key, (0, []))
        due = balance + amount < 0 and (not sent or ms - sent[-1] >= 86_400_000)
        exp[key] = (balance + amount, sent + [ms] if due else sent)
    got = {r.key: (r.balance, r.reminders, r.last_reminder) for r in accounts.overdraft_reminders(spark, odd_dir).collect()}
    assert got == {key: (balance, len(sent), brute.iso(sent[-1]) if sent else None) for key, (balance, sent) in exp.items()}


def test_declines_of_one_busy_account(spark):
    # Made-up amounts that keep the balance near zero, so most segments start from a balance nobody supposed.
    rows = [(i, "busy", (i * 7919) % 41 - 21) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key string, amount long")
    got = accounts.balances_with_declines(df, plan_segments(df, count=9)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == declines(rows)


@pytest.mark.parametrize("report", [accounts.balances_with_declines, accounts.payments])
def test_decisions_take_no_more_jobs_for_more_declines(spark, report):
    def jobs(amount):
        # Made-up transactions; the segments of "busy" start from ever other balances.
        df = spark.range(400).selectExpr("id as seq", "'busy' as key", f"{amount} as amount")
        group = f"{report.__name__} {amount}"
        spark.sparkContext.setJobGroup(group, group)
        report(df, plan_segments(df, count=9)).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs("(id * 7919) % 41 - 21") <= jobs("id % 2 + 1")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("segments", [None, 5])
def test_longest_withdrawal_run(spark, odd_dir, txns, segments):
    exp, now = {}, Counter()
    for _, key, amount, _ in txns:
        now[key] = now[key] + 1 if amount < 0 else 0
        n, longest = exp.get(key, (0, 0))
        exp[key] = (n + 1, max(longest, now[key]))
    assert {r[0]: (r[1], r[2]) for r in accounts.longest_withdrawal_run(spark, odd_dir, segments).collect()} == exp


@pytest.mark.parametrize("segments", [None, 5])
def test_unusual_transactions(spark, odd_dir, txns, segments):
    by_key = defaultdict(list)
    for seq, key, amount, _ in txns:
        by_key[key].append((seq, amount))
    exp = set()
    for key, rows in by_key.items():
        if len(rows) >= 10:
            usual = float(median(a for _, a in rows))
            spread = float(median(abs(a - usual) for _, a in rows))
            exp |= {(seq, key, a, usual, spread) for seq, a in rows if abs(a - usual) > 5 * spread}
    assert {tuple(r) for r in accounts.unusual_transactions(spark, odd_dir, segments=segments).collect()} == exp and exp


def test_overdraft_alerts(spark, odd_dir, txns, work):
    exp, balance = set(), Counter()
    for seq, key, amount, _ in txns:
        balance[key] += amount
        if balance[key] < 0 <= balance[key] - amount:
            exp.add((seq, key, amount, balance[key]))
    got = jobs.overdraft_alerts_stream(spark, odd_dir, slices=3, out=work).collect()
    assert len(got) == len(exp) and {tuple(r) for r in got} == exp


def utc_day(ts):
    return (ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).date()


@pytest.mark.parametrize("segments", [None, 4])
def test_profile_history(spark, odd_dir, segments):
    exp, live, count = {}, {}, Counter()
    for r in sorted(brute.records(brute.load(odd_dir, "user_profiles")), key=lambda r: r["seq"]):
        key, value = r["key"], r["value"]
        if key is None or (value == live[key][1] if key in live else value is None):
            continue
        if key in live:
            exp[key, live.pop(key)[0]][-1] = r["seq"]
        if value is not None:
            count[key] += 1
            live[key] = (count[key], value)
            exp[key, count[key]] = [value, r["seq"], None]
    got = {(r.key, r.version): [r.value, r.from_seq, r.to_seq] for r in purchases.user_profile_history(spark, odd_dir, segments).collect()}
    assert got == exp


def test_buyer_retention(spark, odd_dir):
    signup, buyers = {}, defaultdict(set)
    for r in brute.load(odd_dir, "user_profiles"):
        if r["key"] is not None and r["value"] is not None:
            signup[r["key"]] = min(signup.get(r["key"], r["ts"]), r["ts"])
    for r in brute.load(odd_dir, "user_purchases"):
        if r["key"] in signup and r["value"] is not None and r["ts"] >= signup[r["key"]]:
            buyers[utc_day(signup[r["key"]]), (r["ts"] - signup[r["key"]]) // timedelta(days=7)].add(r["key"])
    users = Counter(utc_day(t) for t in signup.values())
    got = {(r.signup_day, r.week): (r.users, r.buyers) for r in purchases.buyer_retention_by_signup_day(spark, odd_dir).collect()}
    assert got == {(day, week): (users[day], len(who)) for (day, week), who in buyers.items()}


def test_archive_keeps_every_record(spark, odd_dir, work):
    restored = archive.archive_and_restore_logs(spark, odd_dir, work)
    for name in archive.LOGS:
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet").distinct()
        own = restored.where(restored["log"] == name).drop("log").select(table.columns)
        assert own.count() == table.count() and own.exceptAll(table).isEmpty()


def test_archive_keeps_awkward_values(spark, work):
    # Made-up values: quotes, line ends of all kinds, letters in two forms, and one longer than a parser's usual limit.
    values = [None, "", " \t", "a\nb\r\nc\rd", '"\\', "\u0000\u0085 ﻿", "éé", "\U0001f600", "x" * 21_000_000]
    ts = datetime(2026, 3, 1, 23, 59, 59, 999999)
    df = spark.createDataFrame([("log", i, 0, i, ts, None, None, v if i < 8 else None, v) for i, v in enumerate(values)],
                               "log string, seq long, log_partition int, log_offset long, ts timestamp, producer_id long, producer_seq long, key string, value string")
    archive.archive(df, work + "/a")
    rows = {r.seq: r for r in archive.restore(spark, work + "/a").collect()}
    assert [rows[i].value for i in range(len(values))] == values
    assert [rows[i].key for i in range(8)] == values[:8] and {r.ts for r in rows.values()} == {ts}


def test_archive_computes_records_once_and_splits_a_busy_day(spark, work):
    """Made-up records: all but one of the same day, in any order, some without key or value."""
    computed = spark.sparkContext.accumulator(0)
    ts = datetime(2026, 3, 1, 12)

    def record(i):
        computed.add(1)
        return "log", i, 0, i, ts if i else datetime(2026, 3, 2, 12), 1, i, f"k{i}" if i % 3 else None, f"{i * 7919:030}" if i % 5 else None

    rows = spark.sparkContext.parallelize(range(20_000), 8).map(record)
    df = spark.createDataFrame(rows, "log string, " + archive.RECORD.removesuffix(", log string, date string"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        archive.archive(df, work + "/a")
    finally:
        spark.conf.set(size, before)
    assert computed.value == 20_000
    assert len(glob.glob(work + "/a/log=log/date=2026-03-01/*.json")) > 1
    assert len(glob.glob(work + "/a/log=log/date=2026-03-02/*.json")) == 1
    restored = archive.restore(spark, work + "/a")
    assert restored.count() == 20_000 and restored.exceptAll(df.select(restored.columns)).isEmpty()


def test_strict_balances_refuse_a_bad_record(spark, odd_dir, work):
    with pytest.raises(Exception, match="can't be used"):
        balances.account_balance(spark, odd_dir, work + "/bad", strict=True)
    good = work + "/good"
    # Made-up transactions that can all be used.
    spark.createDataFrame([(1, "a", '{"amount":5,"time":"2026-03-01T00:00:00Z"}')], "seq long, key string, value string").write.parquet(good + "/bank_txns.parquet")
    assert [(r.key, r.balance) for r in balances.account_balance(spark, good, work + "/out", strict=True).collect()] == [("a", 5)]


def test_logs_of_other_formats_and_topics(spark, work):
    # Made-up messages with the columns of a topic.
    topic = spark.createDataFrame([(bytearray(b"k"), bytearray(b"b"), 1, 1), (bytearray(b"k"), bytearray(b"a"), 1, 0), (None, None, 0, 0)],
                                  "key binary, value binary, partition int, offset long")
    records = topic_records(topic, partitions=2)
    assert sorted((r.seq, r.key, r.value) for r in records.collect()) == [(0, None, None), (1, "k", "a"), (3, "k", "b")]
    records.write.json(work + "/log")
    schema = "seq long, key string, value string"
    assert read_log(spark, work + "/log", "json", schema).exceptAll(records).isEmpty()
    stream = read_log(spark, work + "/log", "json", schema, stream=True)
    jobs.run_to_end(jobs.word_count_query(stream, work + "/checkpoint", work + "/counts"))
    assert jobs.read_changelog(spark, work + "/counts").count() == 2
