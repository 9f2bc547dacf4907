"""Restated closings, erasure, loading and shopping sessions against row-by-row Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keyflow.plans import accounts, balances, colours, erasure, loading, purchases
from keyflow.sources.logs import LOG_COLUMNS, read_table
from keyflow.streaming import jobs

LOG = "seq long, log_partition int, log_offset long, ts timestamp, producer_id long, producer_seq long, key string, value string"
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def arrivals(spark, folder, name):
    """(seq, ts in microseconds, producer, send, key, value) of each row, copies included."""
    rows = read_table(spark, folder, name, LOG_COLUMNS)
    return rows.select("seq", F.unix_micros("ts"), "producer_id", "producer_seq", "key", "value").collect()


def day_of(micros):
    return date(1970, 1, 1) + timedelta(days=micros // 86_400_000_000)


def write_log(spark, folder, name, rows):
    spark.createDataFrame(rows, LOG).write.parquet(f"{folder}/{name}.parquet")


def check_closings(spark, folder):
    arrived = {r[0]: day_of(r[1]) for r in arrivals(spark, folder, "bank_txns")}
    valid = [(r.key, day_of(r.time_ms * 1000), r.seq, r.amount) for r in balances.parsed_log(spark, folder).where("reason is null").collect()]
    expected = set()
    for key, day in {v[:2] for v in valid}:
        closed = min((s for s, d in arrived.items() if d > day), default=None)
        if closed is not None:
            booked = [(s, a) for k, d, s, a in valid if k == key and d <= day]
            reported, closing = sum(a for s, a in booked if s < closed), sum(a for _, a in booked)
            if reported != closing:
                expected.add((key, day, reported, closing, sum(s >= closed for s, _ in booked)))
    got = accounts.restated_day_closings(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    return expected


def test_restated_day_closings(spark, folder):
    check_closings(spark, folder)


def test_restated_closings_of_made_up_transactions(spark, tmp_path):
    """Made-up transactions: the second comes a day late, the third two days, the fourth undoes the third."""
    text = lambda day, amount: f'{{"name":"a","amount":{amount},"time":"2026-03-0{day}T10:00:00Z"}}'
    sent = [(1, 1, 5), (2, 1, 7), (3, 1, 20), (3, 1, -20), (3, 3, 1), (4, 4, 2)]
    rows = [(i, 0, i, START + timedelta(days=a - 1, hours=11), 1, i, "a", text(d, n)) for i, (a, d, n) in enumerate(sent)]
    write_log(spark, tmp_path, "bank_txns", rows + [(9, 0, 9, START + timedelta(days=1), 1, 9, None, None)])
    assert check_closings(spark, str(tmp_path)) == {("a", date(2026, 3, 1), 5, 12, 3)}


def test_erasure_leaves_the_user_table_and_nothing_more_to_erase(spark, folder, tmp_path):
    once = erasure.forget_deleted_users(spark, folder, out=f"{tmp_path}/once")
    users = lambda where: sorted(map(repr, purchases.latest_profiles(spark, where).collect()))
    assert users(folder) == users(f"{tmp_path}/once")
    assert once.where("log = 'user_profiles' and key is not null and value is null").count() == 0
    again = erasure.forget_deleted_users(spark, f"{tmp_path}/once", out=f"{tmp_path}/again")
    assert again.count() == once.count() and once.exceptAll(again).count() == 0


def test_every_record_is_loaded_or_accounted_for(spark, folder, tmp_path):
    got = {(r.log, r.day): tuple(r)[2:] for r in loading.load_clean_logs(spark, folder, out=str(tmp_path)).collect()}
    unusable = {"bank_txns": {r.seq for r in balances.transaction_rejects(spark, folder).collect()},
                "colour_inputs": {r.seq for r in colours.colour_input_rejects(spark, folder).collect()}}
    bad = {"bank_txns": lambda r: r[0] in unusable["bank_txns"], "colour_inputs": lambda r: r[0] in unusable["colour_inputs"] or ":" not in r[5],
           "unkeyed_txns": lambda r: r[5] is None, "text_lines": lambda r: r[5] is None, "user_profiles": lambda r: r[4] is None,
           "user_purchases": lambda r: r[4] is None or r[5] is None}
    expected, loaded = defaultdict(lambda: [0, 0, 0, 0]), Counter()
    for log in loading.LOGS:
        seen, sends = set(), set()
        for r in sorted(arrivals(spark, folder, log), key=lambda r: r[0]):
            fate = 0 if r[0] in seen else 1 if (r[2], r[3]) in sends else 2 if bad[log](r) else 3
            seen.add(r[0])
            sends.add((r[2], r[3]))
            expected[log, day_of(r[1])][fate] += 1
            loaded[log] += fate == 3
    assert got == {k: tuple(v) for k, v in expected.items()}
    for log in loading.LOGS:
        assert spark.read.parquet(f"{tmp_path}/{log}.parquet").count() == loaded[log]
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.count() == sum(v[2] for v in expected.values()) and rejected.where("reason is null").count() == 0


def test_loading_counts_and_rejects_in_one_pass(spark, tmp_path):
    """Made-up records: one twice, one without a value that comes again with one, one sent again a day later, one without a key or value."""
    rows = [(1, 0, 1, START, 1, 1, "a", "x:red"), (2, 0, 2, START, 1, 2, "a", None), (3, 0, 3, START, 1, 2, "a", "y:red"),
            (4, 0, 4, START + timedelta(days=1), 1, 1, "a", "x:red"), (5, 0, 5, START, 1, 3, None, None)]
    for log in loading.LOGS:
        write_log(spark, tmp_path / "in", log, [*rows, rows[0]] if log != "text_lines" else [])
    report = loading.load_clean_logs(spark, str(tmp_path / "in"), out=f"{tmp_path}/out")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(loading.LOGS) + 1 and "first_sends" not in plan
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    bad = {"bank_txns": 3, "user_profiles": 1}
    expected = {(log, first, 1, 1, bad.get(log, 2), 3 - bad.get(log, 2)) for log in loading.LOGS if log != "text_lines"}
    assert {tuple(r) for r in report.collect()} == expected | {(r[0], second, 0, 1, 0, 0) for r in expected}
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert rejected.columns == ["log", "reason", *LOG_COLUMNS]
    stored = {r[0]: r[4:] for r in rows}
    assert all((r.producer_id, r.producer_seq, r.key, r.value) == stored[r.seq] for r in rejected.collect())


def check_sessions(spark, folder, **cut):
    rows = {r[0]: r for r in arrivals(spark, folder, "user_purchases")}
    newest, by_key = max(r[1] for r in rows.values()), defaultdict(list)
    for r in rows.values():
        if r[4] is not None and r[5] is not None:
            by_key[r[4]].append(r[1])
    expected = []
    for key, times in by_key.items():
        sessions = []
        for t in sorted(times):
            if sessions and t - sessions[-1][1] <= 1_800_000_000:
                sessions[-1][1:] = t, sessions[-1][2] + 1
            else:
                sessions.append([t, t, 1])
        expected += [(key, *s) for s in sessions if s[1] < newest - (3 * 86_400 + 1800) * 1_000_000]
    out = jobs.shopping_sessions_stream(spark, folder, **cut)
    got = out.select("key", F.unix_micros("started"), F.unix_micros("ended"), "purchases").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    return expected


def test_shopping_sessions(spark, folder):
    check_sessions(spark, folder)


def test_made_up_purchases_at_the_edges_of_a_session(spark, tmp_path):
    """Pauses of exactly and just over 30 minutes, a late purchase that joins two sessions, and one session exactly 3 days and 30 minutes old."""
    minutes = [("a", 0), ("a", 30), ("b", 0), ("b", 30 + 1 / 60_000), ("c", 0), ("c", 50), ("c", 25), ("d", 100), ("e", 100 + 3 * 1440 + 30)]
    rows = [(i, 0, i, START + timedelta(minutes=m), 1, i, k, "order 1: 1 x tea") for i, (k, m) in enumerate(minutes)]
    write_log(spark, tmp_path, "user_purchases", rows + rows[:2])
    assert sorted(e[0] for e in check_sessions(spark, str(tmp_path), slices=3)) == ["a", "b", "b", "c"]
