"""The segmented user fold against the built-in balance aggregate."""

import pytest

import brute
from keyflow.operators.fold import fold_by_key
from keyflow.operators.segments import plan_segments
from keyflow.plans import balances


@pytest.mark.parametrize("segments", [None, 6])
def test_fold_matches_balances(spark, odd_dir, segments):
    parsed = balances.parse_transactions(balances.bank_records(spark, odd_dir)).where("reason is null")

    def step(state, row):
        count, total, latest = state
        return count + 1, total + int(row.amount), max(latest, int(row.time_ms))

    def combine(a, b):
        return a[0] + b[0], a[1] + b[1], max(a[2], b[2])

    seg = plan_segments(parsed, "seq", count=segments) if segments else None
    folded = fold_by_key(parsed.select("seq", "key", "amount", "time_ms"), "key", ["seq"], (0, 0, 0), step, combine,
                         "count long, balance long, max_ms long", seg)
    got = {r.key: (r["count"], r.balance, brute.iso(r.max_ms)) for r in folded.collect()}
    assert got == brute.balances(brute.records(brute.load(odd_dir, "bank_txns")))


def test_fold_applies_rows_in_order(spark):
    rows = [(3, "k", "c"), (1, "k", "a"), (2, "k", "b"), (5, "j", "z"), (4, "k", "d")]
    df = spark.createDataFrame(rows, "seq long, key string, v string")
    seg = plan_segments(df, "seq", count=3)
    out = fold_by_key(df, "key", ["seq"], ("",), lambda s, r: (s[0] + r.v,), lambda a, b: (a[0] + b[0],),
                      "text string", seg)
    assert {r.key: r.text for r in out.collect()} == {"k": "abcd", "j": "z"}


def test_a_fold_without_combine_reads_a_long_key_in_batches(spark):
    # Made-up rows: one key takes most of them.
    rows = [(i, "long" if i % 10 else f"k{i}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, key string, v long").repartition(5)
    # The last row that changed the state decides about the next one, so halves can't be joined.
    step = lambda state, row: (row.v, state[1] + 1) if row.v - state[0] >= 7 else state
    expected = {}
    for seq, key, v in rows:
        last, n = expected.get(key, (-100, 0))
        expected[key] = (v, n + 1) if v - last >= 7 else (last, n)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        got = fold_by_key(df, "key", ["seq"], (-100, 0), step, None, "last long, n long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.key: (r.last, r.n) for r in got} == expected and len(got) == len(expected)
    assert fold_by_key(df.limit(0), "key", ["seq"], (0, 0), step, None, "last long, n long").collect() == []


def test_a_fold_with_combine_takes_many_short_keys_as_sorted_rows(spark):
    # Made-up rows: each of 3,000 keys has one row in each of several ranges of the order.
    df = spark.range(12_000).selectExpr("id as seq", "concat('k', id % 3000) as key", "id div 3000 as v")
    folded = fold_by_key(df, "key", ["seq"], ("",), lambda s, r: (s[0] + str(r.v),), lambda a, b: (a[0] + b[0],), "text string")
    assert [tuple(r) for r in folded.groupBy("text").count().collect()] == [("0123", 3000)]
    assert "FlatMapGroupsInPandas" not in folded._jdf.queryExecution().toString()  # a call for each key and range would cost more than the rows
