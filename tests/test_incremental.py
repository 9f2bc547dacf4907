"""Slice-by-slice maintained tables equal the whole-log results; reruns change nothing."""

import brute
from keyflow.plans import incremental
from keyflow.sources.store import VersionedStore


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_incremental_tables(spark, odd_dir, work):
    tl = brute.records(brute.load(odd_dir, "text_lines"))
    assert {r["word"]: r["count"] for r in rows(incremental.word_count_incremental(spark, odd_dir, 3, out=work + "/w"))} \
        == brute.word_count(tl)
    bt = brute.records(brute.load(odd_dir, "bank_txns"))
    assert {r["key"]: (r["count"], r["balance"], r["time"]) for r in
            rows(incremental.account_balance_incremental(spark, odd_dir, 5, out=work + "/b"))} == brute.balances(bt)
    pr = brute.records(brute.load(odd_dir, "user_profiles"))
    assert {r["key"]: (r["value"], r["seq"]) for r in
            rows(incremental.latest_profiles_incremental(spark, odd_dir, 4, out=work + "/p"))} == brute.latest_profiles(pr)
    ci = brute.records(brute.load(odd_dir, "colour_inputs"))
    assert {r["colour"]: r["count"] for r in
            rows(incremental.favourite_colour_counts_incremental(spark, odd_dir, 6, out=work + "/c"))} == \
        brute.colour_counts(ci)


def test_rerun_of_committed_slice_is_a_no_op(spark, work):
    store = VersionedStore(spark, work + "/s")
    lines = spark.createDataFrame([(1, "a b"), (2, "b")], "seq long, value string")
    assert incremental.merge_word_counts(store, "slice-0", lines)
    assert not incremental.merge_word_counts(store, "slice-0", lines)
    assert {r.word: r["count"] for r in store.read("counts").collect()} == {"a": 1, "b": 2}
    assert store.latest()[0] == 1


def test_incremental_rejects_cover_each_rejected_record_once(spark, odd_dir, work):
    incremental.account_balance_incremental(spark, odd_dir, 4, out=work + "/b")
    rejects = VersionedStore(spark, work + "/b").read_all("rejects")
    bt = brute.records(brute.load(odd_dir, "bank_txns"))
    expected = {r["seq"]: brute.parse_txn(r["key"], r["value"])[3] for r in bt}
    assert {r.seq: r.reason for r in rejects.collect()} == {s: v for s, v in expected.items() if v is not None}
    assert rejects.count() == rejects.select("seq").distinct().count()
