"""Streaming jobs (replayed in slices, stopped and restarted) against the row-by-row versions."""

import pytest

import brute
from keyflow.streaming import jobs
from keyflow.streaming.sinks import ChangelogSink, read_changelog


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def logs(odd_dir):
    return {n: brute.records(brute.load(odd_dir, n)) for n in
            ["text_lines", "colour_inputs", "bank_txns", "unkeyed_txns", "user_profiles", "user_purchases"]}


def test_word_count_streams(spark, odd_dir, logs, work):
    tl = logs["text_lines"]
    assert {r["word"]: r["count"] for r in rows(jobs.word_count_stream(spark, odd_dir, out=work + "/a"))} == \
        brute.word_count(tl)
    got = {(r["seq"], r["pos"]): (r["word"], r["count"]) for r in
           rows(jobs.word_count_changelog_stream(spark, odd_dir, slices=2, out=work + "/b"))}
    assert got == brute.word_count_changelog(tl)


def test_balance_streams(spark, odd_dir, logs, work):
    bt = logs["bank_txns"]
    assert {r["key"]: (r["count"], r["balance"], r["time"]) for r in
            rows(jobs.account_balance_stream(spark, odd_dir, out=work + "/a"))} == brute.balances(bt)
    rejects = spark.read.parquet(work + "/a/parsed").where("not usable")
    assert rejects.where("reason is not null and amount is null").count() == sum(1 for r in bt if brute.parse_txn(r["key"], r["value"])[3] is not None)
    assert {r["seq"]: (r["key"], r["count"], r["balance"], r["time"]) for r in
            rows(jobs.account_balance_changelog_stream(spark, odd_dir, out=work + "/b"))} == brute.balance_changelog(bt)


def test_name_count_stream(spark, odd_dir, logs, work):
    assert {r["name"]: r["count"] for r in rows(jobs.transaction_count_by_name_stream(spark, odd_dir, out=work))} == \
        brute.names(logs["unkeyed_txns"])


def test_colour_streams(spark, odd_dir, logs, work):
    ci = logs["colour_inputs"]
    assert {r["colour"]: r["count"] for r in rows(jobs.favourite_colour_counts_stream(spark, odd_dir, out=work + "/a"))} \
        == brute.colour_counts(ci)
    assert {(r["seq"], r["step"]): (r["colour"], r["count"]) for r in
            rows(jobs.favourite_colour_changelog_stream(spark, odd_dir, out=work + "/b"))} == brute.colour_changelog(ci)
    assert {r["user"]: r["colour"] for r in rows(jobs.latest_colour_by_user_stream(spark, odd_dir, out=work + "/c"))} \
        == brute.latest_colour(ci)


def test_profile_and_purchase_streams(spark, odd_dir, logs, work):
    pr, pu = logs["user_profiles"], logs["user_purchases"]
    assert {r["key"]: (r["value"], r["seq"]) for r in rows(jobs.latest_profiles_stream(spark, odd_dir, out=work + "/a"))} \
        == brute.latest_profiles(pr)
    exp = brute.asof(pr, pu)
    got = rows(jobs.enrich_purchases_stream(spark, odd_dir, out=work + "/b"))
    assert {r["seq"]: r["value"] for r in got if r["output"] == "left"} == \
        {s: (f"Purchase = {v[1]}, UserInfo=[ {v[2]}]" if v[3] is not None else f"Purchase = {v[1]}, UserInfo=[NULL]")
         for s, v in exp.items()}
    assert {r["seq"]: r["value"] for r in got if r["output"] == "inner"} == \
        {s: f"Purchase = {v[1]}, UserInfo=[{v[2]}]" for s, v in exp.items() if v[3] is not None}
    refreshed = rows(jobs.enrich_purchases_refreshing_table(spark, odd_dir, out=work + "/c"))
    assert sorted(r["seq"] for r in refreshed) == sorted(exp)
    final = brute.latest_profiles(pr)
    # A purchase of the last slice sees the table refreshed through that slice, i.e. the final table.
    last = max(exp)
    assert [r["profile"] for r in refreshed if r["seq"] == last] == [final.get(exp[last][0], (None,))[0]]


def test_changelog_sink_writes_each_batch_once(spark, work):
    sink = ChangelogSink(work + "/out")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    sink(batch, 0)
    sink(batch, 0)  # a replayed batch after a failure
    # An attempt that died before committing must not be read.
    batch.write.parquet(work + "/out/data/batch_id=1/attempt=aorphan")
    got = read_changelog(spark, work + "/out")
    assert sorted((r.k, r.n, r.batch_id) for r in got.collect()) == [("a", 1, 0), ("b", 2, 0)]


class _DiesBeforeFirstCommit(ChangelogSink):
    """A sink whose process dies after writing batch 1's rows but before committing them."""

    def commit(self, spark, batch_id, attempt):
        if batch_id == 1:
            raise RuntimeError("simulated crash between the data write and the commit")
        super().commit(spark, batch_id, attempt)


@pytest.mark.parametrize("slices", [1, 3])
def test_per_record_streams_do_not_depend_on_the_batch_cut(spark, odd_dir, logs, work, slices):
    bt, ci = logs["bank_txns"], logs["colour_inputs"]
    assert {r["seq"]: (r["key"], r["count"], r["balance"], r["time"]) for r in
            rows(jobs.account_balance_changelog_stream(spark, odd_dir, slices=slices, out=work + "/a"))} == \
        brute.balance_changelog(bt)
    assert {(r["seq"], r["step"]): (r["colour"], r["count"]) for r in
            rows(jobs.favourite_colour_changelog_stream(spark, odd_dir, slices=slices, out=work + "/b"))} == \
        brute.colour_changelog(ci)


def test_a_marker_whose_write_died_does_not_count(spark, work):
    sink = ChangelogSink(work + "/out")
    batch = spark.createDataFrame([("a", 1)], "k string, n long")
    # An unreadable marker folder, as left by a process that died while writing it.
    import os
    os.makedirs(work + "/out/_commits/0/aorphan/_temporary", exist_ok=True)
    assert not sink.committed(spark, 0)
    sink(batch, 0)
    assert sink.committed(spark, 0)
    assert [(r.k, r.n) for r in read_changelog(spark, work + "/out").collect()] == [("a", 1)]


def test_streams_with_a_log_between_them_and_waiting_purchases(spark, odd_dir, logs, work):
    expected = {}
    for r in sorted(brute.valid_choices(logs["colour_inputs"])):
        expected[r[1]] = (r[2], r[0])
    got = jobs.colour_choices_through_log_stream(spark, odd_dir, slices=3, out=work + "/a")
    assert {r["user"]: (r["colour"], r["seq"]) for r in rows(got)} == expected
    log = spark.read.parquet(work + "/a/choices")
    assert sorted((r.seq, r.user, r.colour) for r in log.collect()) == sorted(brute.valid_choices(logs["colour_inputs"]))

    matched = {r["seq"]: r for r in rows(jobs.hold_purchases_until_known_stream(spark, odd_dir, slices=2, out=work + "/b"))}
    for seq, (key, purchase, profile, profile_seq, *_) in brute.asof(logs["user_profiles"], logs["user_purchases"]).items():
        if profile_seq is None:
            later = [(r["seq"], r["value"]) for r in logs["user_profiles"] if r["key"] == key and r["seq"] > seq and r["value"] is not None]
            profile_seq, profile = min(later, default=(None, None))
        found = matched.pop(seq, None)
        assert (found and (found["key"], found["purchase"], found["profile"], found["profile_seq"])) == (
            None if profile_seq is None else (key, purchase, profile, profile_seq))
    assert not matched


def test_redelivered_transactions_are_dropped_as_in_the_whole_log(spark, odd_dir, work):
    from keyflow.plans.balances import drop_redelivered_transactions

    got = jobs.drop_redelivered_transactions_stream(spark, odd_dir, slices=2, out=work)
    expected = drop_redelivered_transactions(spark, odd_dir)
    assert got.dtypes == expected.dtypes
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
