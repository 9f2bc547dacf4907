"""Streams whose rows depend on what their key's earlier micro-batches left in the state store."""

import pytest

from keyflow.streaming import jobs
from keyflow.streaming.sinks import current_rows, read_changelog


@pytest.fixture
def feed(spark, work):
    """Appends rows to a folder, each time as one more micro-batch, and returns the folder as a stream."""
    def put(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        return spark.readStream.schema(schema).parquet(f"{work}/{name}")

    return put


def test_counts_follow_users_who_move_and_a_late_choice_changes_none(spark, feed, work):
    # Made-up choices: ann leaves red for blue and returns; her choice of green, numbered 2, comes a batch late.
    batches = [[(1, "ann", "blue"), (3, "ann", "red"), (4, "bob", "red")], [(2, "ann", "green"), (7, "bob", "blue")], [(9, "bob", "blue")]]
    expected = [{"blue": 0, "red": 2}, {"blue": 1, "red": 1, "green": 0}, {"blue": 1, "red": 1, "green": 0}]
    for rows, counts in zip(batches, expected):
        choices = feed("choices", jobs.CHOICE, rows)
        jobs.run_to_end(jobs.colour_count_query(choices, work + "/checkpoint", work + "/out"))
        assert {r.colour: r["count"] for r in current_rows(read_changelog(spark, work + "/out"), "colour", ["count"]).collect()} == counts


def test_purchases_follow_profile_updates_and_deletes_or_wait(spark, feed, work):
    # Made-up records of one user; the profile "stale" comes a batch late, after its user was deleted.
    profiles = [[(1, "u", "v1"), (4, "u", None)], [(3, "u", "stale"), (7, "u", "v2")], [(10, "u", None), (11, "w", "")]]
    purchases = [[(2, "u", "p1"), (5, "u", "p2"), (5, "u", "p2"), (0, "w", "q1")], [(6, "u", "p3"), (8, "u", "p4"), (9, None, "x")], [(12, "u", "p5"), (13, "w", None)]]
    for i in range(3):
        streams = feed("profiles", jobs.RECORD, profiles[i]), feed("purchases", jobs.RECORD, purchases[i])
        jobs.run_to_end(jobs.enrichment_query(*streams, work + "/checkpoint", work + "/out"))
        jobs.run_to_end(jobs.waiting_purchases_query(*streams, work + "/checkpoint-waiting", work + "/waiting"))
    outputs = spark.read.parquet(work + "/out").collect()
    assert sorted(r.seq for r in outputs if r.output == "inner") == [2, 8]
    assert sorted(r.seq for r in outputs if r.output == "left") == [0, 2, 5, 6, 8, 12]
    waited = {(r.purchase, r.profile, r.profile_seq) for r in spark.read.parquet(work + "/waiting").collect()}
    assert waited == {("p1", "v1", 1), ("p2", "v2", 7), ("p3", "v2", 7), ("p4", "v2", 7), ("q1", "", 11)}


def test_totals_go_on_from_earlier_batches(spark, feed, work):
    # Made-up transactions, out of order within a batch; one has no amount.
    txn = lambda amount, day: f'{{"amount": {amount}, "time": "2026-03-{day:02d}T00:00:00Z"}}'
    for rows in [[(2, "a", txn(-7, 1)), (1, "a", txn(5, 3)), (3, "b", "{}")], [(5, "a", txn(1, 2)), (4, "a", txn(2, 9)), (4, "a", txn(2, 9))]]:
        txns = feed("txns", jobs.RECORD, rows)
        jobs.run_to_end(jobs.balance_changelog_query(txns, work + "/checkpoint", work + "/out"))
    got = sorted((r.seq, r["count"], r.balance, r.time[:10]) for r in spark.read.parquet(work + "/out").collect())
    assert got == [(1, 1, 5, "2026-03-03"), (2, 2, -2, "2026-03-03"), (4, 3, 0, "2026-03-09"), (5, 4, 1, "2026-03-09")]


def test_retries_are_dropped_within_and_across_batches_until_a_send_is_forgotten(spark, feed, work):
    from datetime import datetime

    from keyflow.operators.records import drop_redelivered

    schema = "seq long, ts timestamp, producer_id long, producer_seq long, value string"
    day = lambda month, d: datetime(2026, month, d)
    # Made-up sends: 1 is retried in its batch and in the next, 2 is late, 3 moves the clock far on, 4 is older than what is remembered.
    batches = [[(12, day(1, 1), 1, 1, "a"), (10, day(1, 1), 1, 1, "a"), (11, day(1, 1), 2, 1, "a")], [(13, day(1, 1), 1, 1, "a"), (14, day(1, 1), 1, 2, "b")],
               [(15, day(8, 1), 1, 3, "c")], [(16, day(1, 1), 1, 1, "a"), (17, day(1, 2), 1, 4, "d"), (18, day(7, 1), 1, 5, "e")]]
    for rows in batches:
        sends = feed("sends", schema, rows)
        jobs.run_to_end(jobs._append_files(drop_redelivered(sends), work + "/checkpoint", work + "/out"))
    assert sorted(r.seq for r in spark.read.parquet(work + "/out").collect()) == [10, 11, 14, 15, 18]


def test_many_accounts_take_few_calls(spark, feed, work):
    from keyflow.streaming.keyed import BUCKETS, durable_state

    # Made-up transactions of 3,000 accounts.
    rows = [(i, f"k{i}", f'{{"amount": {-i}, "time": "2026-03-01T00:00:00Z"}}') for i in range(3000)]
    with durable_state(spark):
        query = jobs.overdraft_query(feed("many", jobs.RECORD, rows), work + "/checkpoint", work + "/out").trigger(availableNow=True).start()
        query.awaitTermination()
    stored = {o["operatorName"]: o["numRowsTotal"] for o in query.recentProgress[0]["stateOperators"]}
    assert 0 < stored["applyInPandasWithState"] <= BUCKETS
    assert spark.read.parquet(work + "/out").count() == 2999


@pytest.mark.parametrize("job", [jobs.overdraft_alerts_stream, jobs.hold_purchases_until_known_stream, jobs.enrich_purchases_stream])
def test_sliced_logs_keep_their_state_in_few_partitions(spark, work, job):
    import os

    # Made-up records: the text is a transaction, a profile or a purchase, as the job takes it.
    rows = [(i, f"k{i % 3}", '{"amount": -1, "time": "2026-03-01T00:00:00Z"}') for i in range(30)]
    for name in ("bank_txns", "user_profiles", "user_purchases"):
        spark.createDataFrame(rows, jobs.RECORD).write.parquet(f"{work}/{name}.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        assert job(spark, work, slices=2, out=f"{work}/out").count() >= 3
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in os.listdir(f"{work}/out/checkpoint/state/0") if p.isdigit()]
    assert 1 <= len(partitions) <= 2 * spark.sparkContext.defaultParallelism


def test_streams_after_one_with_foreach_batch_keep_their_settings(spark, work):
    import os

    def state_files():
        folder = f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/fd"
        return {os.readlink(f"{folder}/{n}") for n in os.listdir(folder) if os.path.lexists(f"{folder}/{n}")}

    # Made-up choices of colours, which also serve as lines of text.
    rows = [(i, None, f"u{i % 5}:{('red', 'blue')[i % 2]}") for i in range(30)]
    for name in ("text_lines", "colour_inputs"):
        spark.createDataFrame(rows, jobs.RECORD).write.parquet(f"{work}/{name}.parquet")
    before, opened = spark.conf.get("spark.sql.shuffle.partitions"), state_files()
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        assert jobs.word_count_stream(spark, work, out=f"{work}/words").count() > 0
        assert jobs.favourite_colour_changelog_stream(spark, work, slices=2, out=f"{work}/colours").count() == 55
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for state in ("checkpoint/state/0", "checkpoint-changes/state/0", "checkpoint-changes/state/1"):
        partitions = [p for p in os.listdir(f"{work}/colours/{state}") if p.isdigit()]
        assert 1 <= len(partitions) <= 2 * spark.sparkContext.defaultParallelism
        assert any(f.endswith(".zip") for _, _, files in os.walk(f"{work}/colours/{state}") for f in files)  # RocksDB's form
    assert not [f for f in state_files() - opened if "StateStoreId" in f]
