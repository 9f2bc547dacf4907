"""Rows spread by weight, keep their shard unless a weight above it changes, and are numbered without gaps."""

from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from keyflow.llm.sharding import placement, shard_of, tree, with_slots


def test_placement_of_odd_rows(spark):
    texts = [None, "", "é", "x" * 100_000] + ["copy"] * 2000
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (5, "copy", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    out = placement(docs).collect()
    assert len(out) == len(rows) and {r.law for r in out} == {"key"}
    by = {}
    for r in out:
        by.setdefault(r.shard, []).append(r.slot)
        text = texts[r.doc_id] or "" if r.doc_id is not None else "no id"
        assert r["size"] == len(text.encode()) + 8 and r.text_crc32 == crc32(text.encode())
        assert r.grown_shard in (r.shard, 24)
    assert set(by) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in by.values())
    assert 40 < sum(r.grown_shard == 24 for r in out) < 130
    assert placement(docs.limit(0)).count() == 0


def test_weights_decide_shares_and_confine_movement(spark):
    keys = spark.range(40_000)
    heavier = {5: 3.0}
    rows = keys.select(shard_of(F.col("id"), tree(16)).alias("a"), shard_of(F.col("id"), tree(16, weights=heavier)).alias("b")).collect()
    shares = Counter(r.b for r in rows)
    assert abs(shares[5] / 40_000 - 3 / 18) < 0.01 and abs(shares[0] / 40_000 - 1 / 18) < 0.01
    assert all(r.a == r.b or r.b == 5 for r in rows)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    """From any number of shards to the next, whether a rack or a region is begun or filled."""
    counts = [1, 2, 3, 4, 5, 8, 9, 16, 17, 24, 25, 26]
    rows = spark.range(5000).select(*[shard_of(F.col("id"), tree(n)).alias(f"s{n}") for n in sorted({*counts, *(n + 1 for n in counts)})]).collect()
    for n in counts:
        moved = [r for r in rows if r[f"s{n}"] != r[f"s{n + 1}"]]
        assert all(r[f"s{n + 1}"] == n for r in moved) and abs(len(moved) / 5000 - 1 / (n + 1)) < 0.03


def test_the_planned_shard_is_the_next_placement(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'text' as text")
    for n in (23, 24, 25):
        planned = {r.doc_id: r.grown_shard for r in placement(docs, n).collect()}
        assert planned == {r.doc_id: r.shard for r in placement(docs, n + 1).collect()}


def test_blocks_do_not_show_in_slots(spark):
    rows = spark.range(1000).withColumn("s", F.col("id") % 3)
    out = with_slots(rows, "s", "id", rows_per_block=50)
    for s in range(3):
        assert sorted(r.slot for r in out.where(F.col("s") == s).collect()) == list(range((1002 - s) // 3))
