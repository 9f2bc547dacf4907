"""The order is a permutation, shards hold their slots in order, and sequences rebuild the texts."""

import numpy as np

from keyflow.llm.bytepairs import encode_texts
from keyflow.llm.trainingorder import END, ID, permuted, read_from, token_sequences, training_order, write_shards


def test_every_slot_once_in_an_order_that_the_key_decides():
    for count in (1, 2, 3, 5, 64, 65, 1000, 4097):
        slots = permuted(np.arange(count), count, 7)
        assert sorted(slots.tolist()) == list(range(count))
        assert permuted(np.arange(count)[::-1], count, 7)[::-1].tolist() == slots.tolist()
    assert permuted(np.arange(1000), 1000, 7).tolist() != permuted(np.arange(1000), 1000, 8).tolist()
    assert abs(np.corrcoef(np.arange(4097), slots)[0, 1]) < 0.1


def test_shards_rebuild_the_texts(spark, tmp_path):
    texts = [None, "", "é" * 40, "x" * 32, "y" * 31, "long " * 20_000, "copy", "copy"]
    source = str(tmp_path / "docs")
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(3).write.parquet(source)
    docs = spark.read.parquet(source)
    rows = training_order(docs, stride=32, per_shard=100).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert all(r.shard == r.slot // 100 and r.offset == r.slot % 100 * 64 and len(r.tokens) == 64 for r in rows)
    encoded = {r.doc_id: r.token_ids for r in encode_texts(docs).collect()}
    for i in range(len(texts)):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in own), ID).tolist()
        n = len(encoded[i])
        assert ids[:n] == encoded[i] and set(ids[n:]) == {END} and len(ids) - n <= 32 and sum(r.n_tokens for r in own) == n + 1
    out = str(tmp_path / "shards")
    write_shards(token_sequences(docs, 32), out, key=2026, per_shard=100)
    assert [r.slot for r in read_from(spark, out, 250, per_shard=100).where("shard = 2").collect()] == list(range(250, 300))
    assert training_order(docs.where("doc_id < 0")).count() == 0
