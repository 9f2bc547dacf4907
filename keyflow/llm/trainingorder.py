"""Token ids on disk in training order: fixed-stride shards in one keyed random order.

Texts become byte-pair token ids, cut into sequences of one length.  A keyed Feistel
permutation gives every sequence its slot in the whole order, without sorting
or a random number to remember.  Each range of slots is one shard, so training
reads shards from front to back and can go on from any slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.bytepairs import byte_pairs, sent_ranks
from keyflow.llm.graphs import stored
from keyflow.llm.texts import map_texts
from keyflow.llm.wordscan import mix
from keyflow.session import new_work_dir

#: An id on disk: two bytes, the lower one first.
ID = np.dtype("<u2")
#: No token of the vocabulary has this id: it ends a text and fills its last sequence.
END = 0xFFFF
#: Ids in a sequence and sequences in a shard.
STRIDE, PER_SHARD = 2048, 16_384
#: Ids use few of their bits, which only entropy coding saves.
PACKED = {"compression": "zstd"}
ROUNDS = 4
SHARD_COLUMNS = "doc_id long, piece int, n_tokens int, tokens binary, slot long, shard int"


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequences 0 to count - 1 in the order that a key gives: each slot once."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):  # a value beyond count goes round again, until it falls inside
        value = out[outside]
        left, right = value >> half, value & low
        for k in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + k) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= np.uint64(count)]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, stride: int = STRIDE, folder: str | None = None) -> DataFrame:
    """Each text's token ids and an end mark, in sequences of `stride` ids: doc_id, piece, n_tokens, tokens."""
    ranks, width = sent_ranks(docs, folder), stride * ID.itemsize

    def start():
        pairs = byte_pairs(ranks.value)
        if pairs.vocabulary.n_vocab > END:
            raise ValueError(f"ids of {pairs.vocabulary.n_vocab} tokens don't fit in {ID.itemsize} bytes")

        def work(texts: pa.Array) -> dict:
            ids = (np.array([*pairs.encode(text or ""), END], ID).tobytes() for text in texts.to_pylist())
            return {"pieces": [[x[i : i + width] for i in range(0, len(x), width)] for x in ids]}

        return work

    mapped = map_texts(docs, start, "pieces array<binary>", keep=["doc_id"])
    cut = mapped.select(F.col("row.c0").alias("doc_id"), F.posexplode("result.pieces").alias("piece", "ids"))
    return cut.select("doc_id", "piece", (F.length("ids") / ID.itemsize).cast("int").alias("n_tokens"),
                      F.rpad("ids", F.lit(width), F.lit(END.to_bytes(ID.itemsize, "little"))).alias("tokens"))


def numbered(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Number sequences from 0 without gaps, by partition; they must come from stored files, whose partitions stay the same."""
    row = F.monotonically_increasing_id()
    counts = sequences.select(F.shiftright(row, 33).alias("part")).groupBy("part").count().orderBy("part").collect()  # a row for each partition
    before, total = [], 0
    for r in counts:
        before.append((r.part, total))
        total += r["count"]
    offsets = sequences.sparkSession.createDataFrame(before, "part long, before long")
    rows = sequences.withColumn("row", row).withColumn("part", F.shiftright("row", 33)).join(F.broadcast(offsets), "part")
    return rows.withColumn("index", F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)).drop("part", "before", "row"), total


def slot_of(index: Column, count: int, key: int) -> Column:
    """The slot of a sequence's number."""

    @pandas_udf("long")
    def slots(numbers):
        import pandas as pd

        return pd.Series(permuted(numbers.to_numpy(), count, key))

    return slots(index)


def write_shards(sequences: DataFrame, path: str, *, key: int = 0, per_shard: int = PER_SHARD) -> None:
    """Write sequences to path/shard=N, each one file in slot order."""
    rows, count = numbered(sequences)
    shards = max(1, -(-count // per_shard))
    ordered = rows.withColumn("slot", slot_of(F.col("index"), count, key)).drop("index").withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    ordered.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot").write.options(**PACKED).partitionBy("shard").parquet(path)


def read_from(spark: SparkSession, path: str, slot: int = 0, *, per_shard: int = PER_SHARD) -> DataFrame:
    """The sequences from a slot on; earlier shards aren't opened."""
    return spark.read.schema(SHARD_COLUMNS).parquet(path).where((F.col("shard") >= slot // per_shard) & (F.col("slot") >= slot))


def training_order(docs: DataFrame, *, key: int = 2026, stride: int = STRIDE, per_shard: int = PER_SHARD, folder: str | None = None) -> DataFrame:
    """Write all texts as shards and return their sequences: shard, slot, place in the shard in bytes, document, piece, ids.

    A null or empty text is one sequence of end marks; repeated rows are written as often as they occur.
    """
    path = new_work_dir(docs.sparkSession, "training-order")
    sequences = stored(token_sequences(docs, stride, folder), "token-sequences", **PACKED)  # numbering reads them twice
    write_shards(sequences, path, key=key, per_shard=per_shard)
    place = (F.col("slot") % per_shard * (stride * ID.itemsize)).alias("offset")
    return read_from(docs.sparkSession, path, per_shard=per_shard).select("shard", "slot", place, "doc_id", "piece", "n_tokens", "tokens")
