"""Approximate nearest neighbours by cosine: a pruned graph for each shard of vectors, searched by every query.

Shards and query blocks have a bounded size.  Each shard becomes one row of an
index table, built by one task and reusable; a search joins query blocks with
shards and keeps the best of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.graphs import stored
from keyflow.llm.vectorgraph import BEAM, beam_search, build

#: Vectors in a shard and queries in a block, on average.
SHARD, BLOCK = 4096, 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, k: int, *, shard: int = SHARD) -> DataFrame:
    """Index vectors(id, vector): a row for each shard with its ids, vectors, graph and entries.

    Of equal vectors, the k + 1 smallest ids are kept: no search for k
    neighbours can return others.
    """
    same = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = vectors.where(usable(F.col("vector"))).withColumn("copy", same).where(F.col("copy") <= k + 1)
    distinct = first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct.withColumn("size", F.size("vector")), "vectors")
    shards = distinct.groupBy("size").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    tasks = shards.agg(F.sum("shards")).first()[0] or 1  # a graph takes long to build for its bytes: a task for each
    dealt = distinct.join(F.broadcast(shards), "size").withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def graph(group: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(group["vector"].to_numpy()).astype(np.float64)
        ids = np.full((len(group), k + 1), -1, np.int64)
        for row, copies in zip(ids, group["ids"]):
            row[: len(copies)] = copies
        edges, entries = build(_unit(own))
        packed = {"ids": ids, "vectors": own, "edges": edges.astype(np.int32), "entries": entries.astype(np.int32)}
        return pd.DataFrame([{"size": group["size"].iloc[0], "shard": group["shard"].iloc[0], "shards": group["shards"].iloc[0]} | {n: x.tobytes() for n, x in packed.items()}])

    return dealt.repartition(tasks, "size", "shard").groupBy("size", "shard").applyInPandas(
        graph, "size int, shard int, shards int, ids binary, vectors binary, edges binary, entries binary")


def search(index: DataFrame, queries: DataFrame, k: int, *, beam: int = BEAM, block: int = BLOCK) -> DataFrame:
    """The k nearest found for queries(id, vector), without the query's own row: query_id, rank, vec_id, score."""
    asked = queries.where(usable(F.col("vector"))).withColumn("size", F.size("vector"))
    blocks = max(1, -(-asked.count() // block))
    asked = asked.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list(F.col("vector").cast("array<double>"))).alias("asked"))
    shards = index.select("size", "shard")
    work = index.join(asked.join(shards, "size"), ["size", "shard"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64).reshape(-1, k + 1)
                own = np.frombuffer(row.vectors).reshape(len(ids), -1)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(ids), -1)
                names, to = np.asarray(row.query_ids, np.int64), np.asarray(row.asked, np.float64).reshape(-1, own.shape[1])
                found, _ = beam_search(_unit(own), edges, np.frombuffer(row.entries, np.int32), _unit(to), max(beam, k + 1))
                yield _nearest(names, to, found, ids, own, k)

    found = work.mapInPandas(find, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest(names: np.ndarray, to: np.ndarray, found: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
    """Exact cosines of what a search found, copies listed, the query itself left out."""
    length = lambda x: np.sqrt((x * x).sum(axis=-1))
    near = own[found]
    score = np.where(found >= 0, (near * to[:, None]).sum(axis=2) / (length(near) * length(to)[:, None]), -np.inf)
    score = np.repeat(score, ids.shape[1], axis=1)
    copies = np.where((found >= 0)[:, :, None], ids[found], -1).reshape(len(names), -1)
    score[(copies < 0) | (copies == names[:, None])] = -np.inf
    best = np.lexsort((copies, -score), axis=1)[:, :k]
    rows = pd.DataFrame({"query_id": np.repeat(names, best.shape[1]), "vec_id": np.take_along_axis(copies, best, axis=1).ravel(),
                         "score": np.take_along_axis(score, best, axis=1).ravel()})
    return rows[rows["score"] > -np.inf]


def neighbour_report(embeddings: DataFrame, *, k: int = 5, every: int = 50) -> DataFrame:
    """The k nearest rows to each row whose vec_id is divisible by `every`.

    Vectors that are null, zero or not finite take no part; vectors of
    different lengths are never compared.
    """
    vectors = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).dropDuplicates(["id"])
    index = stored(build_index(vectors, k), "vector-index")
    return search(index, vectors.where(F.col("id") % every == 0), k)
