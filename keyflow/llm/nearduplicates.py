"""Groups of texts that share most of their word shingles, by MinHash.

One permutation hashing signs every distinct set of shingles; empty bins take
the value of a bin drawn by a fixed hash (optimal densification).  Equal bands
of a signature put sets in a bucket.  A large bucket links its members to a few
centres only, so candidates grow with the rows and not with the square of a
bucket.  Every candidate is confirmed on full sets.

A passage that many texts share fills large buckets with texts that aren't near
their centres, but may be near each other.  A large bucket is done once all its
members are in one group.  Others are split by further bands, since near sets
share many of them.  What is still undecided then is put in buckets by its
rarest shingles, of which near sets always have one in common.

All these tables grow with the documents, so joins merge them; none is
broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.graphs import components, stored
from keyflow.llm.texts import bounded, map_texts
from keyflow.llm.wordscan import UNSPACED, fingerprints, mix, scan, shingles

#: 36 bands of 4 bins: a pair with similarity 0.75 shares no band once in a million times.
BANDS, ROWS = 36, 4
#: Centres of a bucket, each the most central member of its share.
CENTRES = 3
#: Up to this size, a bucket's members are all compared with each other.
SMALL = 8
#: A bucket is split by each of so many next bands; pairs with similarity 0.75 share 11 of the 36 bands on average.
NEXT = 8
#: Counters for how common shingles are.
COUNTERS = 1 << 22
#: Numbers that a worker packs together for the driver.
BLOCK = 1 << 16
_ROW_BITS = 12
_SET_MASK = np.uint64((1 << (64 - _ROW_BITS)) - 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin."""
    words = scan(texts, UNSPACED)
    found, begin = shingles(fingerprints(words), words.first, width)
    out, sizes = [], []
    for first in range(0, len(texts), 1 << _ROW_BITS):  # the text's number goes above the shingle, so one sort does for all
        last = min(len(texts), first + (1 << _ROW_BITS))
        own = found[begin[first] : begin[last]] & _SET_MASK
        of = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(begin[first : last + 1]))
        keys = np.sort(own | (of << np.uint64(64 - _ROW_BITS)))
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
        out.append(keys & _SET_MASK)
        sizes.append(np.bincount((keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64), minlength=last - first))
    sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.concatenate(([0], np.cumsum(sizes)))


def signatures(sets: np.ndarray, begin: np.ndarray, bins: int) -> np.ndarray:
    """One row of `bins` minima for each set; sets without members stay at the largest value."""
    sizes, n = np.diff(begin), len(begin) - 1
    hashed = mix(sets)
    at = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n * bins, none)
    np.minimum.at(out, np.repeat(np.arange(n), sizes) * bins + at, mix(hashed))
    out = out.reshape(n, bins)
    dense = out.copy()
    row, col = np.nonzero((out == none) & (sizes > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        donors = (mix(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)).astype(np.int64)
        value = out[row, donors[col]]
        full = value != none
        dense[row[full], col[full]] = value[full]
        row, col = row[~full], col[~full]
    return dense


def _sign(width: int):
    def work(texts: pa.Array) -> dict:
        sets, begin = shingle_sets(texts, width)
        sizes = np.diff(begin)
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(m))) for m in (mix(sets + np.uint64(k)) for k in (1, 2))]
        a, b = ((s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums)
        minima = signatures(sets, begin, BANDS * ROWS).reshape(len(sizes), BANDS, ROWS)
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), minima.shape[:2])
        for k in range(ROWS):
            bands = mix(bands ^ minima[:, :, k])
        offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[sizes > 0].ravel().view(np.int64)))
        return {"n": sizes, "a": a, "b": b, "bands": lists}

    return lambda: work


def gathered(values: DataFrame, size: int, kind: type) -> np.ndarray:
    """values(at, value) as an array; the workers put its blocks together, so the driver receives no more than the array's own bytes."""
    def pack(rows: pa.Table) -> pa.Table:
        at, block = rows["at"].to_numpy(), np.zeros(min(size, BLOCK), kind)
        block[at % BLOCK] = rows["value"].to_numpy()
        return pa.table({"block": [int(at[0]) // BLOCK], "content": pa.array([block.tobytes()], pa.binary())})

    out = np.zeros(size, kind)
    blocks = values.groupBy(F.expr(f"at div {BLOCK}")).applyInArrow(pack, "block long, content binary").toArrow()
    for k, content in zip(blocks["block"].to_pylist(), blocks["content"]):
        own = np.frombuffer(content.as_buffer(), kind)
        out[k * BLOCK : k * BLOCK + len(own)] = own
    return out


@contextmanager
def sent(docs: DataFrame, value: object) -> Iterator[Broadcast]:
    """The value for all tasks.  Driver and executors drop it afterwards, so rows that need it have to be stored within."""
    shared = docs.sparkSession.sparkContext.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


class Members:
    """A set of ids as bits under a hash, of bounded size; it may take an id for a member, but never misses one."""

    LARGEST = 1 << 28

    def __init__(self, ids: DataFrame):
        count = ids.count()
        self.size = min(self.LARGEST, 1 << max(10, (16 * count).bit_length()))
        at = F.pmod(F.xxhash64("id"), F.lit(self.size))
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int")))
        self.words = gathered(ids.groupBy(F.shiftright(at, 6).alias("at")).agg(bits.alias("value")), self.size >> 6, np.int64)

    def has(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63)) & 1 != 0


def _as_members(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for ids, sets in found:
        yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "members"])


def sets_of(docs: DataFrame, wanted: Broadcast, width: int, work: Callable = _as_members, schema: str = "id long, members binary") -> DataFrame:
    """The shingle sets of documents whose id is one of the `Members` wanted, and of few others; `work` gets them as they are made, in the same Python worker.

    The ids go to the texts as bits, so no text is shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded(batches):
            batch = batch.filter(pa.array(wanted.value.has(batch.column("at").to_numpy())))
            sets, begin = shingle_sets(batch.column("text"), width)
            yield batch.column("id"), [sets[i:j] for i, j in zip(begin[:-1], begin[1:])]

    return rows.withColumn("at", F.pmod(F.xxhash64("id"), F.lit(wanted.value.size))).mapInArrow(lambda batches: work(found(batches)), schema)


def in_buckets(rows: DataFrame) -> DataFrame:
    """The rows(bucket, band, id, n, group) whose bucket holds members of several groups, with its size."""
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return stored(rows.join(shared.select("bucket", "size").hint("merge"), "bucket"), "buckets")


def candidates(members: DataFrame) -> DataFrame:
    """Pairs a < b of different groups whose sizes permit a link: all of a small bucket, members with centres of a large one."""
    few = members.where(f"size <= {SMALL}").groupBy("bucket").agg(F.collect_list(F.struct("id", "n", "group")).alias("m"))
    every = few.select(F.explode(F.expr("flatten(transform(m, x -> transform(filter(m, y -> y.id > x.id), y -> struct(x as x, y as y))))")).alias("p")).select(
        "p.x", "p.y")
    members = members.where(f"size > {SMALL}")
    # What lies in the largest buckets is nearest to what the others have in common.
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    ranked = members.join(central.hint("merge"), "id").withColumns({
        "order": F.col("weight") * (1 << 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20)),
        "share": F.pmod(F.xxhash64("bucket", "id"), F.lit(CENTRES))})
    pick = lambda what, k: F.max_by(F.when(F.col("share") == k, F.col(what)), F.when(F.col("share") == k, F.col("order")))
    centres = ranked.groupBy("bucket").agg(*[pick(c, k).alias(f"{c}{k}") for k in range(CENTRES) for c in ("id", "n", "group")])
    stars = members.join(centres.hint("merge"), "bucket").select(F.struct("id", "n", "group").alias("x"), F.explode(F.array(
        *[F.struct(*[F.col(f"{c}{k}").alias(c) for c in ("id", "n", "group")]) for k in range(CENTRES)])).alias("y"))
    return _pairs(every.union(stars))


def _pairs(found: DataFrame) -> DataFrame:
    found = found.where("x.group != y.group and 4 * least(x.n, y.n) >= 3 * greatest(x.n, y.n)")
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def regrouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the group of their id in groups(node, to); an id that is missing is a group of its own."""
    return rows.drop("group").join(groups.hint("merge"), F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("to", "id")).drop("node", "to")


def undecided(rows: DataFrame) -> DataFrame:
    """The rows(bucket, band, id, n, group) of large buckets whose members lie in several groups."""
    several = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high"))
    return rows.join(several.where(f"size > {SMALL} and low < high").select("bucket").hint("merge"), "bucket").select("bucket", "band", "id", "n", "group")


def split_by_bands(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Each bucket's members by the bucket and each of their next bands."""
    band = F.explode(F.sequence(F.col("band") + 1, F.col("band") + NEXT)).alias("next")
    of_band = F.get("bands", F.col("next") % BANDS)
    return members.select("*", band).join(signed.select("id", "bands").hint("merge"), "id").select(
        F.xxhash64("bucket", F.col("next") % BANDS, of_band).alias("bucket"), F.col("next").alias("band"), "id", "n", "group")


def by_rarest(docs: DataFrame, ids: DataFrame, width: int, percent: int) -> DataFrame:
    """The sets of ids(id) with so many of their rarest shingles that two near sets share one: id, n, bands.

    That holds for any order of shingles; rarity, counted on all these sets,
    keeps buckets small.
    """
    def count(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int32)
        for _, sets in found:
            for own in sets:
                np.add.at(seen, (mix(own) % np.uint64(COUNTERS)).astype(np.int64), 1)
        for first in range(0, COUNTERS, BLOCK):
            at = np.flatnonzero(seen[first : first + BLOCK]) + first
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at], pa.int64())], ["at", "seen"])

    def rarest(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for ids, sets in found:
            out = []
            for own in sets:
                hashed = mix(own)
                order = np.lexsort((hashed, common.value[(hashed % np.uint64(COUNTERS)).astype(np.int64)]))
                out.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(map(len, sets), pa.int64()), pa.array(out, pa.list_(pa.int64()))], ["id", "n", "bands"])

    with sent(docs, Members(ids)) as wanted:
        counts = sets_of(docs, wanted, width, count, "at long, seen long").groupBy("at").agg(F.sum("seen").alias("seen"))
        # Eight steps to a doubling tell rare from common, and fit in a byte.
        steps = counts.select("at", F.least(F.lit(255), F.floor(8 * F.log2("seen"))).cast("short").alias("value"))
        with sent(docs, gathered(steps, COUNTERS, np.uint8)) as common:
            found = sets_of(docs, wanted, width, rarest, "id long, n long, bands array<long>")
            return stored(found.join(ids.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "rarest")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets(id, members) have at least that similarity."""
    with_sets = pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")).hint("merge"), "a").join(
        sets.select(F.col("id").alias("b"), F.col("members").alias("y")).hint("merge"), "b").select("a", "b", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked: list[bool] = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                both = int(np.count_nonzero(x[np.minimum(at, len(x) - 1)] == y))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_sets.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, width: int = 5, percent: int = 75) -> DataFrame:
    """Per document: its number of shingles, its group's smallest doc_id, and whether it is that one.

    Texts are linked if their sets of `width`-word shingles have a similarity
    of `percent` or more; a text of fewer words is one shingle.  Null and
    wordless texts are linked with nothing.  Rows without doc_id take no part:
    they have no group and are kept.  Rows that repeat a doc_id share its fate.
    """
    signed = map_texts(docs, _sign(width), "n long, a long, b long, bands array<long>", keep=["doc_id"])
    signed = stored(signed.select(F.col("row.c0").cast("long").alias("id"), "result.*"), "signatures")
    classes = stored(signed.where("n > 0 and id is not null").groupBy("n", "a", "b").agg(F.min("id").alias("first")), "classes")
    firsts = signed.join(classes.select(F.col("first").alias("id")).hint("merge"), "id", "left_semi").dropDuplicates(["id"])

    def linked(pairs: DataFrame, groups: DataFrame | None) -> DataFrame:
        """The groups joined by what the pairs link."""
        pairs = stored(pairs, "candidates")
        with sent(docs, Members(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())) as wanted:
            links = stored(confirmed(pairs, sets_of(docs, wanted, width), percent), "links")
        return components(links if groups is None else links.union(groups))

    by_band = lambda rows: rows.select(F.posexplode("bands").alias("band", "bucket"), "id", "n", "group")
    members = in_buckets(by_band(firsts.withColumn("group", F.col("id"))))
    groups = linked(candidates(members), None)
    left = stored(undecided(by_band(regrouped(firsts, groups))), "undecided")
    if not left.isEmpty():
        members = in_buckets(split_by_bands(left, firsts))
        groups = linked(candidates(members), groups)
        left = stored(undecided(regrouped(members, groups)).select("id", "group").distinct(), "undecided")
        if not left.isEmpty():
            rare = by_rarest(docs, left.select("id"), width, percent).join(left.hint("merge"), "id")
            groups = linked(candidates(in_buckets(by_band(rare))), groups)
    reached = groups.select(F.col("node").alias("first"), F.col("to").alias("lowest"))
    grouped = classes.join(reached.hint("merge"), "first", "left").select("n", "a", "b", F.coalesce("lowest", "first").alias("group"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return signed.drop("bands").join(grouped.hint("merge"), ["n", "a", "b"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one of each group of near-duplicates."""
    removed = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("removed doc_id")).distinct()
    removed = removed.hint("merge")  # their number grows with the documents: never broadcast them
    return docs.join(removed, docs["doc_id"] == F.col("removed doc_id"), "left_anti")
