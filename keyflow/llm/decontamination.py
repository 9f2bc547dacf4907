"""Find training texts that repeat benchmark passages.

Each task indexes its share of the documents in FM-indexes of bounded size and
searches all benchmark phrases in them, so documents are read once and are
never shuffled.  The benchmark is sent to the tasks in parts of bounded size;
a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.fmindex import FMIndex
from keyflow.llm.graphs import stored
from keyflow.llm.texts import CHUNK_BYTES, map_texts, restored, unused
from keyflow.llm.wordscan import fingerprints, scan, utf8

#: Benchmark text sent to the tasks in one pass, in bytes.
PASS_BYTES = 16 << 20
#: Training text in one index, in bytes, at most.
SHARD_BYTES = 8 << 20

_FOUND = "n_words long, spans array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


def index_bytes(searched: int, most: int = SHARD_BYTES) -> int:
    """Training text for one index, in bytes, when so much benchmark text is searched in it.

    A search costs as much in a small index as in a large one, so a large
    benchmark takes large indexes; for a small one they would only take memory.
    """
    return min(most, max(CHUNK_BYTES, searched))


def phrases_of(texts: list[str], window: int) -> dict:
    """Windows of consecutive words (a shorter text is one window), as rows of word symbols."""
    words = scan(pa.array(texts, pa.large_string()))
    vocabulary, symbols = np.unique(fingerprints(words), return_inverse=True)
    counts = words.counts()
    runs = np.where(counts == 0, 0, np.maximum(counts - window + 1, 1))
    owner = np.repeat(np.arange(len(texts)), runs)
    begin = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs - words.first[:-1], runs)
    length = np.minimum(counts, window)[owner]
    at = begin[:, None] + length[:, None] - np.arange(window, 0, -1)
    rows = np.where(at >= begin[:, None], (symbols + 1)[np.maximum(at, 0)] if len(symbols) else 0, 0)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    by = np.argsort(which, kind="stable")
    return {"vocabulary": vocabulary, "rows": rows, "lengths": (rows > 0).sum(axis=1), "owners": owner[by],
            "first_owner": np.searchsorted(which[by], np.arange(len(rows) + 1))}


def search_texts(texts: pa.Array, phrases: dict, names: list[str | None]) -> dict:
    """Index texts and return for each its number of words, the repeated spans and the items found."""
    words = scan(texts)
    counts, of = words.counts(), words.texts()
    out = {"n_words": counts, "spans": [[] for _ in counts], "items": [[] for _ in counts]}
    vocabulary = phrases["vocabulary"]
    if not len(vocabulary) or not len(of):
        return out
    prints = fingerprints(words)
    symbols = np.searchsorted(vocabulary, prints)
    symbols[vocabulary[np.minimum(symbols, len(vocabulary) - 1)] != prints] = -1
    # Words that no phrase has, and the ends of texts, are separators; a run of them is one.
    line = np.zeros(len(of) + len(counts), np.int64)
    line[np.arange(len(of)) + of] = symbols + 1
    kept = np.flatnonzero((line != 0) | np.concatenate(([True], line[:-1] != 0)))
    index = FMIndex(line[kept], len(vocabulary))
    low, high = index.find(phrases["rows"], phrases["lengths"])
    found = high - low
    which = np.repeat(np.arange(len(found)), found)
    if not len(which):
        return out
    at = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(found) - found - low, found))
    # Mark the words inside any occurrence, and list the items by text.
    cover = np.zeros(len(kept) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases["lengths"][which], -1)
    place = kept[np.flatnonzero(np.cumsum(cover)[:-1])]
    last_of = words.first[1:] + np.arange(1, len(counts) + 1)
    text = np.searchsorted(last_of, place, side="right")
    hit = place - text
    new = np.flatnonzero(np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(text) != 0))))
    raw, offsets = utf8(texts)
    for d, a, b in zip(text[new].tolist(), hit[new].tolist(), hit[np.append(new[1:], len(hit)) - 1].tolist()):
        start = _characters(raw[offsets[d] : words.starts[a]])
        end = start + _characters(raw[words.starts[a] : words.ends[b]])
        out["spans"][d].append({"first": a - int(words.first[d]), "last": b - int(words.first[d]), "start": start, "end": end})
    pairs = np.unique(np.stack((np.searchsorted(last_of, kept[at], side="right"), which)), axis=1)
    items: dict[int, set] = {}
    for d, w in pairs.T.tolist():
        owners = phrases["owners"][phrases["first_owner"][w] : phrases["first_owner"][w + 1]]
        items.setdefault(d, set()).update(owners.tolist())
    for d, found_items in items.items():
        out["items"][d] = sorted({names[i] for i in found_items if names[i] is not None})
    return out


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def merged(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch joined."""
    touching = lambda last, s: last["last"] + 1 >= s["first"]
    joined = lambda last, s: F.struct(last["first"].alias("first"), F.greatest(last["last"], s["last"]).alias("last"),
                                      last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
    put = lambda done, s: F.when((F.size(done) > 0) & touching(F.element_at(done, -1), s),
                                 F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined(F.element_at(done, -1), s)))
                                 ).otherwise(F.concat(done, F.array(s)))
    empty = F.filter(spans, lambda s: F.lit(False))
    return F.when(F.size(spans) < 2, spans).otherwise(F.aggregate(F.array_sort(spans), empty, put))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = 13, keep: list[str] | None = None,
                  pass_bytes: int = PASS_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Search every text for runs of `window` words of benchmark(item_id, text).

    Returns ``row`` and ``text`` as `texts.map_texts` does, and ``n_words``,
    ``n_hit`` (words inside an occurrence), ``spans`` to remove (word numbers
    first to last, characters start to end) and ``items`` found.  A null or
    wordless text has no words, spans or items.  Null and wordless items match
    nothing, an item without an id marks words but is not listed, and repeated
    items count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    columns, out, found = keep or docs.columns, docs, []
    text_too = [*columns] if "text" in columns else [*columns, "text"]
    name_of = [unused(docs, f"found {k}") for k in range(passes)]
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        sent = spark.sparkContext.broadcast((phrases_of([r.text for r in part], window), [r.item_id for r in part]))
        last = k == passes - 1
        names = name_of[:k]
        held = [*(columns if last else text_too), *names]
        mapped = map_texts(out, lambda sent=sent: lambda texts: search_texts(texts, *sent.value), _FOUND, keep=held,
                           max_bytes=index_bytes(size // passes, shard_bytes))
        if last:
            found = [F.col(f"row.c{held.index(n)}") for n in names] + [F.col("result")]
            out = mapped
        else:
            # Stored, so that no task runs several passes at once.
            out = stored(restored(mapped, held, also={name_of[k]: F.col("result")}), "passages")
    spans = merged(F.concat(*[f["spans"] for f in found]) if len(found) > 1 else found[0]["spans"])
    items_found = F.array_distinct(F.concat(*[f["items"] for f in found])) if len(found) > 1 else found[0]["items"]
    return (out.withColumns({"n_words": F.col("result.n_words"), "spans": spans, "items": items_found}).drop("result")
            .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)))


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one in `share` words repeats the benchmark."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, repeated words, benchmark items found and whether it is contaminated."""
    return find_passages(docs, benchmark, keep=["doc_id"]).select(
        F.col("row.c0").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), F.transform("spans", lambda s: F.struct(s["start"], s["end"])).alias("spans"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that are not contaminated."""
    found = find_passages(docs, benchmark)
    return restored(found.where(~is_contaminated()), docs.columns)
