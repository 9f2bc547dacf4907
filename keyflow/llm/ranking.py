"""The best matching texts for each query, by weighted terms.

Each task indexes its texts in shards and searches all queries in them.  The
short lists of a query are added up term at a time.  Their sums then act as one
more list, with a bound of its own, beside the long lists: documents are scored
at a time, and lists that together can't lift a document into the best are only
looked at where a document has made up for it.  What a task has found in its
earlier shards sets the least score for the next one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import bounded
from keyflow.llm.wordscan import fingerprints, scan

#: Text in one shard, in bytes.
SHARD_BYTES = 8 << 20
#: Query text sent to the tasks in one pass, in bytes.
PASS_BYTES = 4 << 20
#: A query's lists are short up to this share of a shard's documents, all together.
SHORT = 0.25
#: Documents scored at a time.
BLOCK = 2048


@dataclass
class Queries:
    """Terms of all queries (sorted fingerprints), and each query's terms and how often it repeats them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str]) -> Queries:
        words = scan(pa.array(texts, pa.large_string()))
        vocabulary, terms = np.unique(fingerprints(words), return_inverse=True)
        own = [np.unique(terms[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
        return cls(vocabulary, [t for t, _ in own], [n for _, n in own])


@dataclass
class Statistics:
    """Documents with terms, their terms with repeats, and for each query term the documents that hold it."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        rare = lambda df: math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))
        return np.array([rare(df) for df in self.holding.tolist()], np.int64)


def postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms, documents and occurrences, sorted by term and document, and the number of terms of each text."""
    words = scan(texts)
    prints = fingerprints(words)
    at = np.minimum(np.searchsorted(vocabulary, prints), max(0, len(vocabulary) - 1))
    known = vocabulary[at] == prints if len(vocabulary) else np.zeros(len(prints), bool)
    pairs, times = np.unique(at[known] * len(texts) + words.texts()[known], return_counts=True)
    return *np.divmod(pairs, max(1, len(texts))), times, words.counts()


class Shard:
    """Each query term's documents and what it adds to their scores."""

    def __init__(self, texts: pa.Array, queries: Queries, statistics: Statistics, weights: np.ndarray):
        term, self.document, times, counts = postings(texts, queries.vocabulary)
        normed = 25 + 75 * counts * statistics.documents // max(1, statistics.length)
        self.score = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * normed[self.document]))
        self.first = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))
        self.size = len(texts)

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the best k and all that tie with the last of them, if they score `least` or more."""
        sizes = self.first[terms + 1] - self.first[terms]
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        taken = int(np.searchsorted(np.cumsum(sizes[order]), SHORT * self.size, "right"))
        part = lambda i: slice(self.first[terms[i]], self.first[terms[i] + 1])
        lists = [(self.document[part(i)], self.score[part(i)] * times[i]) for i in order]
        if taken > 1:  # term at a time
            documents, at = np.unique(np.concatenate([d for d, _ in lists[:taken]]), return_inverse=True)
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, at, np.concatenate([s for _, s in lists[:taken]]))
            lists = [(documents, sums), *lists[taken:]]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds = np.array([s.max() for _, s in lists])
        by = np.argsort(bounds, kind="stable")
        lists, reach = [lists[i] for i in by], np.cumsum(bounds[by])
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start in range(0, self.size, BLOCK):  # documents at a time
            needed = int(np.searchsorted(reach, least))  # lists before this one can't reach `least` together
            if needed == len(lists):
                break
            total = np.zeros(min(BLOCK, self.size - start), np.int64)
            inside = lambda documents: slice(*np.searchsorted(documents, (start, start + BLOCK)))
            for documents, added in lists[needed:]:
                own = inside(documents)
                total[documents[own] - start] += added[own]
            left = np.flatnonzero(total)
            for i in range(needed - 1, -1, -1):
                left = left[total[left] + reach[i] >= least]
                documents, added = lists[i]
                at = np.searchsorted(documents, left + start)
                held = at < len(documents)
                held[held] = documents[at[held]] == left[held] + start
                total[left[held]] += added[at[held]]
            left = left[total[left] >= least]
            found.append(left + start)
            scores.append(total[left])
            if sum(map(len, scores)) >= k:
                every = np.concatenate(scores)
                least = max(least, int(np.partition(every, len(every) - k)[len(every) - k]))
        found, scores = np.concatenate(found), np.concatenate(scores)
        kept = scores >= least
        return found[kept], scores[kept]


def _counted(texts: DataFrame, vocabulary: np.ndarray) -> Statistics:
    """Statistics of all texts; the driver gets three numbers for each query term at most."""
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(sent.value), np.int64), 0, 0
        for batch in bounded(batches):
            term, _, _, counts = postings(batch.column("text"), sent.value)
            holding += np.bincount(term, minlength=len(holding))
            documents, length = documents + np.count_nonzero(counts), length + counts.sum()
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [-1, -2])), pa.array(np.append(holding[at], [documents, length]))], ["term", "n"])

    rows = texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counted = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist()))
    sent.destroy()
    return Statistics(counted.get(-1, 0), counted.get(-2, 0), np.array([counted.get(i, 0) for i in range(len(vocabulary))], np.int64))


def best_matches(docs: DataFrame, items: DataFrame, *, k: int = 10, pass_bytes: int = PASS_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The k documents of docs(doc_id, text) that score highest for each of items(item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters and digits, A to Z lower-cased.  A term counts
    the more, the fewer documents hold it and the more often this one does for
    its length; only scores above 0 are returned, and equal scores rank by
    ascending doc_id.  Null and wordless texts match nothing.  Documents
    without a doc_id take no part, and rows that repeat one are documents of
    their own.  Items are distinct pairs of id and text; a null id is one too.

    Items go to the tasks in parts of bounded size; more of them take more passes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    found = [_search(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i), k, shard_bytes) for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search(texts: DataFrame, items: DataFrame, k: int, shard_bytes: int) -> DataFrame:
    part = items.collect()
    queries = Queries.of([r.text for r in part])
    statistics = _counted(texts, queries.vocabulary)
    sent = texts.sparkSession.sparkContext.broadcast((queries, statistics, statistics.weights()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics, weights = sent.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.terms)
        for batch in bounded(batches, shard_bytes):
            shard, ids = Shard(batch.column("text"), queries, statistics, weights), batch.column("doc_id").to_numpy()
            for q, (terms, times) in enumerate(zip(queries.terms, queries.times)):
                before, scores = best[q]
                found, new = shard.search(terms, times, k, max(1, int(scores[-1])) if len(scores) == k else 1)
                if len(found):
                    every, scores = np.concatenate((before, ids[found])), np.concatenate((scores, new))
                    top = np.lexsort((every, -scores))[:k]
                    best[q] = every[top], scores[top]
        number = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(number), *(pa.array(np.concatenate([x[i] for x in best] or [none])) for i in (0, 1))], ["item", "doc_id", "score"])

    found = texts.mapInArrow(run, "item long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    # The best of shares first: with very many tasks, no item's finds meet in one place.
    shares = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(shares)).where(f"rank <= {k}")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(f"rank <= {k}")
    names = texts.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(part)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # one row for each item of the pass
