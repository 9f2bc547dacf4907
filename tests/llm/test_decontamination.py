"""Benchmark passages found by index, against a search word by word."""

import random
import re

import numpy as np
import pytest

from keyflow.llm.decontamination import contamination_report, find_passages, without_contaminated
from keyflow.llm.fmindex import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == w[k : k + size]:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(own), len(hit), found - {None}


def test_suffixes_are_sorted_whatever_repeats():
    rng = np.random.default_rng(1)
    for symbols in [rng.integers(0, 3, 300), np.zeros(50, int), np.tile([1, 2, 0], 40), np.array([5]), rng.integers(0, 9000, 500)]:
        t = symbols.tolist()
        assert suffix_order(symbols).tolist() == sorted(range(len(t)), key=lambda i: t[i:])


def test_index_finds_and_locates_every_occurrence():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(0, 4, 700), 0)
    index = FMIndex(text, 3)
    for size in (1, 2, 5):
        phrase = rng.integers(1, 4, (1, size))
        (low,), (high,) = index.find(phrase, np.array([size]))
        expected = [i for i in range(len(text)) if text[i : i + size].tolist() == phrase[0].tolist()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents over few words, so that passages repeat by chance and on purpose."""
    rng = random.Random(3)
    vocabulary = ["a", "B", "été", "d4", "中文", "x" * 70, "x" * 69 + "y"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(1, say(30)), (2, say(13)), (10, "Only  THREE words"), (4, ""), (5, None), (None, say(15)), (2, say(14))]
    docs = [(i, say(rng.randrange(80))) for i in range(40)]
    docs += [(100, "x " + items[0][1] + say(5)), (101, items[1][1]), (102, None), (103, ""), (104, "only-three WORDS"), (105, "... !"),
             (106, say(3000) + items[5][1]), (107, items[1][1]), (None, items[1][1])]
    return docs, items


def test_report_equals_search_by_hand(spark, tables):
    docs, items = tables
    d = spark.createDataFrame([(*r, "extra") for r in docs], "doc_id long, text string, `found 0` string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for rows in (contamination_report(d, b).collect(), contamination_report(d.repartition(5), b).collect()):
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows}
        for doc, text in docs:
            n, hit, found = by_hand(text, items)
            assert got[doc] == (n, hit, len(found), hit > 0 and 20 * hit >= n), doc


def test_several_passes_and_small_shards_change_nothing(spark, tables):
    docs, items = tables
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    pick = lambda df: sorted((str(r.row.c0), r.n_words, r.n_hit, sorted(r["items"]), r.spans) for r in df.collect())
    assert pick(find_passages(d, b, keep=["doc_id"])) == pick(find_passages(d, b, keep=["doc_id"], pass_bytes=60, shard_bytes=500))


def test_spans_cut_the_passage_out_and_clean_rows_stay_as_they_are(spark):
    passage = " ".join(f"wörd{i}" for i in range(13))
    d = spark.createDataFrame([(1, f"Vör. {passage}! after", 7), (2, "clean text", 8), (3, None, 9)], "doc_id long, text string, `row` int")
    b = spark.createDataFrame([(1, passage)], "item_id long, text string")
    (row,) = contamination_report(d, b).where("doc_id = 1").collect()
    (span,) = row.spans
    assert f"Vör. {passage}! after"[span.start : span.end] == passage
    kept = without_contaminated(d, b)
    assert kept.columns == d.columns and sorted(map(tuple, kept.collect())) == [(2, "clean text", 8), (3, None, 9)]


def test_empty_tables(spark):
    d, b = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(d, b).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert contamination_report(one, b).first().n_hit == 0


def test_a_small_benchmark_takes_little_memory():
    import tracemalloc

    import pyarrow as pa

    from keyflow.llm.decontamination import index_bytes, phrases_of, search_texts
    from keyflow.llm.texts import bounded

    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 500, 2000)) for _ in range(800)]
    phrases, batch = phrases_of(texts[:2], 13), pa.record_batch({"text": texts})
    tracemalloc.start()
    found = [n for part in bounded([batch], index_bytes(20_000)) for n in search_texts(part.column("text"), phrases, ["1", "2"])["items"]]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [i for i, items in enumerate(found) if items] == [0, 1] and peak < 60 << 20
    assert index_bytes(16 << 20) == 8 << 20
