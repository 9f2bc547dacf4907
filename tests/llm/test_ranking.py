"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import ranking
from keyflow.llm.ranking import best_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, k=10):
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    held = [(i, Counter(t)) for i, text in docs if i is not None and (t := terms(text))]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in set(items):
        scores = []
        for i, own in held:
            m = 25 + 75 * sum(own.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if t in own)
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item int, score int").repartition(3)
    return {tuple(r) for r in best_matches(docs, spark.createDataFrame(items, "item_id long, text string"), **options).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_search_equals_scoring_everything(spark, monkeypatch, seed):
    monkeypatch.setattr(ranking, "BLOCK", 16)
    draw = np.random.default_rng(seed)
    # Made-up texts: a few very common words, many rare ones, whole texts repeated.
    word = lambda: f"W{int(draw.pareto(0.7) * 3) % 300}"
    docs = [(i, " ".join(word() for _ in range(draw.integers(0, 40)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]
    items = [(i, ", ".join(word().lower() for _ in range(draw.integers(1, 25)))) for i in range(30)]
    assert found(spark, docs, items, shard_bytes=4000, pass_bytes=1500) == brute_force(docs, items)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "!?"), (None, "apple pie"), (4, "apple pie"), (5, "Apple PIE, apple"), (6, "É é 東京 9" + " pie" * 30_000), (7, "apple"), (7, "apple")]
    items = [(1, "apple"), (1, "apple"), (2, None), (3, "..."), (4, "É 東京"), (None, "pie"), (5, "apple apple pie")]
    got = found(spark, docs, items)
    assert got == brute_force(docs, [i for i in items if i[1]])
    assert {r[2] for r in got if r[0] == 4} == {6} and not {r for r in got if r[0] in (2, 3)}


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == set() == found(spark, [(1, "a")], [])
