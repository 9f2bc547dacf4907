"""Groups of near-duplicates, against all pairs compared by hand."""

import random
import re

import numpy as np
import pyarrow as pa

from keyflow.llm.graphs import components
from keyflow.llm.nearduplicates import near_duplicate_groups, shingle_sets, signatures, without_near_duplicates


def by_hand(docs):
    """doc_id to (set size, smallest doc_id reachable)."""
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_documents():
    """Invented texts: originals, copies with some words changed, exact copies and odd ones."""
    rng, docs = random.Random(7), []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 6, 9, 60, 200]))]
        docs += [" ".join(words)] * rng.choice([1, 1, 3])
        docs += [edited(rng, words, rng.randrange(1, max(2, len(words) // 20))) for _ in range(rng.choice([0, 2, 12]))]
    rng.shuffle(docs)
    return list(enumerate([*docs, None, "", " \n", "One", "one", "ONE two", "nul\0 byte", "nul  byte", "same five words right here", "same five words right here too"]))


def test_groups_equal_all_pairs_compared(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, `a` int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == by_hand(docs)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in got.items() if i == c)


def test_near_copies_inside_a_widely_shared_template(spark):
    """Made-up texts: all share a passage that alone doesn't link them, and pairs share a little more."""
    rng, docs = random.Random(11), []
    word = lambda: f"w{rng.randrange(10**9)}"
    template = [word() for _ in range(410)]
    for _ in range(150):
        more = [word() for _ in range(26)]
        docs += [" ".join(template + more + [word() for _ in range(64)]) for _ in range(2)]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    expected = by_hand(docs)
    assert len({c for _, c in expected.values()}) == 150
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == expected


def test_texts_put_together_from_the_same_few_passages(spark):
    """Made-up texts: each has 10 of 20 passages, so all share much, and some nearly everything."""
    rng = random.Random(5)
    passages = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(30)) for _ in range(20)]
    docs = [(i, " ".join(passages[k] for k in sorted(rng.sample(range(20), 10)))) for i in range(700)]
    docs += [(1000 + i, f"the same five words here {i}") for i in range(400)]
    expected = by_hand(docs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len({c for _, c in expected.values()}) < len(docs) and got == expected


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted(map(str, near_duplicate_groups(df).select("doc_id", "component_id", "kept").collect())) == sorted(
        map(str, [*spark.createDataFrame([(None, None, True), (3, 3, True), (3, 3, True), (4, 3, False)], "doc_id long, component_id long, kept boolean").collect()]))
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(8)
    for shared, own in ((90, 10), (9, 1), (600, 200)):
        same = 0
        for _ in range(60):
            pool = rng.integers(0, 1 << 52, shared + 2 * own).astype(np.uint64)
            a, b = pool[: shared + own], np.concatenate((pool[:shared], pool[shared + own :]))
            s = signatures(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]), 144)
            same += np.mean(s[0] == s[1])
        assert abs(same / 60 - shared / (shared + 2 * own)) < 0.05
    sets, begin = shingle_sets(pa.array(["a b c d e f", None, "a a a a a a a"]), 5)
    assert np.diff(begin).tolist() == [2, 0, 1] and len(sets) == 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(130, 129), (7, 7)]
    got = {r.node: r.to for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 131)}


def test_rarity_counts_every_text_wherever_it_lies(spark):
    from keyflow.llm.nearduplicates import by_rarest

    # Made-up texts, each in a partition of its own, that share their first 20 words.
    start = " ".join(f"common{j}" for j in range(20))
    texts = [(i, f"{start} " + " ".join(f"w{i}x{j}" for j in range(12))) for i in range(6)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 6), "doc_id long, text string")
    rare = [b for r in by_rarest(docs, docs.selectExpr("doc_id as id"), 5, 75).collect() for b in r.bands]
    assert len(rare) == len(set(rare)) == 6 * 8


def test_nothing_stays_with_the_driver_once_groups_are_found(spark, monkeypatch):
    import os

    made, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: made.append(broadcast(self, value)) or made[-1])
    # Made-up texts that share a passage, so that every step has something to do.
    rng = random.Random(13)
    shared = [f"w{rng.random()}" for _ in range(300)]
    docs = [(i, " ".join(shared + [f"w{rng.random()}" for _ in range(80)])) for i in range(60)]
    groups = near_duplicate_groups(spark.createDataFrame([*docs, (99, docs[0][1])], "doc_id long, text string"))
    assert made and not any(os.path.exists(b._path) for b in made)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: 0 if i == 99 else i for i in [*range(60), 99]}
