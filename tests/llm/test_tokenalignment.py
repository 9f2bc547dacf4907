"""Groups and links of two tokenizers against the tokenizers' own libraries and plain loops."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from keyflow.llm import tokenalignment
from keyflow.llm.tokenalignment import BYTE_LEVEL, PIECES, aligned_tokens, alignment_report, coalesced

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up: scripts, runs of spaces, special tokens as text, characters that a side changes, one long text.
TEXTS = ["The cats' naïve plan, e.g. 12,345 steps!", "a", " ", "", None, "two  spaces\tand\n\nlines ", "日本語のテキスト and emoji 🙂🙂",
         "<|endoftext|> and <s> here</s>", "ﬁne ligature", "a ▁ mark", "The cats' naïve plan, e.g. 12,345 steps!", "x" * 3000,
         "Wörter über Wörter. " * 4000, "nul \0 byte", "the the the"]


def brute_force(texts):
    left = Tokenizer.from_file(os.path.join(FOLDER, BYTE_LEVEL))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECES))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    every = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(byte_of[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[1:-1], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode())
                 for i in right.encode(text) for p in [right.id_to_piece(i)]]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                while a:
                    own, sizes = ([], []), [0, 0]
                    while not own[0] or sizes[0] != sizes[1]:
                        side = int(sizes[0] > sizes[1])
                        i, t = (a, b)[side].pop(0)
                        own[side].append(i)
                        sizes[side] += len(t)
                    groups.append(own)
        every.append(groups)
    counts = Counter((a[-1], b[-1]) for groups in every for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    spelt = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in g),
             sum(counts[a[-1], b[-1]] for a, b in g), sha256(spelt(g).encode()).hexdigest() if g else "") for g in every]


def test_report_equals_plain_loops_over_the_libraries_own_tokens(spark, monkeypatch):
    monkeypatch.setattr(tokenalignment, "PART", 500)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, `part` string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment_report(docs).collect()}
    assert [got[i] for i in range(len(TEXTS))] == brute_force(TEXTS)
    assert got[0][0] > 0 and got[4] == (0, 0, 0, 0, 0, 0, "") == got[9]


def test_pairs_are_counted_over_all_parts_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(tokenalignment, "NUMBERED", 3)
    monkeypatch.setattr(tokenalignment, "bounded", lambda batches, _: (b.slice(i, 1) for b in batches for i in range(b.num_rows)))
    docs = spark.createDataFrame([(None, "one two three four"), (7, "one two"), (7, "one two"), (8, None)], "doc_id int, text string").coalesce(1)
    got = sorted((r.doc_id or 0, r.n_best, r.count_sum) for r in alignment_report(docs).collect())
    expected = brute_force(["one two three four", "one two", "one two", None])
    assert got == sorted((i, x[4], x[5]) for i, x in zip((0, 7, 7, 8), expected))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_report(docs).collect() == [] == aligned_tokens(docs).collect()


def test_groups_and_overlaps_of_texts(spark):
    docs = spark.createDataFrame([(1, "naïve plans", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, groups int")
    first, *rest = sorted(aligned_tokens(docs).collect(), key=lambda r: r.doc_id)
    assert sum(g.a for g in first.groups) == len(first.a_ids) and sum(g.b for g in first.groups) == len(first.b_ids)
    assert sum(o.end_together for o in first.overlaps) == len(first.groups)
    assert [(r.a_ids, r.groups, r.overlaps) for r in rest] == [([], [], [])] * 2


@pytest.mark.parametrize("seed", range(20))
def test_coalesced_groups_are_the_components_of_overlaps(seed):
    draw = np.random.default_rng(seed)
    starts = draw.integers(0, 60, 25)
    ends = starts + draw.integers(1, 6, 25)
    groups = coalesced(starts, ends)
    reach = {i: {i} for i in range(25)}
    for i in range(25):
        for j in range(25):
            if starts[i] < ends[j] and starts[j] < ends[i]:
                joined = reach[i] | reach[j]
                for k in joined:
                    reach[k] = joined
    assert all((groups[i] == groups[j]) == (j in reach[i]) for i in range(25) for j in range(25))
