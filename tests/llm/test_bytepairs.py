"""Encoding by parts equals encoding at once; decoding returns the text."""

import os
import random
from hashlib import sha256

import pytest

from keyflow.llm.bytepairs import VOCABULARY, BytePairs, decode_ids, encode_texts, encoding_report

PIECES = ["a", "The", " ", "  ", "\n", "\n\n", "'", "'re", "'ll", "!", "?!", "7", "2026", "été", "ß", "中文", "。", "🙂", "\t", " ", "x" * 30, "don't", "×"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def test_any_cut_gives_the_ids_of_the_whole_text(ranks):
    rng, small = random.Random(5), BytePairs(ranks, leaf=3)
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(40)))
        ids = small.encode(text)
        assert ids == small.vocabulary.encode_ordinary(text), repr(text)
        assert small.decode(ids) == text.encode()


def test_report_round_trips_odd_texts(spark, ranks):
    texts = [None, "", " ", "plain words", "<|endoftext|>", "中" * 30_000, "words and more " * 20_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = BytePairs(ranks).vocabulary
    for row in encoding_report(docs).collect():
        ids = whole.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert encoding_report(docs.limit(0)).count() == 0


def test_ids_and_bytes_are_added_to_any_columns(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "y")], "row int, text string, `ids` string")
    back = decode_ids(encode_texts(docs)).orderBy("row").collect()
    assert [bytes(r.decoded) for r in back] == [b"some text", b""] and [r.ids for r in back] == ["x", "y"]
