"""Byte-level BPE encoding and decoding of texts of any length, as a tree reduction.

A text is halved until its pieces are short, pieces are encoded, and neighbours
are joined upwards.  Joining encodes a window around the seam again.  The
window grows until it begins and ends where the split pattern starts a new
match whatever stands around it, so that no id outside it can change.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts, restored

#: How texts are split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Characters encoded at once.
LEAF = 8192

_LETTER = "A-Za-zÀ-ÖØ-öø-ɏА-яぁ-ゖァ-ヺ一-龥"
#: No match of SPLIT runs from a letter, digit or mark into white space, nor from a letter into a mark or digit.
_SEAM = regex.compile(rf"(?<=[{_LETTER}!-~])(?=[ \n])|(?<=[{_LETTER}])(?=[!-@\[-`{{-~])")


class BytePairs:
    """Encode and decode with the ranks of a vocabulary file."""

    def __init__(self, ranks: bytes, leaf: int = LEAF):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.vocabulary = tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={}, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
        self.leaf = leaf
        self.decimals = [str(i) for i in range(self.vocabulary.n_vocab)]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.vocabulary.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, right, self.encode(left), self.encode(right))

    def _join(self, left: str, right: str, left_ids: list[int], right_ids: list[int]) -> list[int]:
        width, begin, end = 32, None, None
        while begin is None or end is None:
            if begin is None:
                seam = _SEAM.search(left, max(1, len(left) - width), len(left) - 1)
                begin = seam.start() if seam else 0 if width >= len(left) else None
            if end is None:
                seam = _SEAM.search(right, 1, min(width, len(right)))
                end = seam.start() if seam else len(right) if width >= len(right) else None
            width *= 2
        before, after = left[begin:], right[:end]
        encode = self.vocabulary.encode_ordinary
        return left_ids[: len(left_ids) - len(encode(before))] + encode(before + after) + right_ids[len(encode(after)) :]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.vocabulary.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One encoder for each vocabulary and Python worker."""
    return BytePairs(ranks)


def sent_ranks(docs: DataFrame, folder: str | None):
    """The vocabulary file, under a megabyte, for all tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, folder: str | None = None, *, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add each text's token ids (null: no ids) as an array column, in place of one of that name."""
    ranks = sent_ranks(docs, folder)

    def start():
        encode = byte_pairs(ranks.value).encode
        return lambda texts: {"ids": [encode(t or "") for t in texts.to_pylist()]}

    kept = [c for c in docs.columns if c.lower() != to.lower()]
    return restored(map_texts(docs, start, "ids array<int>", text=text, keep=kept), kept, text, {to: F.col("result.ids")})


def decode_ids(rows: DataFrame, folder: str | None = None, *, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for (null: none)."""
    ranks = sent_ranks(rows, folder)

    def run(batches):
        decode = byte_pairs(ranks.value).decode
        for batch in batches:
            yield batch.append_column(to, pa.array([decode(x or []) for x in batch.column(ids).to_pylist()], pa.binary()))

    return rows.mapInArrow(run, rows.withColumn(to, F.lit(b"")).schema)


def encoding_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return the number of ids and digests of both.

    A null text counts as empty.  ids_sha256 is taken over the ids in decimal
    with a space between them, decoded_sha256 over the decoded bytes.
    """
    ranks = sent_ranks(docs, folder)

    def start():
        pairs = byte_pairs(ranks.value)

        def work(texts: pa.Array) -> dict:
            out = {"n": [], "ids": [], "decoded": []}
            for text in texts.to_pylist():
                ids = pairs.encode(text or "")
                out["n"].append(len(ids))
                out["ids"].append(sha256(" ".join(map(pairs.decimals.__getitem__, ids)).encode()).hexdigest())
                out["decoded"].append(sha256(pairs.decode(ids)).hexdigest())
            return out

        return work

    mapped = map_texts(docs, start, "n long, ids string, decoded string", keep=["doc_id"])
    return mapped.select(F.col("row.c0").alias("doc_id"), F.col("result.n").alias("n_tokens"),
                         F.col("result.ids").alias("ids_sha256"), F.col("result.decoded").alias("decoded_sha256"))
