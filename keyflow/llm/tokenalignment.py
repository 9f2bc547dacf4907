"""Which tokens of two tokenizers cover the same bytes of a text.

All tokens of both sides are intervals over the text's bytes.  Sorted by start,
they are coalesced: a group ends where the next start reaches the furthest end
so far, which is where tokens of both sides end together.  Within groups,
overlapping tokens are paired.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.bytepairs import byte_pairs
from keyflow.llm.graphs import stored
from keyflow.llm.texts import bounded, map_texts, restored

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Longer texts go to the piece tokenizer in parts of about so many characters, cut before a word.
PART = 1 << 15
#: Distinct pairs of ids that a task numbers before it starts anew.
NUMBERED = 1 << 20

_WORD_START = regex.compile(r"(?<=[^\s▁]) (?=[A-Za-z0-9])")


def _byte_of() -> dict[str, int]:
    """The byte behind each character of byte-level vocabularies: printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ranks_of(tokenizer: str) -> bytes:
    """Token and rank lines of a byte-level BPE tokenizer given as JSON, whose ids must follow the order of its merges."""
    described = json.loads(tokenizer)
    special = {t["content"] for t in described["added_tokens"]}
    ids = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in described["model"]["merges"]]
    at = [ids[t] for t in merged]
    if at != sorted(at):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    byte_of = _byte_of()
    return b"\n".join(base64.b64encode(bytes(map(byte_of.__getitem__, t))) + b" %d" % i for t, i in ids.items())


@dataclass
class Pieces:
    """A sentencepiece vocabulary and the bytes of each piece."""

    processor: sentencepiece.SentencePieceProcessor
    spelt: list[bytes]

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART:
            return self.processor.encode(text)
        ids, start = [], 0
        while start < len(text):  # no piece has a space after another character, and each part gets its first space back
            seam = _WORD_START.search(text, start + PART) if start + PART < len(text) else None
            ids += self.processor.encode(text[start : seam.start() if seam else len(text)])
            start = seam.end() if seam else len(text)
        return ids


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    spell = lambda i, piece: bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
    return Pieces(processor, [spell(i, processor.id_to_piece(i)) for i in range(processor.get_piece_size())])


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; intervals that overlap share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return groups


@dataclass
class Alignment:
    """Tokens of several texts on sides a and b: ids, groups, how many each text has, and pairs of tokens that overlap.

    Texts whose tokens do not spell them out on both sides have none.
    """

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    a_overlaps: np.ndarray
    b_overlaps: np.ndarray
    end_together: np.ndarray

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The first token of each group on either side, and the number of tokens as an end mark."""
        every = np.arange((self.a_groups[-1] if len(self.a_groups) else -1) + 2)
        return np.searchsorted(self.a_groups, every), np.searchsorted(self.b_groups, every)


def align(texts: list[str | None], ranks: bytes, model: bytes) -> Alignment:
    """Encode texts, each with a space before it, by both vocabularies and find out which tokens cover the same bytes."""
    left, right = byte_pairs(ranks), pieces(model)
    spell_left, spell_right = left.vocabulary.decode_tokens_bytes, right.spelt.__getitem__
    ids: tuple[list, list] = [], []
    sizes: tuple[list, list] = [], []
    counts = np.zeros((2, len(texts)), np.int64)
    for k, text in enumerate(texts):
        if not text:
            continue
        own = left.encode(" " + text), right.encode(text)
        spelt = spell_left(own[0]), list(map(spell_right, own[1]))
        if b"".join(spelt[0]) == b"".join(spelt[1]) == (" " + text).encode():
            for side in (0, 1):
                ids[side].append(np.array(own[side], np.int64))
                sizes[side].append(np.fromiter(map(len, spelt[side]), np.int64, len(own[side])))
                counts[side, k] = len(own[side])
    none = [np.zeros(0, np.int64)]
    a, b = (np.concatenate(x or none) for x in ids)
    a_ends, b_ends = (np.cumsum(np.concatenate(x or none)) for x in sizes)
    a_starts, b_starts = (np.concatenate(([0], x[:-1])) if len(x) else x for x in (a_ends, b_ends))
    groups = coalesced(np.concatenate((a_starts, b_starts)), np.concatenate((a_ends, b_ends)))
    low = np.searchsorted(b_ends, a_starts, "right")
    found = np.searchsorted(b_starts, a_ends, "left") - low
    i = np.repeat(np.arange(len(a)), found)
    j = np.arange(len(i)) - np.repeat(np.cumsum(found) - found - low, found)
    return Alignment(a, b, *counts, groups[: len(a)], groups[len(a) :], i, j, a_ends[i] == b_ends[j])


def sent_vocabularies(docs: DataFrame, folder: str | None) -> Broadcast:
    """Both vocabularies, some 2 MB, for all tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as left, open(os.path.join(folder, PIECES), "rb") as right:
        return docs.sparkSession.sparkContext.broadcast((ranks_of(left.read()), right.read()))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)


def aligned_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add each text's tokens on both sides and how they lie to each other.

    ``a_ids`` and ``b_ids`` hold the ids, ``groups`` the numbers of tokens a and
    b in each stretch that both sides cut alike, ``overlaps`` the places a and b
    of tokens that share bytes, and whether they end together.  A null or empty
    text has no tokens, nor has one that either side doesn't spell out exactly.
    """
    sent = sent_vocabularies(docs, folder)

    def work(texts: pa.Array) -> dict:
        x = align(texts.to_pylist(), *sent.value)
        a_first, b_first = (np.concatenate(([0], np.cumsum(c))) for c in (x.a_counts, x.b_counts))
        of_group, of_overlap = (np.searchsorted(a_first[1:], at, "right") for at in (x.groups()[0][:-1], x.a_overlaps))
        per_text = lambda of: np.bincount(of, minlength=len(texts))
        groups = pa.StructArray.from_arrays([pa.array(np.diff(g), pa.int32()) for g in x.groups()], ["a", "b"])
        overlaps = pa.StructArray.from_arrays([
            pa.array(x.a_overlaps - a_first[of_overlap], pa.int32()), pa.array(x.b_overlaps - b_first[of_overlap], pa.int32()),
            pa.array(x.end_together)], ["a", "b", "end_together"])
        return {"a": _lists(pa.array(x.a, pa.int32()), x.a_counts), "b": _lists(pa.array(x.b, pa.int32()), x.b_counts),
                "groups": _lists(groups, per_text(of_group)), "overlaps": _lists(overlaps, per_text(of_overlap))}

    fields = "a array<int>, b array<int>, groups array<struct<a:int,b:int>>, overlaps array<struct<a:int,b:int,end_together:boolean>>"
    names = {"a_ids": "a", "b_ids": "b", "groups": "groups", "overlaps": "overlaps"}
    kept = [c for c in docs.columns if c not in names]
    return restored(map_texts(docs, lambda: work, fields, keep=kept), kept, also={n: F.col(f"result.{c}") for n, c in names.items()})


# ---- digests of the groups, and how often ids are linked in all texts -------------------------------

_SEPARATORS = (",", "|", ";", "")


@lru_cache(maxsize=1)
def _decimals(largest: int) -> list[str]:
    return [f"{i}{s}" for i in range(largest) for s in _SEPARATORS]


def group_digests(x: Alignment) -> list[str]:
    """SHA-256 of each text's groups as ``a,a|b;a|b,b``; empty for a text without tokens."""
    a_first, b_first = x.groups()
    line = np.empty(len(x.a) + len(x.b), np.int64)
    after_a, after_b = np.zeros(len(x.a), np.int64), np.zeros(len(x.b), np.int64)
    after_a[a_first[1:] - 1], after_b[b_first[1:] - 1] = 1, 2
    last = np.cumsum(x.b_counts)[x.b_counts > 0] - 1
    after_b[last] = 3
    line[np.arange(len(x.a)) + b_first[x.a_groups]] = x.a * 4 + after_a
    line[np.arange(len(x.b)) + a_first[x.b_groups + 1]] = x.b * 4 + after_b
    spelt, out, start = _decimals(1 << 16).__getitem__, [], 0
    for n in (x.a_counts + x.b_counts).tolist():
        out.append(sha256("".join(map(spelt, line[start : start + n].tolist())).encode()).hexdigest() if n else "")
        start += n
    return out


class Numbers:
    """Numbers for the pairs that a task meets, in order of appearance, and how often each was met."""

    def __init__(self):
        self.pairs = np.zeros(0, np.int64)
        self.numbers = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def add(self, met: np.ndarray) -> np.ndarray:
        pairs, which, counts = np.unique(met, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.pairs, pairs)
        new = np.ones(len(pairs), bool)
        inside = at < len(self.pairs)
        new[inside] = self.pairs[at[inside]] != pairs[inside]
        numbers = np.empty(len(pairs), np.int64)
        numbers[~new] = self.numbers[at[~new]]
        fresh = np.flatnonzero(new)
        numbers[fresh[np.argsort(-counts[fresh], kind="stable")]] = len(self.pairs) + np.arange(len(fresh))
        self.pairs, self.numbers = np.insert(self.pairs, at[new], pairs[new]), np.insert(self.numbers, at[new], numbers[new])
        self.counts = np.concatenate((self.counts, np.zeros(len(fresh), np.int64)))
        self.counts[numbers] += counts
        return numbers[which]

    def listed(self) -> list[np.ndarray]:
        """The pairs by number, and their counts."""
        return [self.pairs[np.argsort(self.numbers)], self.counts]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers by byte position, compressed; most are small."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count).T.copy().view("<u4").ravel()


_TEXT = "struct<{id}, n_a:long, n_b:long, n_groups:long, n_links:long, groups_sha256:string>"


def alignment_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, how common its links are, and a digest of its groups.

    A link is a pair of tokens that end together.  ``n_best`` counts those
    whose pair of ids is the most frequent of its second id in all documents,
    ``count_sum`` adds up how frequent their pairs are.  Texts without tokens
    have zeros and an empty digest.  Rows without a doc_id and rows that repeat
    one are counted like others.

    Every task numbers the pairs that it meets.  Only these are shuffled and
    counted over all documents, not the links, of which there are as many as words.
    """
    sent = sent_vocabularies(docs, folder)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    of_text = _TEXT.format(id=f"doc_id:{rows.schema['doc_id'].dataType.simpleString()}")
    # `part` has one list of pairs and several blocks of texts, whose links are numbers of these pairs.
    schema = T._parse_datatype_string(f"part long, texts array<{of_text}>, links binary, pairs array<struct<pair:long,n:long>>")

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds, numbers = to_arrow_schema(schema), Numbers()
        part = TaskContext.get().partitionId() << 24

        def row(**values) -> pa.RecordBatch:
            as_list = lambda x, kind: pa.nulls(1, kind) if x is None else pa.ListArray.from_arrays([0, len(x[0])], pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(x, kind.value_type)], fields=list(kind.value_type)))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), as_list(values.get("texts"), kinds.field("texts").type),
                                               pa.array([values.get("links")], pa.binary()), as_list(values.get("pairs"), kinds.field("pairs").type)], schema=kinds)

        for batch in bounded(batches, 2 << 20):
            x = align(batch.column("text").to_pylist(), *sent.value)
            linked_a, linked_b = x.a_overlaps[x.end_together], x.b_overlaps[x.end_together]
            met, last = numbers.add(x.a[linked_a] << 32 | x.b[linked_b]), np.cumsum(x.a_counts)
            within = lambda tokens: np.diff(np.searchsorted(tokens, last), prepend=0)
            yield row(texts=[batch.column("doc_id"), x.a_counts, x.b_counts, within(x.groups()[0][:-1]), within(linked_a), group_digests(x)], links=_packed(met))
            if len(numbers.pairs) > NUMBERED:
                yield row(pairs=numbers.listed())
                part, numbers = part + 1, Numbers()
        yield row(pairs=numbers.listed())

    # Small row groups: a reader holds one at a time.
    aligned = stored(rows.mapInArrow(tokenised, schema), "aligned", **{"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "4", "parquet.block.size.row.check.max": "4"})
    met = aligned.where("pairs is not null").select("part", F.posexplode("pairs").alias("number", "met")).select("part", "number", "met.*")
    counts = met.groupBy("pair").agg(F.sum("n").alias("count"))
    second = F.expr("pair & 4294967295")
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    counts = counts.withColumn("second", second).join(F.broadcast(highest), "second").select(  # one row for each id of a vocabulary at most
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = met.join(counts, "pair").groupBy("part").agg(F.collect_list(F.struct("number", "count", "best")).alias("known"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                texts = batch.column("texts")[k].values
                links = texts.field("n_links").to_numpy()
                known = batch.column("known")[k].values
                count, best = np.zeros((2, 0 if known is None else len(known)), np.int64)
                if known is not None:
                    at = known.field("number").to_numpy()
                    count[at], best[at] = known.field("count").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
                met = _unpacked(batch.column("links")[k].as_py(), int(links.sum()))
                total = lambda of: np.diff(np.concatenate(([0], np.cumsum(of[met])))[np.cumsum(links)], prepend=0)
                yield pa.RecordBatch.from_arrays([*texts.flatten(), pa.array(total(best)), pa.array(total(count))],
                                                 [*(f.name for f in texts.type), "n_best", "count_sum"])

    fields = T.StructType([*T._parse_datatype_string(of_text), *T._parse_datatype_string("n_best long, count_sum long")])
    return aligned.where("texts is not null").select("part", "texts", "links").join(known, "part", "left").select("texts", "links", "known").mapInArrow(
        summed, fields).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
