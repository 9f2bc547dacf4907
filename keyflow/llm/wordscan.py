"""Words of many texts at once, found and fingerprinted with array operations.

Texts stay UTF-8 bytes.  A word is a run of word bytes; A to Z are lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and everything beyond ASCII make words; other bytes map to 0.
ALPHANUMERIC = np.where(((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128), _LOWER, 0).astype(np.uint8)
#: Everything but ASCII white space makes words.  NUL is a word byte here, so it maps to a byte that UTF-8 never uses.
UNSPACED = np.where((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)), 0, np.where(_BYTES == 0, 255, _LOWER)).astype(np.uint8)

_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LONG = 64


@dataclass
class Words:
    """Words of texts in order: byte spans in data, and the first word of each text (with an end mark)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each (null: empty)."""
    kept = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = kept.buffers()
    offsets = np.frombuffer(offsets, np.int64)[kept.offset : kept.offset + len(kept) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, table: np.ndarray = ALPHANUMERIC) -> Words:
    """The words of texts under a byte table (0: not part of a word)."""
    raw, offsets = utf8(texts)
    data = np.zeros(len(raw) + 8, np.uint8)  # room to read eight bytes anywhere
    np.take(table, raw, out=data[: len(raw)])
    inside = data[: len(raw) + 1] != 0
    edges = offsets[offsets < len(raw)]
    before = np.concatenate(([False], inside[:-1]))
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(value: np.ndarray) -> np.ndarray:
    value = value * _M1
    value ^= value >> np.uint64(32)
    value *= _M2
    value ^= value >> np.uint64(29)
    return value


def fingerprints(words: Words) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    size = words.ends - words.starts
    blocks = np.ndarray((len(words.data) - 7,), "<u8", words.data, 0, (1,))
    out = mix(blocks[words.starts] & _MASKS[np.minimum(size, 8)])
    left = np.flatnonzero(size > 8)
    for at in range(8, _LONG, 8):
        if not len(left):
            break
        out[left] = mix(out[left] ^ (blocks[words.starts[left] + at] & _MASKS[np.minimum(size[left] - at, 8)]) + _M2)
        left = left[size[left] > at + 8]
    for i in left:
        out[i] = int.from_bytes(blake2b(words.data[words.starts[i] : words.ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def shingles(prints: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's runs of width words (all words, if fewer), and where each text's begin."""
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    out = mix(length.astype(np.uint64))
    padded = np.concatenate((prints, np.zeros(width, np.uint64)))
    for k in range(width):
        step = mix(out ^ padded[at + k])
        out = step if (length > k).all() else np.where(length > k, step, out)
    return out, begin
