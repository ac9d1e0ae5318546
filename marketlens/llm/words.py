"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Words are hashed where they lie in the
Arrow buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

BLOCK_BYTES = 1 << 20
"""Texts are worked on in blocks of about this size, which bounds the arrays."""

_random = np.random.default_rng(20240611)
_BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[WHITE_SPACE] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(_PLACES, _BASE, dtype=np.uint64))
_ORDER = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Block:
    """Some consecutive texts of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """All words of a block.  ``bounds[i]:bounds[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[WHITE_SPACE] = 0x20


def plain_words(texts: pa.Array) -> pa.Array:
    """The words of each text with A-Z in small letters and one space between them."""
    found = [_plain_block(block) for block in text_blocks(texts)]
    return pa.concat_arrays(found) if found else pa.array([], pa.string())


def _plain_block(block: Block) -> pa.Array:
    data, offsets = _PLAIN[block.data], block.offsets
    inside = data != 0x20
    # Of each run of spaces the last one stays, if a word of the same text follows ...
    kept = inside.copy()
    kept[:-1] |= inside[1:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    kept[lasts] = inside[lasts]
    data, offsets = _only(data, offsets, np.flatnonzero(~kept))
    # ... and if one came before.
    firsts = offsets[:-1][np.diff(offsets) > 0]
    data, offsets = _only(data, offsets, firsts[data[firsts] == 0x20])
    return pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _only(data: np.ndarray, offsets: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts without the bytes at the places ``dropped``, which are in order."""
    if not len(dropped):
        return data, offsets
    return np.delete(data, dropped), offsets - np.searchsorted(dropped, offsets)


def find_words(block: Block, fold_case: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Locate and hash the words of a block; ``fold_case`` treats A-Z as a-z.

    ``separators`` marks the bytes between words and includes all white space."""
    data, offsets = block.data, block.offsets
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), bounds)
    data, inside = data[starts[0] :], inside[1 + starts[0] : -1]
    places = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts - starts[0], len(data))))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _POWERS[places & (_PLACES - 1)]
    if separators is not WHITE_SPACE:
        values *= inside
    return Words(starts, ends, mix(np.add.reduceat(values, starts - starts[0])), bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive word hashes, in order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += hashes[place : place + count] * _ORDER[place]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of one text, sorted; a shorter text is one shingle."""
    if 0 < len(hashes) < size:
        return mix(np.sum(hashes * _ORDER[: len(hashes)], keepdims=True) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, size))
