"""Subword ids of many texts with a byte-level BPE vocabulary.

In such a vocabulary a single space before a visible character always begins
a new piece, so a text's ids are those of its space-separated parts in a row.
Corpora repeat their words: each different part of a block of texts is looked
up once, and only parts that the process has not met are merged from bytes.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from marketlens.llm.words import WHITE_SPACE, find_words, text_blocks

VOCABULARY_FILE = "byte_bpe_50k.json"
KNOWN_PARTS = 1_500_000
"""Parts remembered per process, about 50 MB; beyond it the memory starts anew."""

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[0x20] = True


class SubwordEncoder:
    """Encodes texts to arrays of ids below 65,536, as the vocabulary's own encoder does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        pieces = [self._tokenizer.id_to_token(number) or "" for number in range(self._tokenizer.get_vocab_size())]
        self.after_space = np.array([piece.startswith("Ġ") for piece in pieces])
        """Whether a token begins with a space."""
        self.blank = np.array([len(piece) > 0 and piece != "Ġ" and not piece.strip("ĠĉĊċČč") for piece in pieces])
        """Whether a token is white space only, other than one space."""
        self.end = self._tokenizer.token_to_id("<|endoftext|>")
        self._forget()

    def _forget(self) -> None:
        # Hashes in ascending order, and the number of each part among ``_begins``.
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)
        self._begins = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint16)

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of one text."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint16)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Remember the ids of parts, each after a space.  They are encoded as one text,
        in which every part begins at the only token of it that holds a space."""
        texts = [" " + " ".join(parts[first : first + 500]) for first in range(0, len(parts), 500)]
        ids = [np.array(found.ids, np.uint16) for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        places = np.searchsorted(self._hashes, hashes)
        self._numbers = np.insert(self._numbers, places, np.arange(len(self._numbers), len(self._numbers) + len(hashes)))
        self._hashes = np.insert(self._hashes, places, hashes)
        self._begins = np.concatenate([self._begins, len(self._ids) + np.append(np.flatnonzero(self.after_space[ids])[1:], len(ids))])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a string column; a null has none."""
        out: list[np.ndarray] = []
        for block in text_blocks(texts, BLOCK_BYTES):
            out += self._encode_block(block)
        return out

    def _encode_block(self, block) -> list[np.ndarray]:
        data, offsets = block.data, block.offsets
        parts = find_words(block, separators=SPACE)
        before = np.concatenate([[0], np.cumsum(SPACE[data])])
        # White space after a space, or a space at the end, joins other pieces, and the
        # first part has no space before it: such texts and parts are encoded as they are.
        texts = np.arange(len(block))
        odd = np.diff(before[offsets]) != np.maximum(parts.counts - 1, 0)
        owners = np.repeat(texts, parts.counts)
        first_bytes = data[parts.starts]
        odd[owners[WHITE_SPACE[first_bytes] | (first_bytes >= 0xC2) & self._odd_space(data, parts.starts)]] = True
        odd |= (parts.counts > 0) & SPACE[data[np.minimum(offsets[:-1], max(len(data) - 1, 0))]] if len(data) else False
        inner = ~odd[owners]
        inner[parts.bounds[:-1][parts.counts > 0]] = False
        chosen = np.flatnonzero(inner)
        hashes, firsts, numbers = np.unique(parts.hashes[chosen], return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > KNOWN_PARTS:
            self._forget()
        fresh = np.flatnonzero(np.searchsorted(self._hashes, hashes) == np.searchsorted(self._hashes, hashes, side="right"))
        raw = data.tobytes()
        cut = lambda place: raw[parts.starts[place] : parts.ends[place]].decode()
        if len(fresh):
            self._learn(hashes[fresh], [cut(place) for place in chosen[firsts[fresh]].tolist()])
        places = self._numbers[np.searchsorted(self._hashes, hashes)][numbers]
        lengths = self._begins[places + 1] - self._begins[places]
        ends = np.cumsum(lengths)
        ids = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._begins[places] - ends + lengths, lengths)]
        borders = np.concatenate([[0], ends])[np.searchsorted(chosen, parts.bounds)]
        out = []
        for text in texts.tolist():
            if odd[text]:
                out.append(self.encode_text(raw[offsets[text] : offsets[text + 1]].decode()))
            elif parts.bounds[text] == parts.bounds[text + 1]:
                out.append(np.zeros(0, np.uint16))
            else:
                out.append(np.concatenate([self.encode_text(cut(parts.bounds[text])), ids[borders[text] : borders[text + 1]]]))
        return out

    @staticmethod
    def _odd_space(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether a character that may be white space beyond ASCII begins at ``starts``."""
        return np.isin(data[starts], [0xC2, 0xE1, 0xE2, 0xE3])


_encoders: dict[str, SubwordEncoder] = {}


def subword_encoder(path: str | None = None) -> SubwordEncoder:
    """The process's encoder for a vocabulary file; by default ``VOCABULARY_FILE`` in
    the folder that ``TOKENIZER_DIR`` names on that machine."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    return _encoders[path]
