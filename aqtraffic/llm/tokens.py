"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer never joins what a space after a visible character parts. Texts are therefore
cut at such spaces; the library encodes every piece that is new to the task, and pieces met before are
looked up in bulk. The ids are the same as for the whole text, for a fraction of the work.

Pieces are told apart by a 64-bit hash and their length.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np

from .words import hash_ranges, spread

#: Places for known pieces, and the most ids that are remembered; they bound a task's memory.
SLOTS = 1 << 21
MOST_IDS = 1 << 23
#: Last bytes of visible one-byte characters.
_VISIBLE = np.isin(np.arange(256), np.arange(0x21, 0x7F))


def default_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin: at each text, and at spaces after a visible character.

    A character of two bytes counts as visible from U+00C0 on; after longer ones no cut is made,
    as some of them are white space.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        space = data[2:] == 0x20
        two_bytes = (data[:-2] >= 0xC3) & (data[:-2] < 0xE0) & (data[1:-1] >= 0x80)
        cut[2:] = space & (_VISIBLE[data[1:-1]] | two_bytes)
    if len(data) > 1:
        cut[1] = data[1] == 0x20 and _VISIBLE[data[0]]
    cut[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with one tokenizer file, remembering the pieces it has met."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(file)
        self.size = self.library.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.first, self.count, self.bytes = (np.zeros(SLOTS, np.int32) for _ in range(3))
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodes new pieces; where their ids begin and how many there are."""
        raw = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self.library.encode_batch_fast(raw, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        first, self_end = self.used + np.cumsum(count) - count, self.used + int(count.sum())
        if self_end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), self_end), np.uint32)])
        self.ids[self.used: self_end] = np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))
        self.used = self_end
        return first, count

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie one after the other in ``data``, and where each text's ids begin (and the last end)."""
        if self.used > MOST_IDS:
            self._forget()
        starts = piece_starts(data, bounds)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = hash_ranges(data, starts, ends)
        slots = (keys >> np.uint64(20)).astype(np.int64) % SLOTS
        first, count = self.first[slots].astype(np.int64), self.count[slots].astype(np.int64)
        new = np.flatnonzero((self.keys[slots] != keys) | (self.bytes[slots] != ends - starts))
        if len(new):
            _, one, same = np.unique(keys[new], return_index=True, return_inverse=True)
            at = new[one]
            firsts, counts = self._learn(data, starts[at], ends[at])
            first[new], count[new] = firsts[same], counts[same]
            self.keys[slots[at]], self.first[slots[at]] = keys[at], firsts
            self.count[slots[at]], self.bytes[slots[at]] = counts, (ends - starts)[at]
        totals = np.append(0, np.cumsum(count))
        return self.ids[spread(first, first + count)], totals[np.searchsorted(starts, bounds)]


@functools.lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """One encoder for each Python worker: later tasks find the pieces of earlier ones."""
    return Encoder(file)
