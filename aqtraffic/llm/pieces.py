"""SentencePiece encoding and decoding of whole texts, by suffix arrays.

The text of a batch falls into units: a run of spaces and what follows up to the next space. No piece
reaches over the start of a unit, so every distinct unit is encoded once. For that, the new units are
put into one string and its suffixes are sorted; a binary search for each piece of the vocabulary gives
the range of suffixes that begin with it, which are all its occurrences. These are edges from one
position to another. Sorted by where they end, they are relaxed from left to right.

The models served here merge pairs by priority (byte-pair encoding) instead of adding up scores. A
sequence of pieces is what merging yields exactly if any two neighbours stay apart when merged on their
own. So an edge is accepted if its piece stays apart from the one before it, and each position has one
accepted edge at most. Characters without a piece become the pieces of their bytes.

Defined cases: null and empty texts have no pieces; units of several spaces or over ``LONG`` characters
are merged directly; a null id is kept; rows sharing an id are encoded each.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import id_and_text, id_back, read
from .words import blocks, hash_ranges, spread

SPACE = "▁"
LONG = 128
SLOTS = 1 << 21
MOST_IDS = 1 << 24
#: Codes of characters in sort keys: 0 ends a unit, ``OTHER`` has no piece, ``LAST`` is above all.
OTHER, LAST = 0xFFFE, 0xFFFF
NEVER = 1 << 40


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def suffix_keys(codes: np.ndarray) -> np.ndarray:
    """For each position the next 16 codes as four 64-bit numbers."""
    padded = np.concatenate([codes, np.zeros(16, np.uint64)]).astype(np.uint64)
    four = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
    n = len(codes)
    return np.stack([four[k: k + n] for k in (0, 4, 8, 12)])


def first_not_below(keys: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each column of ``wanted`` the place in the sorted suffixes of the first that is not below it."""
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = keys[:, order[np.minimum(middle, len(order) - 1)]]
        below = np.zeros(len(middle), bool)
        for a, b in zip(found[::-1], wanted[::-1]):
            below = (a < b) | (a == b) & below
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


class Pieces:
    """One model file, its vocabulary prepared for matching, and the units met so far."""

    def __init__(self, file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=file)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.id_of = {self.text[i]: i for i in plain}
        self.priority = {i: -model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        of_byte = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.bytes_of = [of_byte.get(i, self.text[i].encode() if i in self.priority else b"") for i in range(size)]
        self.byte_table = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.byte_ends = np.append(0, np.cumsum([len(b) for b in self.bytes_of]))
        self._prepare(plain, size)
        self._forget()

    def merge(self, text: str) -> tuple[list[int], tuple[str, str] | None]:
        """Ids of a text by merging the best pair again and again, and the two parts of the last merge."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str, str]] = []

        def offer(k: int) -> None:
            if 0 <= k and after[k] < len(text) and (i := self.id_of.get(parts[k] + parts[after[k]])) is not None:
                heapq.heappush(queue, (self.priority[i], k, parts[k], parts[after[k]]))

        for k in range(len(text) - 1):
            offer(k)
        last = None
        while queue:
            _, k, a, b = heapq.heappop(queue)
            if parts[k] != a or after[k] >= len(text) or parts[after[k]] != b:
                continue
            last, gone = (a, b), after[k]
            parts[k], parts[gone], after[k] = a + b, "", after[gone]
            if after[k] < len(text):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        ids = [[self.id_of[p]] if p in self.id_of else [self.byte_ids[b] for b in p.encode()] for p in parts if p]
        return list(chain.from_iterable(ids)), last

    def _prepare(self, plain: list[int], size: int) -> None:
        """Which pieces merging can yield, what they were merged from, and which pairs merge."""
        # one more place than ids: a character without a piece, which never merges
        self.time, self.left, self.right = np.full(size + 1, -1.0), np.full(size + 1, -1), np.full(size + 1, -1)
        usable = []
        for i in plain:
            text = self.text[i]
            ids, last = self.merge(text)
            if ids == [i] and SPACE not in text[1:]:
                usable.append(i)
                if last:
                    self.time[i], self.left[i], self.right[i] = self.priority[i], self.id_of[last[0]], self.id_of[last[1]]
        pairs = {(self.id_of[t[:k]] * (size + 1) + self.id_of[t[k:]]): self.priority[i] for i in plain for t in [self.text[i]] for k in range(1, len(t)) if t[:k] in self.id_of and t[k:] in self.id_of}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_times = np.array([pairs[k] for k in self.pair_keys.tolist()])
        letters = sorted({c for i in usable for c in self.text[i]})
        self.codes = np.full(0x110000, OTHER, np.uint16)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(0x110000, size, np.int32)
        for i in usable:
            if len(self.text[i]) == 1:
                self.single[ord(self.text[i])] = i
        self.longer = np.array([i for i in usable if len(self.text[i]) > 1])
        self.lengths = np.array([len(self.text[i]) for i in self.longer])
        coded = np.zeros((len(self.longer), 16), np.uint64)
        for row, i in enumerate(self.longer):
            coded[row, : self.lengths[row]] = self.codes[[ord(c) for c in self.text[i]]]
        above = np.where(np.arange(16) < self.lengths[:, None], coded, LAST)
        self.lowest, self.highest = (np.stack([c[:, k] << np.uint64(48) | c[:, k + 1] << np.uint64(32) | c[:, k + 2] << np.uint64(16) | c[:, k + 3] for k in (0, 4, 8, 12)]) for c in (coded, above))
        self.pair_seen, self.pair_apart = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, bool)

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.first, self.count, self.bytes = (np.zeros(SLOTS, np.int32) for _ in range(3))
        self.ids, self.used = np.zeros(1 << 20, np.uint16 if len(self.text) < 1 << 16 else np.uint32), 0

    def _walk_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether neighbours stay apart: takes back their merges, latest first, and looks for a pair across that came earlier."""
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        a, b, next_a, next_b = a.copy(), b.copy(), np.full(len(a), np.inf), np.full(len(a), np.inf)
        while len(open_):
            key = a * len(self.time) + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            when = np.where(self.pair_keys[at] == key, self.pair_times[at], np.inf)
            # of equal pairs the left one merges first
            crossed = (when < next_a) & (when <= next_b) & np.isfinite(when)
            apart[open_[crossed]] = False
            left_later = self.time[a] > self.time[b]
            next_a, next_b = np.where(left_later, self.time[a], next_a), np.where(left_later, next_b, self.time[b])
            more = ~crossed & (np.maximum(self.time[a], self.time[b]) >= 0)
            a, b = np.where(left_later, self.right[a], a), np.where(left_later, b, self.left[b])
            open_, a, b, next_a, next_b = open_[more], a[more], b[more], next_a[more], next_b[more]
        return apart

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * len(self.time) + b
        slot = (key * 0x9E3779B1 >> 7) % SLOTS
        out, new = self.pair_apart[slot], np.flatnonzero(self.pair_seen[slot] != key)
        if len(new):
            keys, one, same = np.unique(key[new], return_index=True, return_inverse=True)
            found = self._walk_apart(a[new[one]], b[new[one]])
            out[new] = found[same]
            self.pair_seen[slot[new[one]]], self.pair_apart[slot[new[one]]] = keys, found
        return out

    def _match(self, units: list[str]) -> list[list[int]]:
        """Ids of distinct units, by suffix array and relaxation."""
        points = np.frombuffer("\0".join([*units, ""]).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        begins = np.cumsum(lengths + 1) - lengths - 1
        codes = self.codes[points]
        codes[begins + lengths] = 0
        keys = suffix_keys(codes)
        order = np.lexsort(keys[::-1])
        low, high = first_not_below(keys, order, self.lowest), first_not_below(keys, order, self.highest)
        start = order[spread(low, high)]
        piece, length = np.repeat(self.longer, high - low), np.repeat(self.lengths, high - low)
        every = np.flatnonzero(codes)
        start, piece, length = np.concatenate([start, every]), np.concatenate([piece, self.single[points[every]]]), np.concatenate([length, np.ones(len(every), np.int64)])
        unit_begin = np.repeat(begins, lengths + 1)
        end = start + length - unit_begin[start]
        sort = np.argsort(end, kind="stable")
        start, piece, length, end = start[sort], piece[sort].astype(np.int64), length[sort], end[sort]
        steps = np.searchsorted(end, np.arange(1, lengths.max(initial=0) + 2))
        last, came = np.full(len(points) + 1, -1, np.int64), np.zeros(len(points) + 1, np.int32)  # by the place after a piece
        for a, b in zip(steps[:-1], steps[1:]):
            from_, with_ = start[a:b], piece[a:b]
            is_first = from_ == unit_begin[from_]
            before = last[from_]
            fits = is_first | (before >= 0)
            inner = np.flatnonzero(~is_first & fits)
            fits[inner] = self._apart(before[inner], with_[inner])
            to = from_[fits] + length[a:b][fits]
            last[to], came[to] = with_[fits], length[a:b][fits]
        # back from the end of each unit; a unit's begin is the place after its predecessor's end mark
        out: list[list[int]] = []
        last_, came_ = last.tolist(), came.tolist()
        for unit, begin, size in zip(units, begins.tolist(), lengths.tolist()):
            at, found = size, []
            while at > 0:
                p = last_[begin + at]
                found += [p] if p < len(self.text) else [self.byte_ids[x] for x in reversed(unit[at - 1].encode())]
                at -= came_[begin + at]
            out.append(found[::-1])
        return out

    def _learn(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        units = [r.decode("utf-8", "replace") for r in raw]
        direct = [len(u) > LONG or SPACE * 2 in u or "\0" in u for u in units]
        matched = iter(self._match([u for u, d in zip(units, direct) if not d]))
        found = [self.merge(u)[0] if d else next(matched) for u, d in zip(units, direct)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        first, end = self.used + np.cumsum(count) - count, self.used + int(count.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), end), self.ids.dtype)])
        self.ids[self.used: end] = np.fromiter(chain.from_iterable(found), self.ids.dtype, int(count.sum()))
        self.used = end
        return first, count

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (UTF-8), and where each text's ids begin (and the last end)."""
        if self.used > MOST_IDS:
            self._forget()
        mark = SPACE.encode()
        marked = [mark + t.replace(b" ", mark) if t else b"" for t in texts]
        data, bounds = np.frombuffer(b"".join(marked), np.uint8), np.append(0, np.cumsum([len(m) for m in marked]))
        if not len(data):
            return np.empty(0, self.ids.dtype), np.zeros(len(texts) + 1, np.int64)
        is_mark = np.zeros(len(data) + 3, bool)
        is_mark[3:-2] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
        cut = is_mark[3:] & ~is_mark[:-3]
        cut[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys = hash_ranges(data, starts, ends)
        slots = (keys >> np.uint64(20)).astype(np.int64) % SLOTS
        first, count = self.first[slots].astype(np.int64), self.count[slots].astype(np.int64)
        new = np.flatnonzero((self.keys[slots] != keys) | (self.bytes[slots] != ends - starts))
        if len(new):
            _, one, same = np.unique(keys[new], return_index=True, return_inverse=True)
            at = new[one]
            firsts, counts = self._learn([data[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            first[new], count[new] = firsts[same], counts[same]
            self.keys[slots[at]], self.first[slots[at]] = keys[at], firsts
            self.count[slots[at]], self.bytes[slots[at]] = counts, (ends - starts)[at]
        totals = np.append(0, np.cumsum(count))
        return self.ids[spread(first, first + count)], totals[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> list[bytes]:
        """The texts (UTF-8) that the ids stand for."""
        from_, to = self.byte_ends[ids], self.byte_ends[ids.astype(np.int64) + 1]
        raw = self.byte_table[spread(from_, to)].tobytes()
        ends = np.append(0, np.cumsum(to - from_))[firsts].tolist()
        return [raw[a:b].replace(SPACE.encode(), b" ")[1:] for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def pieces(file: str) -> Pieces:
    """One prepared model for each Python worker."""
    return Pieces(file)


def encoding(file: str):
    """A function of batches of ``id`` and ``text`` that gives ``id``, ``pieces`` and ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(file)
        for batch in batches:
            for first, last, data, bounds in blocks(batch, limit=1 << 19):
                raw = data.tobytes()
                ids, firsts = model.encode([raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
                wide = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array([wide[a:b].tobytes() for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())], pa.binary()), pa.array(model.decode(ids, firsts), pa.binary())],
                    ["id", "pieces", "decoded"])

    return run


def encoded(documents: DataFrame, file: str) -> DataFrame:
    """``id``, ``pieces`` (ids as packed 32-bit numbers) and ``decoded``, the text they stand for."""
    return id_and_text(documents).mapInArrow(encoding(file), "id long, pieces binary, decoded binary")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """For all ``documents``: how many pieces, a checksum of their ids, and length and checksum of the text decoded from them."""

    encode = encoding(default_file())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in encode(batches):  # in the same Python worker, which saves the memory of a second one
            ids, texts = ([v.as_buffer() for v in b.column(c)] for c in ("pieces", "decoded"))
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), *(pa.array(v, pa.int64()) for v in ([len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids], [len(x) for x in texts], [zlib.crc32(x) for x in texts]))],
                ["id", "n_pieces", "ids_crc32", "decoded_bytes", "decoded_crc32"])

    found = id_and_text(read(spark, folder, "documents")).mapInArrow(digest, "id long, n_pieces long, ids_crc32 long, decoded_bytes long, decoded_crc32 long")
    return found.select(id_back().alias("doc_id"), "n_pieces", "ids_crc32", "decoded_bytes", "decoded_crc32")
