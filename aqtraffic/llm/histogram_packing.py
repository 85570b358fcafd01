"""Packing of documents into training sequences by the histogram of their lengths: shortest pack first.

Documents are cut into full sequences and a rest. Only the number of pieces of each length goes to Spark's
driver, so planning takes the same time and memory for any number of documents. Lengths are placed from the
longest on, each onto the packs that are filled the least, or into new ones. Packs that are filled alike share
one pattern with a count: placing a length raises the counts of some patterns and lowers those of others.

What stays open is closed by cutting. As many of the fullest packs stay as their tokens can fill; the pieces of
all others are dealt into the room that is left there. Fewer tokens than a sequence remain; they go into
sequences whose lengths are powers of two, which need no padding.

The patterns then meet the documents by rank. Pieces of one length are numbered, task by task, and a pattern
takes its pieces of that length from a range of numbers.

Defined cases: null and empty texts hold the end id alone; a null id is kept; rows sharing an id are packed each
for itself; a table without rows gives none; further columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .packed import rows_of
from .tables import id_and_text, id_back, kept, read
from .tokenfile import with_end
from .tokens import default_file, encoder
from .words import blocks, spread

PIECES = "id long, start long, doc_tokens long, task int, nth long, length int, ids binary"
PACKED = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Part(NamedTuple):
    """The same part of pieces that follow each other in rank."""

    length: int  # of the whole piece
    rank: int
    start: int
    size: int

    def later(self, count: int) -> Part:
        return self._replace(rank=self.rank + count)


class Placed(NamedTuple):
    """``count`` parts from ``part`` on, each in a sequence of its own from ``sequence`` on."""

    part: Part
    count: int
    sequence: int
    offset: int


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, int, tuple[Part, ...]]]:
    """Patterns as fill, count and parts, for so many pieces of each length."""
    full, open_ = [], []
    for length in sorted(histogram, reverse=True):
        part, left = Part(length, 0, 0, length), histogram[length]
        while left:
            if open_ and open_[0][0] + length <= size:
                fill, count, parts = heapq.heappop(open_)
            else:
                fill, count, parts = 0, left, ()
            taken = min(count, left)
            if taken < count:
                heapq.heappush(open_, (fill, count - taken, tuple(p.later(taken) for p in parts)))
            grown = fill + length, taken, (*parts, part)
            full.append(grown) if grown[0] == size else heapq.heappush(open_, grown)
            part, left = part.later(taken), left - taken
    return full + sorted(open_, reverse=True)


def plan(histogram: dict[int, int], size: int) -> list[Placed]:
    """Where each part of each piece goes. All sequences are full, but for some whose lengths are different powers of two."""
    patterns = shortest_pack_first(histogram, size)
    tokens = sum(length * count for length, count in histogram.items())
    stay, sequence = tokens // size, 0
    placed: list[Placed] = []
    room: list[tuple[int, int, int, int]] = []  # free tokens, count, first sequence, offset
    loose: list[tuple[Part, int]] = []
    for fill, count, parts in patterns:
        kept_ = min(count, stay - sequence)
        if kept_:
            offsets = np.cumsum([0, *(p.size for p in parts)]).tolist()
            placed += [Placed(p, kept_, sequence, at) for p, at in zip(parts, offsets)]
            if fill < size:
                room.append((size - fill, kept_, sequence, fill))
            sequence += kept_
        if kept_ < count:
            loose += [(p.later(kept_), count - kept_) for p in parts]
    if sequence < stay:
        room.append((size, stay - sequence, sequence, 0))
    for bit in range(size.bit_length()):
        if tokens % size >> bit & 1:
            room.append((1 << bit, 1, stay + bit, 0))
    loose.sort(key=lambda x: x[0].size)
    room.sort()
    while loose:
        part, parts = loose.pop()
        free, packs, first, offset = room.pop()
        count, cut = min(parts, packs), min(part.size, free)
        placed.append(Placed(part._replace(size=cut), count, first, offset))
        if packs > count:
            room.append((free, packs - count, first + count, offset))
        if free > cut:
            room.append((free - cut, count, first, offset + cut))
        if parts > count:
            loose.append((part.later(count), parts - count))
        if part.size > cut:
            loose.append((part._replace(start=part.start + cut, size=part.size - cut), count))
    return placed


class Lookup:
    """All parts of a piece, by its length and rank."""

    def __init__(self, placed: list[Placed]):
        by_length = defaultdict(list)
        for p in placed:
            by_length[p.part.length].append(p)
        keys, firsts, rows = [], [0], []
        for length in sorted(by_length):
            own = sorted(by_length[length], key=lambda p: p.part.rank)
            edges = sorted({p.part.rank for p in own} | {p.part.rank + p.count for p in own})
            at, current = 0, []
            for edge in edges[:-1]:
                current = [p for p in current if p.part.rank + p.count > edge]
                while at < len(own) and own[at].part.rank == edge:
                    current.append(own[at])
                    at += 1
                keys.append((length, edge))
                rows += [(p.part.start, p.part.size, p.sequence - p.part.rank, p.offset) for p in sorted(current, key=lambda p: p.part.start)]
                firsts.append(len(rows))
        self.keys = np.array([length << 48 | rank for length, rank in keys], np.int64)
        self.firsts, self.rows = np.array(firsts), np.array(rows, np.int64).reshape(-1, 4)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part the index of its piece; its start there, size, sequence and offset."""
        at = np.searchsorted(self.keys, lengths.astype(np.int64) << 48 | ranks, "right") - 1
        piece = np.repeat(np.arange(len(at)), self.firsts[at + 1] - self.firsts[at])
        found = self.rows[spread(self.firsts[at], self.firsts[at + 1])]
        found[:, 2] += ranks[piece]
        return piece, found


def numbered_pieces(documents: DataFrame, tokenizer_file: str, size: int, end: int) -> DataFrame:
    """Token ids with the end id, cut into full sequences and a rest. ``nth`` counts the pieces of a length in each ``task``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer_file), TaskContext.get().partitionId()
        width = np.uint16 if max(encode.size - 1, end) < 2**16 else np.uint32
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for first, last, data, bounds in blocks(batch):
                ids, firsts = with_end(*encode.encode(data, bounds), end)
                total = np.diff(firsts)
                count = -(-total // size)
                row = np.repeat(np.arange(len(total)), count)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
                length = np.minimum(total[row] - start, size)
                order = np.argsort(length, kind="stable")
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.searchsorted(length[order], length[order])
                nth += seen[length]
                seen += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("id").slice(first, last - first).to_numpy()[row]), pa.array(start), pa.array(total[row]), pa.array(np.full(len(row), task, np.int32)),
                     pa.array(nth), pa.array(length.astype(np.int32)), rows_of(ids.astype(width), np.append(firsts[:-1][row] + start, len(ids)))],
                    ["id", "start", "doc_tokens", "task", "nth", "length", "ids"])

    return id_and_text(documents).mapInArrow(run, PIECES)


def packed_documents(documents: DataFrame, tokenizer_file: str, size: int = 1024, end: int = 0) -> DataFrame:
    """All documents in sequences of ``size`` tokens: each part's place in its document and in its sequence, and its ``ids`` as 32-bit numbers.

    Sequences are full, but for a few at the end whose lengths are powers of two.
    """
    cut = kept(numbered_pieces(documents, tokenizer_file, size, end), "numbered-pieces")
    counts = kept(cut.groupBy("task", "length").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # a row a length
    if not histogram:
        return documents.sparkSession.createDataFrame([], PACKED)
    lookup = Lookup(plan(histogram, size))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")  # a row a task
    ranked = cut.join(counts.select("task", "length", before.alias("before")), ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, len(whole), 1024)):
                lengths = batch.column("length").to_numpy()
                piece, found = lookup.find(lengths, batch.column("rank").to_numpy())
                _, offsets, data = batch.column("ids").buffers()
                ends = np.frombuffer(offsets, np.int32)[batch.column("ids").offset:][: len(batch) + 1].astype(np.int64)
                width = (ends[-1] - ends[0]) // lengths.sum()
                ids = np.frombuffer(data, f"<u{width}")
                first = ends[:-1][piece] // width + found[:, 0]
                parts = ids[spread(first, first + found[:, 1])].astype("<u4")
                columns = [pa.array(c) for c in (batch.column("start").to_numpy()[piece] + found[:, 0], found[:, 1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(piece)), *columns, rows_of(parts, np.append(0, np.cumsum(found[:, 1]))), batch.column("doc_tokens").take(pa.array(piece)), pa.array(found[:, 2]), pa.array(found[:, 3])],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return ranked.select("id", "start", "doc_tokens", "length", "rank", "ids").mapInArrow(place, PACKED)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 1024 tokens, with a checksum of each part's ids."""
    packed = packed_documents(read(spark, folder, "documents"), default_file())
    return packed.select(id_back().alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
