"""Packing of documents into training sequences: best fit, then a local search by swaps.

Texts longer than a sequence are cut into full sequences and one shorter piece, the first. The pieces
are dealt at random into groups of bounded size, and each group is packed in a task of its own: every
piece, longest first, goes where the least room is left over. The emptiest sequences are then taken
apart: their pieces move to others, or change places with one or two smaller pieces that another
sequence holds, or two of them with one larger. Each exchange fills a fuller sequence further, so the
sum of squared fills grows, until sequences run empty or no exchange is left.

Defined cases: null and empty texts hold the end id alone; a null id is kept; rows sharing an id are
packed each; a table without rows gives none.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import id_and_text, id_back, kept, read
from .tokenfile import with_end
from .tokens import default_file, encoder
from .words import blocks

PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def pieces(documents: DataFrame, tokenizer_file: str, size: int, end: int) -> DataFrame:
    """Each text's tokens with the end id, cut into pieces of ``size``; the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            for first, last, data, bounds in blocks(batch):
                ids, firsts = with_end(*encode.encode(data, bounds), end)
                ids, lengths = ids.astype("<u4"), np.diff(firsts)
                count = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                head = lengths - (count - 1) * size
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * size)
                length = np.where(piece == 0, head[row], size)
                at = firsts[row] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("id").slice(first, last - first).to_numpy()[row]), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(documents).mapInArrow(run, PIECES)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Items (indexes of ``lengths``) of each bin: every item, longest first, goes to the fullest bin it fits."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[item]
        if fits := rooms >> need:
            room = need + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(item)
        if left := room - need:
            with_room[left].append(at)
            rooms |= 1 << left
    return bins


def _exchange(giver: list[int], taker: list[int], room: int, lengths: list[int]) -> bool:
    """The exchange that fills ``taker`` the most, out of ``giver``; false if there is none."""
    best, out, back = 0, (), ()
    sizes = sorted((lengths[i], i) for i in taker)
    given = [(lengths[i], (i,)) for i in giver] + [(lengths[a] + lengths[b], (a, b)) for k, a in enumerate(giver) for b in giver[:k]]
    for size, items in given:
        if best < size <= room:
            best, out, back = size, items, ()
        for taken, item in sizes:
            if best < size - taken <= room:
                best, out, back = size - taken, items, (item,)
        if len(items) == 1:
            for k, (taken, item) in enumerate(sizes):
                low = bisect_right(sizes, (size - taken - room - 1, len(lengths)), 0, k)  # the smallest partner that still fits
                if low < k and best < size - taken - sizes[low][0] <= room:
                    best, out, back = size - taken - sizes[low][0], items, (item, sizes[low][1])
    for i in out:
        giver.remove(i)
        taker.append(i)
    for i in back:
        taker.remove(i)
        giver.append(i)
    return best > 0


def empty_by_swaps(bins: list[list[int]], lengths: list[int], size: int, reach: int = 64) -> list[list[int]]:
    """Takes the emptiest bins apart, as long as their items find room in fuller ones.

    Each bin is tried against the ``reach`` fullest bins with room and the ``reach`` emptiest.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    open_ = sorted((k for k in range(len(bins)) if fill[k] < size), key=lambda k: fill[k])
    failed = 0
    while len(open_) > 1 and failed < reach:
        if sum(size - fill[k] for k in open_[1:]) < fill[open_[0]]:
            break  # no bin can run empty any more
        giver = open_.pop(0)
        for taker in [*open_[:-reach - 1:-1], *open_[: reach]]:
            while fill[giver] and fill[taker] < size and fill[taker] >= fill[giver] and _exchange(bins[giver], bins[taker], size - fill[taker], lengths):
                fill[giver], fill[taker] = (sum(lengths[i] for i in bins[k]) for k in (giver, taker))
            if not fill[giver]:
                break
        failed = failed + 1 if fill[giver] else 0
        open_ = [k for k in open_ if fill[k] < size]
    return [b for b in bins if b]


def pack(cut: DataFrame, size: int, group_size: int = 16_384) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place there."""
    cut = kept(cut, "pieces")
    groups = max(1, cut.count() // group_size)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table.column("length").to_pylist()
        bins = empty_by_swaps(best_fit(lengths, size), lengths, size)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        base = int(table.column("group")[0].as_py()) << 32 if len(lengths) else 0
        for k, items in enumerate(bins):
            at = 0
            for i in items:
                sequence[i], offset[i] = base + k, at
                at += lengths[i]
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = cut.withColumn("group", F.pmod(F.xxhash64("id", "piece", "length", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, PIECES + ", sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer_file: str, size: int = 1024, end: int = 2) -> DataFrame:
    packed = pack(pieces(documents, tokenizer_file, size, end), size)
    return packed.select(id_back().alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of at most 1024 tokens."""
    return packed_documents(read(spark, folder, "documents"), default_file())
