"""Positions in texts, exchanged between tasks as packed arrays.

Finding repeated windows asks, for billions of (key, row, start) triples, which keys occur again.
Rows go by a key of their own, as ids may be missing or repeated; an id only says which row is earlier.
Each task sends its triples as a few binary rows, one for each of the buckets that the keys are
dealt into, so that a shuffle moves little more than the numbers themselves.

A key that occurs a million times in one batch is sent once: its other places are settled in the
batch already. No bucket therefore gets more than one triple of a key from each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import partitions
from .words import mix

#: ``ids`` is empty where the order of rows does not matter.
ASKED = "bucket int, settled boolean, keys binary, ids binary, rows binary, starts binary"
SENT = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("keys", pa.binary()), ("ids", pa.binary()), ("rows", pa.binary()), ("starts", pa.binary())])
#: ``places``: begin and end of each range of consecutive starts, as 32-bit numbers.
FOUND = "row long, places binary"


def rows_of(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Binary values: the numbers from each of ``firsts`` to the next."""
    offsets = (firsts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(firsts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def numbers(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All numbers of a column of packed arrays, in order."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    found = [np.empty(0, kind)]
    for c in chunks:
        _, offsets, data = c.buffers()
        if len(c) and data is not None:
            ends = np.frombuffer(offsets, np.int32)[[c.offset, c.offset + len(c)]]
            found.append(np.frombuffer(data, np.uint8)[ends[0]: ends[1]].view(kind))
    return np.concatenate(found)


def judge(keys: np.ndarray, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, first_stays: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the places whose key occurs again, and of the first place of each key.

    With ``first_stays`` only later places count, in the order of id, row and start. The first place
    may be given several times, by copies of one row: it is no later than itself.
    """
    order = np.lexsort((starts, rows, ids, keys)) if first_stays else np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.concatenate([[False], same])[: len(order)]
    heads = order[~again]
    if first_stays:
        head = heads[np.cumsum(~again) - 1]
        found = again & ((rows[order] != rows[head]) | (starts[order] != starts[head]))
    else:
        found = again | np.concatenate([same, [False]])[: len(order)]
    return order[found], heads


def _sent(buckets: np.ndarray, settled: bool, keys: np.ndarray, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    names, firsts = np.unique(buckets[order], return_index=True)
    firsts = np.append(firsts, len(order))
    keys, ids = (rows_of(v[order], firsts) if len(v) else pa.array([b""] * len(names), pa.binary()) for v in (keys, ids))
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array(np.full(len(names), settled)), keys, ids, rows_of(rows[order], firsts), rows_of(starts[order].astype(np.int32), firsts)],
        ["bucket", "settled", "keys", "ids", "rows", "starts"])


def occurring_again(texts: DataFrame, places: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]], first_stays: bool = False) -> DataFrame:
    """``row`` and ``places`` whose key occurs elsewhere too, once for each row.

    ``places`` gives keys, ids, rows and starts for parts of a batch.
    """
    buckets = partitions(texts.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if parts := [p for p in places(batch) if len(p[0])]:
                keys, ids, rows, starts = map(np.concatenate, zip(*parts))
                again, first = judge(keys, ids, rows, starts, first_stays)
                yield _sent((keys[first] >> np.uint64(33)) % np.uint64(buckets), False, keys[first], ids[first] if first_stays else ids[:0], rows[first], starts[first])
                if len(again):
                    yield _sent(mix(rows[again].view(np.uint64)) % np.uint64(buckets), True, keys[:0], ids[:0], rows[again], starts[again])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), SENT)
        known = table.filter(table.column("settled"))
        open_ = table.filter(pc.invert(table.column("settled")))
        rows, starts = numbers(open_.column("rows"), np.int64), numbers(open_.column("starts"), np.int32)
        again, _ = judge(numbers(open_.column("keys"), np.uint64), numbers(open_.column("ids"), np.int64), rows, starts, first_stays)
        rows = np.concatenate([rows[again], numbers(known.column("rows"), np.int64)])
        starts = np.concatenate([starts[again], numbers(known.column("starts"), np.int32)])
        if len(rows):
            yield _sent(mix(rows.view(np.uint64)) % np.uint64(buckets), True, np.empty(0, np.uint64), np.empty(0, np.int64), rows, starts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), SENT)
        rows, starts = numbers(table.column("rows"), np.int64), numbers(table.column("starts"), np.int32)
        order = np.lexsort((starts, rows))
        rows, starts = rows[order], starts[order]
        begins = np.ones(len(rows), bool)
        begins[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + 1)
        begins = np.flatnonzero(begins)
        lasts = starts[np.append(begins[1:], len(rows))[: len(begins)] - 1]
        pairs = np.stack([starts[begins], lasts + 1], axis=1).astype(np.int32)
        names, firsts = np.unique(rows[begins], return_index=True)
        for at in range(0, len(names), 10_000):
            part = np.append(firsts, len(begins))[at: at + 10_001]
            yield pa.RecordBatch.from_arrays([pa.array(names[at: at + 10_000]), rows_of(pairs[part[0]: part[-1]].ravel(), 2 * (part - part[0]))], ["row", "places"])

    asked = texts.mapInArrow(ask, ASKED).repartitionById(buckets, F.col("bucket"))
    return asked.mapInArrow(answer, ASKED).repartitionById(buckets, F.col("bucket")).mapInArrow(gather, FOUND)


def with_places(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``row``, ``id``, ``text`` and ``places`` of the texts that have places (``left``: of all)."""
    return texts.join(found.withColumnRenamed("row", "found_row"), F.col("row") == F.col("found_row"), how).select("row", "id", "text", "places")


def ranges_of(batch: pa.RecordBatch, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each range of places in rows ``first`` to ``last``, and its row's index from ``first`` on."""
    packed = batch.column("places").slice(first, last - first)
    sizes = pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False) // 8
    pairs = numbers(packed, np.int32).astype(np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1], np.repeat(np.arange(last - first), sizes)
