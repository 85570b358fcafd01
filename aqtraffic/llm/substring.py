"""Removal of passages that stand earlier in the corpus already, found by level-wise doubling.

A window of ``window`` words is removed where the same words start earlier: in a document of smaller
id, or earlier in the same document. Short windows are compared first; only those that occur again
are extended to twice their length, until the full length is reached or no candidate is left.

The first level need not look at every short window. From each full window it takes the short one of
smallest hash, which equal windows share; about one position in eight is left. Each level sends
(hash, row, start) triples between tasks, never text. The texts themselves are shuffled once, by row:
all levels join the same shuffled copy.

Defined cases: a null text has no words; texts shorter than the window stay as they are; a null id is
kept and counts as the smallest; rows sharing an id are documents of their own, in an order that
depends on what they hold; of equal rows one stays whole; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .packed import occurring_again, ranges_of, with_places
from .tables import id_back, read, rows_and_text
from .words import blocks, covered, hash_ranges, spread, window_hashes, words


def placed(batch: pa.RecordBatch, first: int, last: int, hashes: np.ndarray, at: np.ndarray, row: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, id, row key and start of the places ``at``; ``row`` has the index of each one's text from ``first`` on."""
    ids, rows = (batch.column(n).slice(first, last - first).to_numpy()[row] for n in ("id", "row"))
    return hashes[at], ids, rows, at - firsts[row]


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``length`` values, by doubling."""
    size = 1
    while size < length and len(values):
        step = min(size, length - size)
        values = pick(values[: max(0, len(values) - step)], values[step:])
        size += step
    return values


def anchors(hashes: np.ndarray, firsts: np.ndarray, window: int, short: int) -> np.ndarray:
    """Positions whose hash (of ``short`` items from there) is the smallest in some full window of one text.

    ``firsts`` has the first position of each text, and the total.
    """
    choice = window - short + 1
    least = sliding(hashes, choice, np.minimum)
    if not len(least):
        return np.empty(0, np.int64)
    inside = np.zeros(len(least), bool)
    inside[spread(np.minimum(firsts[:-1], len(least)), np.clip(firsts[1:] - window + 1, np.minimum(firsts[:-1], len(least)), len(least)))] = True
    least = np.where(inside, least, 0)
    edge = np.zeros(choice - 1, np.uint64)
    best = sliding(np.concatenate([edge, least, edge]), choice, np.maximum)
    return np.flatnonzero(best[: len(hashes)] == hashes)


def _first_level(window: int, short: int):
    def places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for first, last, data, bounds in blocks(batch):
            starts, ends, firsts = words(data, bounds)
            hashes = window_hashes(hash_ranges(data, starts, ends), short)
            at = anchors(hashes, firsts, window, short)
            row = np.searchsorted(firsts, at, "right") - 1
            yield placed(batch, first, last, hashes, at, row, firsts)
    return places


def _next_level(window: int, length: int, longer: int):
    """Windows of ``longer`` words around the found ones of ``length``: every one that any full window needs."""
    def places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for first, last, data, bounds in blocks(batch):
            starts, ends, firsts = words(data, bounds)
            hashes = window_hashes(hash_ranges(data, starts, ends), longer)
            begin, end, row = ranges_of(batch, first, last)
            begin, end, more = begin + firsts[row], end + firsts[row], longer - length
            if longer == window:
                at, row = spread(begin - more, end), np.repeat(row, end - begin + more)
            else:
                at, row = spread(begin, end), np.repeat(row, end - begin)
                at, row = np.concatenate([at, at - more]), np.concatenate([row, row])
            fits = (at >= firsts[row]) & (at + longer <= firsts[row + 1])
            at, once = np.unique(at[fits], return_index=True)
            row = row[fits][once]
            yield placed(batch, first, last, hashes, at, row, firsts)
    return places


def lengths(window: int) -> list[int]:
    """The levels: about a quarter and a half of the window, then the window."""
    return sorted({max(1, window // 4), max(1, window // 2), window})


def repeated_windows(texts: DataFrame, window: int = 20) -> DataFrame:
    """``row`` and ``places`` (in words) of the windows whose words start earlier too."""
    levels = lengths(window)
    if len(levels) == 1:
        return occurring_again(texts, _first_level(window, window), first_stays=True)
    found = occurring_again(texts, _first_level(window, levels[0]))
    for length, longer in zip(levels, levels[1:]):
        found = occurring_again(with_places(texts, found), _next_level(window, length, longer), first_stays=longer == window)
    return found


def without_repeats(documents: DataFrame, window: int = 20, one_space: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row``, ``id``, ``n_words``, ``n_removed`` and ``kept``, the text without words of windows that start earlier too.

    Texts without such words come back unchanged; elsewhere a space stands between what was apart.
    With ``one_space``, the kept words of every text are joined by one space.
    """
    texts = rows_and_text(documents, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch):
                starts, ends, firsts = words(data, bounds)
                begin, end, row = ranges_of(batch, first, last)
                gone = covered(spread(begin + firsts[row], end + firsts[row]), window, len(starts))
                copies = batch.column("copy").slice(first, last - first).to_numpy() > 1
                gone |= np.repeat(copies & (np.diff(firsts) >= window), np.diff(firsts))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[firsts])
                raw, kept = data.tobytes(), []
                for k in range(last - first):
                    text = raw[bounds[k]: bounds[k + 1]]
                    if one_space:
                        text = b" ".join(compress(text.split(), (~gone[firsts[k]: firsts[k + 1]]).tolist()) if removed[k] else text.split())
                    elif removed[k]:
                        stays = np.concatenate([[False], ~gone[firsts[k]: firsts[k + 1]], [False]])
                        begin, end = np.flatnonzero(stays[1:] & ~stays[:-1]), np.flatnonzero(stays[:-1] & ~stays[1:])
                        text = b" ".join(raw[starts[firsts[k] + a]: ends[firsts[k] + b - 1]] for a, b in zip(begin, end))
                    kept.append(text)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(first, last - first) for n in ("row", "id")), pa.array(np.diff(firsts)), pa.array(removed), pa.array(kept, pa.binary())],
                    ["row", "id", "n_words", "n_removed", "kept"])

    # equal rows share their key and their places; all but the first of them stand earlier as a whole
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    found = with_places(texts, repeated_windows(texts, window), "left").withColumn("copy", copy)
    cut_texts = found.mapInArrow(cut, "row long, id long, n_words long, n_removed long, kept binary")
    return cut_texts.withColumn("kept", F.col("kept").cast("string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of ``documents`` without repeated windows of 20 words, as counts and a digest."""
    found = without_repeats(read(spark, folder, "documents"), window=20, one_space=True)
    return found.select(id_back().alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
