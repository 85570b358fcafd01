"""Removal of byte strings that stand more than once in the corpus, by merging Burrows-Wheeler transforms.

Every byte goes that lies in a string of ``window`` bytes which also starts anywhere else, in the same
document or another.

**Where to look.** From each window the short string of smallest hash is taken, which equal windows
share. Where that occurs again, the stretch of windows that chose it is a context: it is sent to the
task of its short string, and equal windows meet there. Equal contexts are sent once from each batch.

**Merging.** A task takes its contexts in shards. Half a window is one symbol, so a window is two. Each
shard is sorted once, and keeps its transform: for every suffix in order, the symbol before it. Two
transforms are merged without looking at the texts again: starting from any interleaving, the symbols
are dealt out stably in the current order, which sorts the suffixes of both by one symbol more each time.
Two neighbours that are first told apart in round ``r`` share ``r - 1`` symbols; runs that the second
round leaves together are the repeated windows.

Defined cases: a null text is empty; texts shorter than the window stay; a null id is kept; rows sharing
an id are documents of their own; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed import occurring_again, ranges_of, rows_of, with_places
from .substring import anchors, placed, sliding
from .tables import id_back, partitions, read, rows_and_text
from .words import blocks, mix, rolling_hashes, spread

#: Bytes of context that are sorted as one shard, and about how many are merged together.
SHARD, TOGETHER = 1 << 20, 1 << 21
CONTEXT = "bucket int, key long, row long, first int, count int, several boolean, context binary"
END = np.uint64(0)


def _anchored(window: int, short: int):
    def places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for first, last, data, bounds in blocks(batch, limit=2 << 20):
            hashes = rolling_hashes(data, short)
            at = anchors(hashes, bounds, window, short)
            row = np.searchsorted(bounds, at, "right") - 1
            yield placed(batch, first, last, hashes, at, row, bounds)
    return places


def served(hashes: np.ndarray, bounds: np.ndarray, window: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows (first and end of their starts) that share an anchor, and that anchor: the leftmost of the smallest hash."""
    least = sliding(hashes, window - short + 1, np.minimum)
    if not len(least):
        return (np.empty(0, np.int64),) * 3
    at = anchors(hashes, bounds, window, short)
    inside = np.zeros(len(least) + 1, bool)
    low = np.minimum(bounds[:-1], len(least))
    inside[spread(low, np.clip(bounds[1:] - window + 1, low, len(least)))] = True
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    new[bounds[bounds < len(least)]] = True
    begins = np.flatnonzero(new & inside[:-1])
    ends = np.flatnonzero(inside[:-1] & (np.append(new[1:], True) | ~inside[1:])) + 1
    place = np.searchsorted(at, ends - 1)
    while len(wrong := np.flatnonzero(hashes[at[place]] != least[ends - 1])):
        place[wrong] += 1
    return begins, ends, at[place]


def transform(data: np.ndarray, bounds: np.ndarray, step: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Of texts that lie one after the other: the symbol before each suffix, in the order of the suffixes, and where these start (the length of all texts for their ends).

    A text has a suffix at each place and one at its end; its symbols are hashes of ``block`` bytes, ``step`` apart.
    """
    sizes = np.diff(bounds)
    # each text gets ``step`` places more, the ends of its ``step`` interleaved strings of symbols
    firsts = bounds + step * np.arange(len(bounds))
    text_of = np.repeat(np.arange(len(sizes)), sizes + step)
    names = np.zeros(firsts[-1] + 4 * step, np.uint64)
    source = spread(bounds[:-1], np.maximum(bounds[1:] - block + 1, bounds[:-1]))
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - block + 1, 0))
    names[source + step * owner] = rolling_hashes(data, block)[source] | np.uint64(1)
    # a suffix exists where a symbol starts, or where one has ended just before
    before = np.concatenate([np.zeros(step, np.uint64), names[: len(text_of) - step]])
    before[np.arange(len(text_of)) - firsts[text_of] < step] = END
    suffixes = np.flatnonzero((names[: len(text_of)] != END) | (before != END))
    symbols = [names[suffixes]]
    for k in (1, 2, 3):
        symbols.append(np.where(symbols[-1] != END, names[suffixes + k * step], END))
    order = np.lexsort(symbols[::-1])
    start = np.where(symbols[0] != END, suffixes - step * text_of[suffixes], len(data))
    return before[suffixes[order]], start[order]


def merge(a: np.ndarray, b: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Interleaving of two transforms (true: from the second), and how many symbols each suffix shares with the one before."""
    both = np.concatenate([a, b])
    names, symbols = np.unique(both, return_inverse=True)
    from_b = np.arange(len(both)) >= len(a)
    ends_a, ends_b = _ends(a), _ends(b)
    shared = np.full(len(both), rounds, np.int8)
    shared[:1] = 0
    group = np.zeros(len(both), np.int64)
    has_end = len(names) > 0 and names[0] == END
    for told in range(rounds):
        # the symbols before the suffixes, in the current order
        current = np.empty(len(both), symbols.dtype)
        current[~from_b], current[from_b] = symbols[: len(a)], symbols[len(a):]
        real = np.flatnonzero(current > 0) if has_end else np.arange(len(both))
        dealt = real[np.argsort(current[real], kind="stable")]
        ends = ends_a + ends_b
        new = np.concatenate([np.arange(ends) >= ends_a, from_b[dealt]])
        differs = np.ones(len(both), bool)
        differs[ends + 1:] = (current[dealt][1:] != current[dealt][:-1]) | (group[dealt][1:] != group[dealt][:-1])
        if told == 0:
            differs[1:ends] = False
        else:
            differs[1:ends] = shared[1:ends] < told
        shared[differs & (shared == rounds)] = told
        group = np.cumsum(differs)
        if told > 1 and (new == from_b).all():
            break
        from_b = new
    return from_b, shared


def _ends(transformed: np.ndarray) -> int:
    """How many suffixes are ends: as many as have no symbol before them."""
    return int((transformed == END).sum())


def repeated_starts(data: np.ndarray, bounds: np.ndarray, counts: np.ndarray, several: np.ndarray, window: int) -> np.ndarray:
    """Which places of the contexts start a repeated window; only the first ``counts`` places of each context count."""
    step, block = window // 2, window - window // 2
    offset = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
    counts_here = np.append(offset < np.repeat(counts, np.diff(bounds)), False)
    weight = counts_here * np.append(np.repeat(1 + several, np.diff(bounds)), 0)
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, bounds[-1], SHARD)), len(bounds) - 1))
    shards = [(t, np.where(p < bounds[b] - bounds[a], p + bounds[a], bounds[-1])) for a, b in zip(cuts, cuts[1:]) for t, p in [transform(data[bounds[a]: bounds[b]], bounds[a: b + 1] - bounds[a], step, block)]]
    shards.append((np.empty(0, np.uint64), np.empty(0, np.int64))) if len(shards) == 1 else None
    shared = np.empty(0, np.int8)
    while len(shards) > 1:
        merged = []
        for (a, at_a), (b, at_b) in zip(shards[::2], shards[1::2]):
            # the last merge need only tell windows apart, which are two symbols; earlier ones need the full order
            from_b, shared = merge(a, b, 2 if len(shards) == 2 else 5)
            symbols, at = np.empty(len(from_b), np.uint64), np.empty(len(from_b), np.int64)
            symbols[~from_b], symbols[from_b], at[~from_b], at[from_b] = a, b, at_a, at_b
            merged.append((symbols, at))
        shards = merged + shards[len(shards) // 2 * 2:]
    at = shards[0][1]
    group = np.cumsum(shared < 2)
    often = np.bincount(group, weight[at])[group] > 1
    found = np.zeros(bounds[-1] + 1, bool)
    found[at[often]] = True
    return found[:-1] & counts_here[:-1]


def repeated_ranges(texts: DataFrame, window: int = 400) -> DataFrame:
    """``row`` and ``places``: ranges of bytes where windows start that occur elsewhere too."""
    short, buckets = max(1, window // 4), partitions(texts.sparkSession)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch, limit=2 << 20):
                hashes = rolling_hashes(data, short)
                begins, ends, at = served(hashes, bounds, window, short)
                low, high, row = ranges_of(batch, first, last)
                known = covered_ranges(low + bounds[row], high + bounds[row], len(data) + 1)[at]
                begins, ends, at = begins[known], ends[known], at[known]
                raw = data.tobytes()
                texts_ = [raw[a:b] for a, b in zip(begins.tolist(), (ends + window - 1).tolist())]
                prints = np.fromiter(map(xxhash.xxh64_intdigest, texts_), np.uint64, len(texts_))
                _, one, same, times = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                stays = np.zeros(len(texts_), bool)
                stays[one] = True
                row = np.searchsorted(bounds, begins, "right") - 1
                rows = batch.column("row").slice(first, last - first).to_numpy()[row]
                key = hashes[at]
                bucket = np.where(stays, (key >> np.uint64(33)) % np.uint64(buckets), mix(rows.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
                if len(texts_):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(key.view(np.int64)), pa.array(rows), pa.array((begins - bounds[row]).astype(np.int32)), pa.array((ends - begins).astype(np.int32)),
                         pa.array(times[same] > 1), pa.array([t if s else None for t, s in zip(texts_, stays.tolist())], pa.binary())],
                        ["bucket", "key", "row", "first", "count", "several", "context"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("row", pa.int64()), ("first", pa.int32()), ("count", pa.int32()), ("several", pa.bool_()), ("context", pa.binary())]))
        settled = table.filter(table.column("context").is_null())
        yield _found(settled.column("row").to_numpy(), settled.column("first").to_numpy(), settled.column("first").to_numpy() + settled.column("count").to_numpy())
        table = table.filter(table.column("context").is_valid()).drop_columns(["bucket"])
        order = np.argsort(table.column("key").to_numpy(), kind="stable")
        keys = table.column("key").to_numpy()[order]
        sizes = np.cumsum(pc.binary_length(table.column("context")).to_numpy()[order].astype(np.int64)) if len(order) else np.empty(0, np.int64)
        at = 0
        while at < len(order):
            to = int(np.searchsorted(sizes, sizes[at] + TOGETHER))
            to = int(np.searchsorted(keys, keys[min(to, len(keys) - 1)], "right"))  # windows of one key stay together
            part = table.take(pa.array(order[at:to]))
            at = to
            texts_ = [t.as_py() for t in part.column("context")]
            once: dict[bytes, int] = {}
            which = np.array([once.setdefault(t, len(once)) for t in texts_])
            several = (np.bincount(which) > 1) | (np.bincount(which, part.column("several").to_numpy()) > 0)
            counts = np.zeros(len(once), np.int64)
            np.maximum.at(counts, which, part.column("count").to_numpy())
            bounds = np.append(0, np.cumsum([len(t) for t in once]))
            marks = repeated_starts(np.frombuffer(b"".join(once), np.uint8), bounds, counts, several, window)
            edges = np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))
            low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            # a range never leaves its context: its last places do not count
            owner = np.searchsorted(bounds, low, "right") - 1
            firsts = np.searchsorted(owner, np.arange(len(once) + 1))
            pick = spread(firsts[which], firsts[which + 1])
            row = np.repeat(np.arange(len(which)), firsts[which + 1] - firsts[which])
            shift = part.column("first").to_numpy()[row] - bounds[which[row]]
            yield _found(part.column("row").to_numpy()[row], low[pick] + shift, high[pick] + shift)

    sent = with_places(texts, occurring_again(texts, _anchored(window, short))).mapInArrow(contexts, CONTEXT)
    found = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(compare, "row long, low int, high int")
    ranges = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("ranges")
            flat = lists.flatten()
            pairs = np.stack([flat.field(0).to_numpy(), flat.field(1).to_numpy()], axis=1).astype(np.int32)
            ends = lists.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("row"), rows_of(pairs.ravel(), 2 * (ends - ends[0]))], ["row", "places"])

    return ranges.mapInArrow(packed, "row long, places binary")


def _found(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["row", "low", "high"])


def covered_ranges(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, np.minimum(high, size), -1)
    return np.cumsum(change[:-1]) > 0


def without_repeated_bytes(documents: DataFrame, window: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that remain."""
    texts = rows_and_text(documents, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch):
                low, high, row = ranges_of(batch, first, last)
                gone = covered_ranges(low + bounds[row], high + bounds[row] + window - 1, len(data))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[bounds[:-1][np.diff(bounds) > 0]] = gone[bounds[:-1][np.diff(bounds) > 0]]
                total = lambda marks: np.diff(np.append(0, np.cumsum(marks))[bounds])
                removed = total(gone)
                ends = np.append(0, np.cumsum(np.diff(bounds) - removed))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(np.diff(bounds)), pa.array(removed), pa.array(total(begins)), rows_of(data[~gone], ends)],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_places(texts, repeated_ranges(texts, window), "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of ``documents`` without repeated strings of 400 bytes, as counts and a digest."""
    found = without_repeated_bytes(read(spark, folder, "documents"), window=400)
    return found.select(id_back().alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
