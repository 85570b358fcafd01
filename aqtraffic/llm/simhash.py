"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

Every text gets a 64-bit fingerprint of its word shingles. Equal fingerprints are one class; classes
whose fingerprints differ in at most ``distance`` bits are linked, and linked classes form groups.

**Candidates.** The 64 bits are dealt into consecutive segments on a ring. If two fingerprints
differ in at most ``distance`` bits, then from some segment on, every chain of ``l`` segments differs
in at most ``l * distance / segments`` bits. The first segments of such a chain therefore agree exactly
and serve as the join key; the longer chains are checked next, and only pairs that pass them all get
the full bit count. Pairs are formed between distinct fingerprints only, so copies cost nothing.

**Crowded keys.** Where more than ``crowd`` fingerprints share a key, they are dealt out anew by the
longest chain that may differ in one bit, once for each place of that bit. Such a key leaves few
free bits, so its group is small whatever the data; no candidate is lost.

Defined cases: null and empty texts have fingerprint zero, which links like any other; repeated rows
are copies; a null id is kept and counts as the smallest; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import id_back, kept, partitions, read, rows_and_text
from .words import blocks, mix

BITS = 64
SEED = 42
#: One in every byte: adds up one bit of eight bytes at a time, for at most 255 hashes.
_ONES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """Hashes of the space-joined ``length``-word shingles of a lower-cased text (A-Z), repeats included."""
    found = text.lower().split()
    if not found:
        return []
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    if len(found) <= length:
        return [digest(joined, SEED)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    return [digest(joined[a:b], SEED) for a, b in zip((ends - sizes).tolist(), ends[length - 1:].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, the bits that are set in over half of its hashes; ``counts`` has its number of hashes."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    pieces = -(-counts[some] // 255)  # sums of a byte hold 255 hashes
    piece_of = np.repeat(np.arange(len(some)), pieces)
    firsts = np.cumsum(pieces) - pieces
    texts_at = np.cumsum(counts[some]) - counts[some]
    starts = texts_at[piece_of] + 255 * (np.arange(len(piece_of)) - firsts[piece_of])
    sums = np.stack([np.add.reduceat((hashes >> np.uint64(b)) & _ONES, starts).view(np.uint8).reshape(-1, 8) for b in range(8)], axis=2)
    totals = np.add.reduceat(sums.reshape(-1, BITS).astype(np.int64), firsts, axis=0)
    out[some] = np.packbits(2 * totals > counts[some][:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(texts: DataFrame, shingle: int = 3) -> DataFrame:
    """``row``, ``id`` and ``fingerprint`` (64 bits as a long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch):
                raw = data.tobytes()
                hashes = [shingle_hashes(raw[a:b], shingle) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                flat = np.fromiter((h for each in hashes for h in each), np.uint64)
                bits = majority_bits(flat, np.fromiter(map(len, hashes), np.int64, len(hashes)))
                yield pa.RecordBatch.from_arrays([*(batch.column(n).slice(first, last - first) for n in ("row", "id")), pa.array(bits.view(np.int64))], ["row", "id", "fingerprint"])

    return texts.mapInArrow(run, "row long, id long, fingerprint long")


def ring(segments: int) -> list[np.ndarray]:
    """The bit positions of each segment."""
    return np.array_split(np.arange(BITS), segments)


def _mask(segments: list[np.ndarray], start: int, length: int) -> int:
    return sum(1 << int(b) for j in range(length) for b in segments[(start + j) % len(segments)])


def _as_long(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _pairs(start: np.ndarray, key: np.ndarray, prints: np.ndarray, distance: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of equal start and key that pass every chain from there and the full bit count."""
    order = np.lexsort((prints, key, start))
    start, key, prints = start[order], key[order], prints[order]
    parts = ring(segments)
    masks = np.array([[_mask(parts, s, l) for s in range(segments)] for l in range(1, segments + 1)], np.uint64)
    left, right = [], []
    alive, step = np.arange(len(prints)), 1
    while len(alive := alive[alive + step < len(prints)]):
        alive = alive[(key[alive] == key[alive + step]) & (start[alive] == start[alive + step])]
        a, b, at = prints[alive], prints[alive + step], start[alive]
        fits = a != b
        for length in range(1, segments + 1):
            fits &= np.bitwise_count((a ^ b) & masks[length - 1][at]) <= length * distance // segments
        left.append(a[fits])
        right.append(b[fits])
        step += 1
    return np.concatenate([*left, prints[:0]]), np.concatenate([*right, prints[:0]])


def links(classes: DataFrame, distance: int = 2, segments: int = 5, crowd: int = 4096) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``fingerprint``) that differ in at most ``distance`` bits."""
    if distance < 1:
        return classes.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    parts, spark = ring(segments), classes.sparkSession
    exact = max(l for l in range(1, segments + 1) if l * distance // segments == 0)
    one_bit = max(l for l in range(1, segments + 1) if l * distance // segments <= 1)
    print_ = F.col("fingerprint")

    def keyed(options: list[tuple[int, int, int]]) -> DataFrame:
        """A row for each fingerprint and (start, place, mask): which bits must agree."""
        return F.inline(F.array(*(F.struct(F.lit(s).alias("start"), F.lit(p).alias("place"), print_.bitwiseAND(F.lit(_as_long(m))).alias("key")) for s, p, m in options)))

    short = classes.select(print_, keyed([(s, -1, _mask(parts, s, exact)) for s in range(segments)]))
    crowded = short.groupBy("start", "key").count().where(F.col("count") > crowd).select(F.col("start").alias("s"), F.col("key").alias("k"), F.lit(True).alias("crowded"))
    told = short.join(crowded, (F.col("start") == F.col("s")) & (F.col("key") == F.col("k")), "left")
    anew = []
    for s in range(segments):
        whole = _mask(parts, s, one_bit)
        free = [int(b) for j in range(exact, one_bit) for b in parts[(s + j) % segments]]
        anew.append(told.where(F.col("crowded") & (F.col("start") == s)).select(print_, keyed([(s, b, whole & ~(1 << b)) for b in free] or [(s, 0, whole)])))
    rows = told.where(F.col("crowded").isNull()).select("fingerprint", "start", "place", "key")
    for more in anew:
        rows = rows.unionByName(more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (found := list(batches)):
            return
        table = pa.Table.from_batches(found)
        start, place, key, prints = (table.column(n).to_numpy() for n in ("start", "place", "key", "fingerprint"))
        a, b = _pairs(start.astype(np.int64), mix(key.view(np.uint64) ^ mix(place.astype(np.uint64))), prints.view(np.uint64), distance, segments)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return rows.repartition(partitions(spark), "start", "place", "key").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2, segments: int = 5, crowd: int = 4096) -> DataFrame:
    """``row`` (the row's key), ``id``, ``fingerprint`` and ``group``, the smallest id that links lead to, for every document.

    ``first_row`` is the key of the row with that id; of several such rows, the smallest key.
    """
    prints = kept(fingerprints(rows_and_text(documents), shingle), "fingerprints")
    classes = kept(prints.groupBy("fingerprint").agg(F.min(F.struct("id", "row")).alias("least")), "fingerprint-classes")
    roots = components(links(classes, distance, segments, crowd))
    joined = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = joined.groupBy("root").agg(F.min("least").alias("group"))
    of_class = joined.join(groups, "root").select(F.col("fingerprint").alias("print"), F.col("group.id").alias("group"), F.col("group.row").alias("first_row"))
    return prints.join(of_class, F.col("fingerprint") == F.col("print")).select("row", "id", "fingerprint", "group", "first_row")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``: three-word shingles, at most two differing bits."""
    found = near_duplicates(read(spark, folder, "documents"), shingle=3, distance=2)
    return found.select(id_back().alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), id_back("group").alias("component_id"))
