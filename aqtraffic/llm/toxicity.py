"""Toxicity of whole texts, from class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary training texts, give each word a likelihood. As in
Kneser-Ney smoothing, a word counts once for each distinct word before it, so a passage that is copied
a thousand times weighs no more than once, while an insult that turns up anywhere weighs a lot. Counts
are discounted, and the rest goes to the word's family (its first letters), and from there to counts
that both models share: what is rare in both says nothing about either.

A text's level is the difference of its two log-likelihoods, normalised by its length, so that long texts
score like short ones. Words that either model could have said are left out of the sum: their small
differences are chance, and in a long text they would outweigh a few insults. The scale from level to score is
read off the training texts' levels.

Counts cover all training texts. They are kept by hash in tables of fixed size, which is what the
tasks that score are sent.

Defined cases: null and empty texts score near 0; with no toxic or no ordinary training text every
score is 0; labels of unknown documents and null labels are ignored; a null id is kept; rows sharing an
id are scored each; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed import numbers, rows_of
from .tables import column, id_back, id_of, kept, partitions, read, rows_and_text
from .words import blocks, hash_ranges, owners, runs

#: Sizes of the tables of counts, as powers of two.
FAMILY_BITS, WORD_BITS = 20, 22
#: In bytes of UTF-8.
FAMILY_LETTERS = 6
DISCOUNT = 0.75
#: Log-likelihood ratio of a word up to which it says nothing, and words that every text counts more than it has.
NEUTRAL, SHORT = 2.5, 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word its hash, the places of its family and itself in the tables, and its text's index."""
    starts, ends = runs(_IS_LETTER[data], bounds)
    lower = _LOWER[data]
    hashes = hash_ranges(lower, starts, ends)
    families = hash_ranges(lower, starts, np.minimum(ends, starts + FAMILY_LETTERS)) >> np.uint64(64 - FAMILY_BITS)
    return hashes, families, hashes >> np.uint64(64 - WORD_BITS), owners(np.searchsorted(starts, bounds))


def word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """From ``text`` and ``toxic``: distinct words before each family and each word, by class (ordinary, toxic)."""
    buckets = partitions(texts.sparkSession)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch, limit=16 << 20):
                hashes, families, words, owner = _slots(data, bounds)
                before = np.zeros(len(hashes), np.uint64)
                same = owner[1:] == owner[:-1]
                before[1:][same] = hashes[:-1][same] & np.uint64((1 << 21) - 1)
                toxic = batch.column("toxic").slice(first, last - first).to_numpy(zero_copy_only=False)[owner] > 0
                # 20 bits of family, 1 of class, 22 of word and 21 of the word before
                packed = np.unique(families << np.uint64(44) | toxic.astype(np.uint64) << np.uint64(43) | words << np.uint64(21) | before)
                bucket = ((packed >> np.uint64(44)) * np.uint64(buckets) >> np.uint64(FAMILY_BITS)).astype(np.int32)
                names, firsts = np.unique(bucket, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(names), rows_of(packed, np.append(firsts, len(packed)))], ["bucket", "pairs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [numbers(b.column("pairs"), np.uint64) for b in batches]
        packed = np.unique(np.concatenate([np.empty(0, np.uint64), *found]))
        words, n_words = np.unique((packed >> np.uint64(21)) & np.uint64((1 << 23) - 1), return_counts=True)
        by_family = np.unique((packed >> np.uint64(43)) << np.uint64(21) | packed & np.uint64((1 << 21) - 1)) >> np.uint64(21)
        families, n_families = np.unique(by_family, return_counts=True)
        for kind, slots, n in ((0, families, n_families), (1, words, n_words)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), kind, np.int32)), pa.array(slots.astype(np.int32)), pa.array(n.astype(np.int64))], ["kind", "slot", "n"])

    counted = (texts.select("text", "toxic").mapInArrow(pairs, "bucket int, pairs binary").repartitionById(buckets, F.col("bucket"))
               .mapInArrow(count, "kind int, slot int, n long").groupBy("kind", "slot").agg(F.sum("n").alias("n")).toArrow())
    kind, slot, n = (counted.column(c).to_numpy() for c in ("kind", "slot", "n"))
    families, words = np.zeros((2, 1 << FAMILY_BITS), np.float32), np.zeros((2, 1 << WORD_BITS), np.float32)
    for table, which, of in ((families, 0, slot & 1), (words, 1, slot >> WORD_BITS)):
        at = kind == which
        table[of[at], (slot[at] >> 1) if which == 0 else (slot[at] & ((1 << WORD_BITS) - 1))] = n[at]
    return families, words


def log_ratios(family_counts: np.ndarray, word_counts_: np.ndarray, totals: list[tuple[float, float, float, float]]) -> np.ndarray:
    """Log-likelihood under the toxic model less that under the ordinary one, for words with these counts by class.

    ``totals`` has for each class the sums and the numbers of entries of its family and word counts.
    """
    shared_family = (family_counts.sum(0) + 0.5) / (sum(t[0] for t in totals) + 1)
    shared_word = np.minimum(1, np.maximum(1, word_counts_.sum(0)) / np.maximum(1, family_counts.sum(0)))
    logs = []
    for of_family, of_word, (family_sum, word_sum, family_types, word_types) in zip(family_counts, word_counts_, totals):
        family = (np.maximum(of_family - DISCOUNT, 0) + DISCOUNT * family_types * shared_family) / family_sum
        logs.append(np.log((np.maximum(of_word - DISCOUNT, 0) + DISCOUNT * word_types * family * shared_word) / word_sum))
    return logs[1] - logs[0]


def text_levels(ratios: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each text's summed log-likelihood ratios beyond ``NEUTRAL``, by the root of its length: chance adds up that fast."""
    total = np.append(0, np.cumsum(np.maximum(ratios - NEUTRAL, 0)))
    return (total[firsts[1:]] - total[firsts[:-1]]) / np.sqrt(np.diff(firsts) + SHORT)


def levels(texts: DataFrame, families: np.ndarray, words: np.ndarray) -> DataFrame:
    """``row``, ``id`` and ``level`` of every whole text."""
    totals = [(float(f.sum(dtype=np.float64)), float(w.sum(dtype=np.float64)), float((f > 0).sum()), float((w > 0).sum())) for f, w in zip(families, words)]
    model = texts.sparkSession.sparkContext.broadcast((families, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families, words = model.value
        for batch in batches:
            for first, last, data, bounds in blocks(batch):
                _, family, word, owner = _slots(data, bounds)
                ratios = log_ratios(families[:, family], words[:, word], totals)
                level = text_levels(ratios, np.searchsorted(owner, np.arange(len(bounds))))
                yield pa.RecordBatch.from_arrays([*(batch.column(n).slice(first, last - first) for n in ("row", "id")), pa.array(level)], ["row", "id", "level"])

    return texts.mapInArrow(run, "row long, id long, level double")


def toxicity(documents: DataFrame, labels: DataFrame, training: Column | None = None, threshold: float = 0.7) -> DataFrame:
    """``row`` (the row's key), ``id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document.

    The models learn from the documents that ``labels`` marks (``doc_id``, ``toxic``), or from those of
    them for which ``training`` holds, a condition on ``id``.
    """
    marks = labels.where(column("toxic").isNotNull() & column("doc_id").isNotNull()).select(id_of("doc_id").alias("id"), column("toxic").cast("int").alias("toxic")).distinct()
    marks = marks if training is None else marks.where(training)
    texts = rows_and_text(documents)
    # the condition on both sides, so that other texts need not be shuffled
    of_interest = texts if training is None else texts.where(training)
    families, words = word_counts(of_interest.join(marks.hint("merge"), "id"))
    if not families[0].any() or not families[1].any():
        return texts.select("row", "id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    found = kept(levels(texts, families, words), "toxic-levels")
    known = found.join(marks, "id")
    edges = known.agg(F.percentile_approx(F.when(F.col("toxic") == 0, F.col("level")), 0.999, 10_000), F.percentile_approx(F.when(F.col("toxic") == 1, F.col("level")), 0.05, 10_000)).first()
    gap = max(edges[1] - edges[0], 0.05)
    # the threshold lies a little nearer to toxic texts: new ordinary texts hold words that training has not seen
    middle = edges[0] + 0.6 * gap
    odds = float(np.log(threshold / (1 - threshold)))
    score = 1 / (1 + F.exp(-(F.lit(odds) + (F.col("level") - F.lit(middle)) * F.lit(6 / gap))))
    return found.select("row", "id", score.alias("score"), (F.col("level") >= F.lit(middle)).cast("int").alias("predicted"))


def held_out(name: str = "id") -> Column:
    """Documents that never train a model: crc32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(id_back(name).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` of those that are not held out."""
    found = toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out())
    return found.select(id_back().alias("doc_id"), held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
