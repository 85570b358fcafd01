"""Quality rules whose limits follow the data: quantile sketches per language and source.

A text's signals (symbols per word, repeated lines, repeated three-word windows, word length) are
compared with what is usual for its language and source. Each group keeps one mergeable quantile
sketch per signal; a limit lies well above the group's upper quantiles, so a group of ordinary
texts loses next to nothing, however large or small its usual values are. In groups of few documents the
merged sketches of their language count as well.

Defined cases: a null text has no words and fails the base rule; null ``lang`` or ``source`` form
groups of their own; repeated rows are judged row by row; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import column, id_back, id_of, kept, read, row_key
from .words import blocks, covered, hash_ranges, mix, owners, runs, window_hashes, words

#: Characters that mark tables, markup and debris rather than prose.
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Signals with the least distance that counts as unusual, where a group's texts hardly differ.
SIGNALS = {"symbol_share": 0.01, "dup_line_share": 0.05, "repeat_share": 0.05, "word_length": 0.1}
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def _again(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of these have an earlier equal."""
    keys = mix(values + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return several, later


def _counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each text of a block the values of ``COUNTS``."""
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
    starts, ends, firsts = words(data, bounds)
    hashes, owner = hash_ranges(data, starts, ends), owners(firsts)

    line_starts, line_ends = runs(data != 10, bounds)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    _, repeated = _again(hash_ranges(data, line_starts, line_ends), line_owner)
    by_line = lambda which: np.bincount(line_owner[which], minlength=len(bounds) - 1)

    triples = window_hashes(hashes, 3)
    whole = np.flatnonzero(owner[: len(triples)] == owner[2:][: len(triples)])
    several, _ = _again(triples[whole], owner[whole])
    inside = covered(whole[several], 3, len(hashes))
    return [
        np.diff(firsts), total(~IS_SPACE_OR_TAIL[data]), total(_IS_SYMBOL[data]), by_line(np.ones(len(line_owner), bool)), by_line(repeated),
        np.diff(np.concatenate([[0], np.cumsum(inside)])[firsts]),
    ]


#: Bytes that do not begin a character of a word: white space, and the later bytes of a UTF-8 character.
IS_SPACE_OR_TAIL = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, bounds in blocks(batch):
            columns = [pa.array(np.asarray(c, np.int64)) for c in _counts(data, bounds)]
            others = [batch.column(n).slice(first, last - first) for n in ("row", "id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*others, *columns], ["row", "id", "lang", "source", *COUNTS])


def text_counts(documents: DataFrame) -> DataFrame:
    """``row``, ``id``, ``lang``, ``source`` and the counts of every whole text."""
    rows = documents.select(
        row_key(documents).alias("row"), id_of("doc_id").alias("id"), column("lang").cast("string").alias("lang"), column("source").cast("string").alias("source"),
        F.coalesce(column("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(_count_batches, "row long, id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def with_signals(counts: DataFrame) -> DataFrame:
    """Shares with a little weight on zero, so that one mark in a short text is no extreme value."""
    return counts.withColumns({
        "symbol_share": F.col("n_symbols") / (F.col("n_words") + 20),
        "dup_line_share": F.col("n_dup_lines") / (F.col("n_lines") + 5),
        "repeat_share": F.col("n_repeat_words") / (F.col("n_words") + 20),
        "word_length": F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)),
    })


def limits(signals: DataFrame, reach: float = 3.0, alike: int = 100) -> DataFrame:
    """The highest usual value of each signal per ``lang`` and ``source``.

    The limit is what 85 in 100 of the group's texts stay below, plus ``reach`` times its distance from the
    median (or the least distance of ``SIGNALS``). The fewer documents a group has, the more its language's
    merged sketch counts beside its own: both weigh the same at ``alike`` documents.
    """
    sketches = signals.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS))
    per_lang = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(s).alias(f"lang_{s}") for s in SIGNALS))
    both = sketches.join(per_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("own", F.col("n") / (F.col("n") + alike))

    def limit(signal: str):
        middle, high = (F.col("own") * F.kll_sketch_get_quantile_double(signal, F.lit(q)) + (1 - F.col("own")) * F.kll_sketch_get_quantile_double(f"lang_{signal}", F.lit(q)) for q in (0.5, 0.85))
        return (high + reach * F.greatest(high - middle, F.lit(SIGNALS[signal]))).alias(f"most_{signal}")

    return both.select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), *map(limit, SIGNALS))


def quality_verdicts(documents: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per document: its key ``row`` and its counts, ``base_failed``, and ``kept``.

    The base rule fails texts of fewer than ``least_words`` words, or with more than
    ``most_repeated`` percent of their words in repeated three-word windows.
    """
    signals = with_signals(kept(text_counts(documents), "text-counts")).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    usual = kept(limits(signals.where(~F.col("base_failed"))), "quality-limits")
    joined = signals.join(usual, F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source")), "left")
    within = F.lit(True)
    for s in SIGNALS:
        within = within & F.coalesce(F.col(s) <= F.col(f"most_{s}"), F.lit(True))
    return joined.select(
        "row", id_back().alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of the whole ``documents`` table."""
    return quality_verdicts(read(spark, folder, "documents")).drop("row")
