"""The study's traffic cleaning: stack folders, order by time, forward-fill, de-duplicate, number."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FRAME_VALUE_COLUMNS
from .columns import check_same_columns, null_profile
from .ordered import BUCKET, forward_fill, row_index, time_ranges

ORDER = ["ts", "source", "line_no"]
CLEAN_COLUMNS = ["row_id", "source", "line_no", "ts", "image_idx", "latitude", "longitude", "altitude"]


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Stack tables with identical column lists, keeping duplicates."""
    first = dfs[0]
    for other in dfs[1:]:
        check_same_columns(first, other)
    out = first
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def split_rows(typed: DataFrame, split: str) -> DataFrame:
    """Typed rows of one split with a parsed time, in the cleaning's column set."""
    return (typed.filter((F.col("split") == split) & F.col("ts").isNotNull())
            .select("source", "line_no", "ts", *FRAME_VALUE_COLUMNS))


def folder_columns(typed: DataFrame, split: str) -> DataFrame:
    """Per folder of a split, the value columns it actually carries (any non-null value)."""
    rows = typed.filter(F.col("split") == split)
    carried = [F.when(F.count(c) > 0, F.lit(c)) for c in FRAME_VALUE_COLUMNS]
    return rows.groupBy("source").agg(F.concat_ws(",", *carried).alias("columns"))


def check_folder_columns(typed: DataFrame, split: str) -> DataFrame:
    """Raise if the table lacks a column that frames are delivered with; returns the per-folder listing.

    A folder whose column holds nothing but nulls still has that column: its values are filled
    from earlier rows like any other null.
    """
    if missing := [c for c in FRAME_VALUE_COLUMNS if c not in typed.columns]:
        raise ValueError(f"folders of split {split!r} lack the columns {missing}")
    return folder_columns(typed, split)


def fill_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Null counts per column before and after forward filling."""
    cols = ["ts", *FRAME_VALUE_COLUMNS]
    b = null_profile(before.select(*cols)).withColumn("stage", F.lit("before"))
    a = null_profile(after.select(*cols)).withColumn("stage", F.lit("after"))
    return b.unionByName(a)


def clean_traffic_points(typed: DataFrame, split: str = "train", with_row_id: bool = True,
                         buckets: int | None = None, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clean points of one split.

    Order is (ts, source, line_no) across all folders; nulls in the value columns take the
    last earlier non-null value; rows equal in ts and the filled values keep only the first
    in order; ``row_id`` is the gap-free position of kept rows. ``keep`` is that of :func:`row_index`.

    Rows of one time share a range, so filling, comparing and numbering all work on one shuffle by range.
    """
    rows, ranges = time_ranges(split_rows(typed, split), "ts", buckets)
    filled = forward_fill(rows, ORDER, FRAME_VALUE_COLUMNS, bucket_col=BUCKET, buckets=ranges)
    return _first_of_equal(filled, [BUCKET, "ts", *FRAME_VALUE_COLUMNS], with_row_id, keep)


def clean_traffic_by_source(typed: DataFrame, split: str = "train", buckets: int | None = None) -> DataFrame:
    """As :func:`clean_traffic_points`, but filling only within each folder.

    Rows equal in source, ts and the filled values keep only the first in order.
    """
    rows = split_rows(typed, split)
    filled = forward_fill(rows, ["ts", "line_no"], FRAME_VALUE_COLUMNS, by=["source"], buckets=buckets)
    kept = _first_of_equal(filled.drop(BUCKET), ["source", "ts", *FRAME_VALUE_COLUMNS], with_row_id=False)
    return row_index(kept, ORDER, buckets=buckets).select(*CLEAN_COLUMNS)


def _first_of_equal(filled: DataFrame, same: list[str], with_row_id: bool,
                    keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep the first row in (ts, source, line_no) order of each set of rows equal in ``same``.

    A grouped minimum rather than a window: map-side combining collapses a heavily repeated
    point before the shuffle. Nulls compare equal in grouping.
    """
    rest = [c for c in ["source", "line_no", BUCKET] if c not in same and c in filled.columns]
    kept = filled.groupBy(*same).agg(F.min(F.struct(*rest)).alias("_first"))
    kept = kept.select(*[F.col(f"_first.{c}").alias(c) for c in rest], *same)
    if not with_row_id:
        return kept.select(*[c for c in CLEAN_COLUMNS if c in kept.columns],
                           *([BUCKET] if BUCKET in kept.columns else []))
    numbered = row_index(kept, ORDER, bucket_col=BUCKET, keep=keep)
    return numbered.select(*CLEAN_COLUMNS)
