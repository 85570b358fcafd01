"""Ordered scans over a whole table without a single-partition window.

Forward fill, gap-free row numbers and running sums all need the rows in one global
order. A window without ``partitionBy`` would pull the whole table into one task. Instead:

1. range-partition the rows on the full sort key (``repartitionByRange`` splits even a key
   value held by a third of the rows, because later key columns break it up), tag each row
   with its range number and materialise that with ``checkpoint()`` so the tag is fixed;
2. run the window inside each range;
3. reduce each range to one row (its count, sum or last non-null value), scan that small
   table in order, and join the carry-in back by range number.

The ranges are contiguous in sort order, so a running value is the range's own running
value combined with the carry-in of all earlier ranges. ``by`` columns restart the scan per
group; they lead the sort key, so a range holds pieces of consecutive groups.

Where no single time holds many rows, :func:`time_ranges` gives the range number as a plain function of the
time. Nothing is materialised then, and one shuffle on the number serves all steps that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_buckets

BUCKET = "_range"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def bucketize(df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Tag rows with ``_range``, a range number monotone in ``keys``, and materialise it."""
    n = buckets or default_buckets(df.sparkSession)
    tagged = df.repartitionByRange(n, *_cols(keys)).withColumn(BUCKET, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


#: Rows that share a range of time, and the most ranges.
RANGE_ROWS, RANGES = 100_000, 1024


def time_ranges(df: DataFrame, time: str, buckets: int | None = None) -> tuple[DataFrame, int]:
    """Rows tagged with ``_range``, a number that grows with ``time`` (never null) and is the same for equal times.

    The second value is the number of ranges.
    """
    seconds = F.col(time).cast("timestamp").cast("double")
    found = df.agg(F.count("*").alias("n"), F.percentile_approx(seconds, [i / RANGES for i in range(1, RANGES)]).alias("cuts")).first()
    n = min(buckets or -(-found["n"] // RANGE_ROWS), RANGES)
    cuts = sorted({found["cuts"][i * RANGES // n - 1] for i in range(1, n)}) if found["cuts"] else []
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0)), 1
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_seconds", outputCol=BUCKET)
    return ranges.transform(df.withColumn("_seconds", seconds)).drop("_seconds").withColumn(BUCKET, F.col(BUCKET).cast("int")), len(cuts) + 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` with nulls equal; the small right side's keys are renamed first."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    if len(keys) == 1:  # a row a range
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_rk_{k}" for k in keys])


def _prepare(df: DataFrame, order_by: Sequence[str], by: Sequence[str], bucket_col: str | None,
             buckets: int | None) -> tuple[DataFrame, str]:
    if bucket_col:
        return df, bucket_col
    return bucketize(df, list(by) + list(order_by), buckets), BUCKET


def forward_fill(df: DataFrame, order_by: Sequence[str], cols: Sequence[str], by: Sequence[str] = (),
                 bucket_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Replace each null in ``cols`` by the last earlier non-null value of the same column.

    Order is ``order_by`` (ascending, nulls first), restarted for each ``by`` group. Leading
    nulls stay null. The result keeps the range column for later ordered steps. With ``bucket_col``,
    ``buckets`` tasks share the ranges.
    """
    data, bcol = _prepare(df, order_by, by, bucket_col, buckets)
    part = list(by) + [bcol]
    running = Window.partitionBy(*part).orderBy(*_cols(order_by)).rowsBetween(Window.unboundedPreceding, 0)
    placed = data.repartition(buckets, bcol) if bucket_col and buckets else data
    local = placed.withColumns({f"_ff_{c}": F.last(c, ignorenulls=True).over(running) for c in cols})
    order_struct = F.struct(*_cols(order_by))
    summary = data.groupBy(*part).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_last_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                    for c in cols])
    joined = _null_safe_join(local, carry, part)
    filled = joined.withColumns({c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_carry_{c}")) for c in cols})
    keep = [c for c in df.columns if c != bcol] + [bcol]
    return filled.select(*keep)


def row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_id", by: Sequence[str] = (),
              bucket_col: str | None = None, buckets: int | None = None,
              keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``, the 0-based gap-free position of each row in order (per ``by`` group).

    Rows are read twice, for their place within the range and for the sizes of the ranges. ``keep`` may write
    them in between and return what it wrote, so that costly rows are made once.
    """
    data, bcol = _prepare(df, order_by, by, bucket_col, buckets)
    part = list(by) + [bcol]
    w = Window.partitionBy(*part).orderBy(*_cols(order_by))
    local = data.withColumn("_local_pos", F.row_number().over(w) - 1)
    if keep:
        data = local = keep(local)
    counts = data.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(local, offsets, part)
    out = joined.withColumn(name, (F.col("_local_pos") + F.col("_offset")).cast("long"))
    return out.drop("_local_pos", "_offset")


def running_sum(df: DataFrame, order_by: Sequence[str], value: str, name: str, by: Sequence[str] = (),
                bucket_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``value`` over this and all earlier rows (nulls add 0)."""
    data, bcol = _prepare(df, order_by, by, bucket_col, buckets)
    part = list(by) + [bcol]
    v = F.coalesce(F.col(value), F.lit(0))
    w = Window.partitionBy(*part).orderBy(*_cols(order_by)).rowsBetween(Window.unboundedPreceding, 0)
    local = data.withColumn("_local_sum", F.sum(v).over(w))
    totals = data.groupBy(*part).agg(F.sum(v).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.sum("_total").over(earlier).alias("_offset"))
    joined = _null_safe_join(local, offsets, part)
    out = joined.withColumn(name, F.col("_local_sum") + F.coalesce(F.col("_offset"), F.lit(0)))
    return out.drop("_local_sum", "_offset")
