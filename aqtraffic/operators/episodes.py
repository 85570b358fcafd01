"""Unbroken runs of values above a limit, over tables of any size.

Within a group, all values of a run have the same number of values at or below the limit before them. That
number comes from the ordered running sum, which carries over from range to range, so a run may span any number
of tasks and a group may hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import running_sum


def highest_levels(readings: DataFrame, indicator: str) -> DataFrame:
    """One level per location and time: the highest of the indicator's non-null values."""
    own = readings.where((F.col("indicator") == indicator) & F.col("value").isNotNull())
    return own.groupBy("location", "ts").agg(F.max("value").alias("level"))


def runs_above(levels: DataFrame, limit: float, buckets: int | None = None) -> DataFrame:
    """Longest runs of consecutive levels above ``limit`` per location: start, end, number, peak and mean."""
    ends = levels.withColumn("_ends", (F.col("level") <= limit).cast("long"))
    numbered = running_sum(ends, ["ts"], "_ends", "_run", by=["location"], buckets=buckets)
    return numbered.where(F.col("level") > limit).groupBy("location", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("readings"),
        F.max("level").alias("peak"), F.avg("level").alias("mean_level")).drop("_run")
