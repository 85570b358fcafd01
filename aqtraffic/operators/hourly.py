"""Hour-of-day profiles, the study's hour join and its closed forms, and correlations.

The study joins every traffic point to every reading of the same hour of day, then counts
and sums over that join. For an hour with n points and m readings the join has n*m rows,
which grows with the product of the two tables. Everything the study derives from it
follows from per-hour counts, so the aggregate jobs here compute those closed forms from
two small grouped tables; the literal join stays available for the row-level outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import pearson
from ..functions.timefmt import date_of, day_range, hour_of
from ..schemas import INDICATOR_COLUMNS, INDICATORS


def traffic_hourly(points: DataFrame) -> DataFrame:
    """Rows per hour of day of ``ts``: ``hour``, ``traffic_count``; empty hours are absent."""
    return points.groupBy(hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("traffic_count"))


def readings_hourly(readings: DataFrame) -> DataFrame:
    """Per hour of day and indicator: mean of non-null values and row count, over all days."""
    return readings.groupBy(hour_of("ts").alias("hour"), "indicator").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings"))


def join_hourly(readings_h: DataFrame, traffic_h: DataFrame) -> DataFrame:
    """Hourly means left-joined to hourly counts on the hour; an hour without traffic gets null.

    Both sides have at most 24 rows per indicator, so the traffic side is broadcast.
    """
    return readings_h.join(F.broadcast(traffic_h), "hour", "left")


def traffic_correlation(readings_h: DataFrame, traffic_h: DataFrame) -> DataFrame:
    """Per indicator, Pearson r of hourly mean level and hourly traffic count, aligned on the hour."""
    joined = join_hourly(readings_h, traffic_h)
    pairs = F.when(F.col("mean_value").isNotNull() & F.col("traffic_count").isNotNull(), F.lit(1))
    return joined.groupBy("indicator").agg(
        F.count(pairs).alias("hours"),
        pearson(F.col("mean_value"), F.col("traffic_count").cast("double")).alias("r"))


def hourly_profile(traffic_h: DataFrame, readings_h: DataFrame) -> DataFrame:
    """Wide profile per hour: traffic count and each pollutant's mean level (null if absent)."""
    wide = readings_h.groupBy("hour").agg(
        *[F.max(F.when(F.col("indicator") == name, F.col("mean_value"))).alias(INDICATOR_COLUMNS[name])
          for name in INDICATORS])
    cols = ["pm25", "no2", "ozone", "co", "so2"]
    return (traffic_h.join(wide, "hour", "full")
            .select(F.col("hour").cast("int"), F.col("traffic_count").cast("long"), *cols))


# ------------------------------------------------------------------ the study's hour join

def readings_on_day(readings: DataFrame, day: str) -> DataFrame:
    return readings.filter(day_range("ts", day))


# Largest reading side sent to every task: five narrow columns, about 80 bytes a row in
# memory, so at most about 20 MB per copy.
HOUR_JOIN_BROADCAST_ROWS = 250_000

# Joined rows that a task makes on average once the points are dealt out.
HOUR_JOIN_TASK_ROWS = 10_000_000


def deal_out_points(points: DataFrame, day_readings: DataFrame) -> DataFrame:
    """Stored points, dealt out by key if their hour join makes more rows than one round of tasks should.

    They lie in order of time in a few files, so each file's task would make all joined rows of one
    part of the day. More readings than are broadcast need none of this: that join spreads the points itself.
    """
    if day_readings.count() > HOUR_JOIN_BROADCAST_ROWS:
        return points
    rows = hour_fanout_counts(points, day_readings).agg(F.sum("traffic_count")).first()[0] or 0
    tasks = rows // HOUR_JOIN_TASK_ROWS
    if tasks <= points.sparkSession.sparkContext.defaultParallelism:
        return points
    return points.repartition(tasks, "source", "line_no")


def hour_join(points: DataFrame, day_readings: DataFrame, broadcast_rows: int = HOUR_JOIN_BROADCAST_ROWS,
              salt: int | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Left join of points to readings on hour of day alone: n*max(m, 1) rows per hour.

    ``carry`` names further columns of the points to keep; joining them on afterwards would shuffle the whole result.

    Only 24 keys exist, so a hash join would leave all but 24 tasks idle and put a whole
    hour in one task. The reading side is counted first: when it has at most
    ``broadcast_rows`` rows it is broadcast and the points stream through unshuffled;
    otherwise each hour's readings are spread over ``salt`` sub-keys and each point is
    sent to all of them, so an hour's output is split across that many tasks.
    """
    left = points.select("source", "line_no", "ts", hour_of("ts").alias("hour"), *carry)
    right = day_readings.select(hour_of("ts").alias("hour"), "location", F.col("ts").alias("reading_ts"),
                                "indicator", "value")
    if right.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return left.join(F.broadcast(right), "hour", "left").select(
            *left.columns, "location", "reading_ts", "indicator", "value")
    n_salt = salt or max(2, min(1024, right.count() // max(broadcast_rows, 1) + 1))
    right_s = right.withColumn("_salt", (F.abs(F.xxhash64("location", "reading_ts", "indicator", "value"))
                                         % n_salt).cast("int"))
    left_s = left.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salt - 1))))
    matched = left_s.join(right_s, ["hour", "_salt"], "inner").drop("_salt")
    hours_with = right.select("hour").distinct()
    unmatched = left.join(F.broadcast(hours_with), "hour", "left_anti").select(
        *left.columns, F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("timestamp_ntz").alias("reading_ts"), F.lit(None).cast("string").alias("indicator"),
        F.lit(None).cast("double").alias("value"))
    return matched.select(*unmatched.columns).unionByName(unmatched)


def hour_fanout_counts(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Per hour: n points, m readings and n*max(m, 1), the study's count after its hour join."""
    n = traffic_hourly(points).withColumnRenamed("traffic_count", "n")
    m = readings.groupBy(hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("m"))
    return (n.join(m, "hour", "left").fillna(0, ["m"])
            .withColumn("traffic_count", F.col("n") * F.greatest(F.col("m"), F.lit(1))))


def attach_group_count(joined: DataFrame, points: DataFrame, day_readings: DataFrame) -> DataFrame:
    """Each row plus the number of joined rows of its ``hour``, n*max(m, 1).

    ``joined`` is the hour join, or the points before it: then the count is looked up once a point.

    The count comes from the 24-row closed form joined back by broadcast, not from a
    window over the join, which would run in at most 24 tasks.
    """
    counts = hour_fanout_counts(points, day_readings).select("hour", "traffic_count")
    return joined.join(F.broadcast(counts), "hour", "left").select(*joined.columns, "traffic_count")


def joined_hourly_stats(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Per hour and pollutant over the full hour join, without building it.

    ``mean_value`` is the hour's mean for the pollutant; ``count_sum`` is the sum of the
    carried counts n*m over that pollutant's joined rows, n*n*m*m_i, as a double: at billions of
    points an hour the product has more digits than a decimal holds.
    """
    n = traffic_hourly(points).withColumnRenamed("traffic_count", "n")
    per_ind = readings.groupBy(hour_of("ts").alias("hour"), "indicator").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("m_i"))
    m = per_ind.groupBy("hour").agg(F.sum("m_i").alias("m"))
    out = per_ind.join(m, "hour").join(n, "hour")
    count_sum = F.col("n").cast("double") * F.col("n") * F.col("m") * F.col("m_i")
    return out.select("hour", "indicator", "mean_value", count_sum.alias("count_sum"))


def joined_hourly_total(stats: DataFrame) -> DataFrame:
    """Per hour, the summed counts of all pollutants: (n*m)^2."""
    return stats.groupBy("hour").agg(F.sum("count_sum").alias("total"))


def joined_correlation(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Per pollutant, r of hourly mean level and the hour's summed joined count."""
    j = stats.join(F.broadcast(totals), "hour")
    pairs = F.when(F.col("mean_value").isNotNull() & F.col("total").isNotNull(), F.lit(1))
    return j.groupBy("indicator").agg(F.count(pairs).alias("hours"),
                                      pearson(F.col("mean_value"), F.col("total")).alias("r"))


def location_mean(readings: DataFrame, day: str) -> DataFrame:
    """One day's mean per location across all pollutants, with the row count."""
    return readings_on_day(readings, day).groupBy("location").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings"))


def daily_pivot(readings: DataFrame) -> DataFrame:
    """Mean of each pollutant per location and calendar day; days with every mean null are absent."""
    wide = readings.groupBy("location", date_of("ts").alias("day")).agg(
        *[F.avg(F.when(F.col("indicator") == name, F.col("value"))).alias(INDICATOR_COLUMNS[name])
          for name in INDICATORS])
    return wide.filter(F.coalesce(*[F.col(INDICATOR_COLUMNS[n]) for n in INDICATORS]).isNotNull())
