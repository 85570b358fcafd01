"""What stands at a monitoring station: its readings by name, and the traffic nearest to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_ws
from ..functions.timefmt import hour_of
from ..schemas import INDICATOR_COLUMNS


def readings_at_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with the stored ``site_name`` of each station that their location names.

    Names are compared with white space collapsed; a location that fits several stations counts for each.
    """
    names = stations.select("site_name", collapse_ws("site_name").alias("_name"))
    return readings.join(names, collapse_ws("location") == F.col("_name")).drop("_name")


def one_station_each(matches: DataFrame) -> DataFrame:
    """Nearest-station matches with one station a point: of tied ones, the first name in binary order."""
    best = F.min(F.struct("site_name", "distance_meters")).alias("_best")
    return matches.groupBy("source", "line_no").agg(F.first("ts").alias("ts"), best).select(
        "source", "line_no", "ts", "_best.site_name", "_best.distance_meters")


def station_hour_join(matches: DataFrame, readings: DataFrame) -> DataFrame:
    """Per station, hour and indicator, what joining every traffic row to every reading of its station and hour gives.

    With n traffic rows and m readings, m_i of them of the indicator, the join counts n·m rows, and these counts
    sum to n·m·n·m_i over the indicator's joined rows. The rows themselves are never made.
    """
    traffic = matches.where("site_name IS NOT NULL").groupBy("site_name", hour_of("ts").alias("hour")).agg(F.count("*").alias("points"))
    levels = readings.groupBy("site_name", hour_of("ts").alias("hour"), "indicator").agg(
        F.count("*").alias("readings"), F.avg("value").alias("mean_value"))
    total = levels.groupBy("site_name", "hour").agg(F.sum("readings").cast("double").alias("_all"))
    joined = levels.join(total, ["site_name", "hour"]).join(traffic, ["site_name", "hour"])
    count = F.col("points").cast("double") * F.col("_all")
    return joined.select("site_name", "hour", "indicator", "points", "readings", "mean_value", count.alias("joined_count"),
                         (count * F.col("points") * F.col("readings")).alias("count_sum"))


def exposure(matches: DataFrame, readings: DataFrame) -> DataFrame:
    """Each point's one station, with the station's mean level of every pollutant in the point's hour of day."""
    means = [F.avg(F.when(F.col("indicator") == name, F.col("value"))).alias(column) for name, column in INDICATOR_COLUMNS.items()]
    levels = readings.groupBy(F.col("site_name").alias("_site"), hour_of("ts").alias("_hour")).agg(*means)
    points = one_station_each(matches).withColumn("hour", hour_of("ts"))
    joined = points.join(levels, (F.col("site_name") == F.col("_site")) & (F.col("hour") == F.col("_hour")), "left")
    return joined.select("source", "line_no", "hour", "site_name", "distance_meters", "pm25", "no2", "ozone", "co", "so2")
