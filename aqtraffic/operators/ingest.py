"""Typed, de-duplicated tables from the raw deliveries, with quarantines and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import to_utm
from ..functions.text import collapse_ws, indicator_name, nan_to_null
from ..functions.timefmt import clock_is_valid, parse_clock, parse_reading_time, strip_ws

TRAFFIC_COLUMNS = ["source", "split", "line_no", "ts", "image_idx", "latitude", "longitude", "altitude",
                   "arrived_at"]
READING_COLUMNS = ["location", "ts", "indicator", "value", "latitude", "longitude"]


# ---------------------------------------------------------------- traffic frames

def latest_delivery(frames: DataFrame, keys=("source", "line_no"), order="arrived_at") -> DataFrame:
    """One row per key: the delivery with the latest ``arrived_at``.

    Rows meet by key before they are compared: few are copies, so combining them in the tasks that
    read them would only sort every row once more. Ties on ``arrived_at`` are broken by the whole
    row, which keeps the result the same on every run.
    """
    others = [c for c in frames.columns if c not in keys]
    packed = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in others if c != order])
    best = frames.repartition(*keys).groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) if c != order else F.col("_best._o").alias(c)
                                for c in others]).select(*frames.columns)


def ingest_traffic_frames(frames: DataFrame) -> DataFrame:
    """Typed traffic rows: one per (source, line_no), ts parsed, raw text kept as ``raw_timestamp``.

    Nothing is repaired; rows whose time does not parse keep a null ``ts`` and are the
    quarantine (see :func:`traffic_quarantine`).
    """
    latest = latest_delivery(frames)
    return latest.select(
        "source", "split", "line_no", parse_clock("timestamp").alias("ts"), "image_idx", "latitude",
        "longitude", "altitude", "arrived_at", F.col("timestamp").alias("raw_timestamp"))


def traffic_quarantine(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("ts").isNull()).select("source", "split", "line_no", "raw_timestamp", "arrived_at")


def traffic_quality_report(frames: DataFrame) -> DataFrame:
    """Per delivering folder and split: delivered, repeated, late-arrival span and defect counts."""
    per_line = frames.groupBy("source", "split", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.struct("arrived_at", "timestamp", "latitude", "longitude", "altitude")).alias("_row"),
        F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last"))
    return per_line.groupBy("source", "split").agg(
        F.sum("_copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeats"),
        F.count_if(~clock_is_valid("_row.timestamp")).alias("bad_ts"),
        F.count_if(F.col("_row.latitude").isNull() | F.col("_row.longitude").isNull()).alias("null_coords"),
        F.count_if(F.col("_row.altitude").isNull()).alias("null_altitude"),
        F.min("_first").alias("first_arrival"), F.max("_last").alias("last_arrival"))


# ---------------------------------------------------------------- air readings

def normalise_readings(readings: DataFrame) -> DataFrame:
    """Readings with location collapsed, indicator matched, ts parsed and NaN values as null.

    Adds ``raw_indicator`` and a boolean ``_valid`` (indicator known and time parsed).
    """
    ind = indicator_name("indicator")
    ts = parse_reading_time("date", "time")
    out = readings.select(
        collapse_ws("location").alias("location"), ts.alias("ts"), ind.alias("indicator"),
        nan_to_null("value").alias("value"), F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("indicator").alias("raw_indicator"), F.col("date").alias("raw_date"), F.col("time").alias("raw_time"))
    return out.withColumn("_valid", F.col("indicator").isNotNull() & F.col("ts").isNotNull())


def ingest_air_readings(readings: DataFrame) -> DataFrame:
    """Clean long readings table: normalised, valid rows only, exact repeats counted once.

    Conflicting corrections (one key, several values) are all kept.
    """
    norm = normalise_readings(readings).filter("_valid")
    return norm.select(*READING_COLUMNS).dropDuplicates(READING_COLUMNS)


def readings_quarantine(readings: DataFrame) -> DataFrame:
    norm = normalise_readings(readings)
    return norm.filter(~F.col("_valid")).select(
        "location", "raw_date", "raw_time", "raw_indicator", "value", "latitude", "longitude",
        F.when(F.col("indicator").isNull(), F.lit("unknown indicator")).otherwise(F.lit("bad date or time"))
        .alias("reason"))


def reading_conflicts(clean: DataFrame) -> DataFrame:
    """Keys (location, ts, indicator) holding more than one distinct row, one row per key and value.

    Each row gives the value, its copies, and the key's ``rows`` and ``distinct_values``. The
    report is long rather than one array per key, so a key with very many corrections is
    streamed as rows and never gathered into one value; both counts come from grouped
    aggregates with map-side combining.
    """
    key = ["location", "ts", "indicator"]
    per_value = clean.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("copies"))
    per_key = (per_value.groupBy(*key).agg(F.sum("copies").alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_values"))
               .filter(F.col("rows") > 1))
    return per_value.join(per_key, key).select(*key, "value", "copies", "rows", "distinct_values")


def readings_coverage(clean: DataFrame) -> DataFrame:
    """Per location and pollutant: counts, null and negative values, conflicting keys, time span."""
    per_key = clean.groupBy("location", "indicator", "ts").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.count_if(F.col("value") < 0).alias("_neg"))
    return per_key.groupBy("location", "indicator").agg(
        F.sum("_rows").alias("readings"), F.sum("_nulls").alias("null_values"),
        F.sum("_neg").alias("negative_values"), F.count_if(F.col("_rows") > 1).alias("conflict_keys"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


# ---------------------------------------------------------------- stations and boundaries

def ingest_stations(stations: DataFrame, zone: int = 44) -> DataFrame:
    """Stations with an id by stored name order, a cleaned name and UTM metres.

    The station list is a small fixed dimension, so one ordered window over it is cheap.
    """
    w = Window.orderBy(F.col("site_name"))
    out = stations.select(
        (F.row_number().over(w) - 1).cast("int").alias("site_id"),
        collapse_ws("site_name").alias("site_name"), F.col("site_name").alias("raw_name"),
        "board", "city", "latitude", "longitude")
    return to_utm(out, zone=zone)


def ingest_boundaries(boundaries: DataFrame) -> DataFrame:
    """Regions as multipolygons with part and hole counts and a bounding box."""
    rings = F.flatten(F.col("polygons"))
    vertices = F.flatten(rings)
    lons = F.transform(vertices, lambda v: v[0])
    lats = F.transform(vertices, lambda v: v[1])
    return boundaries.select(
        strip_ws("region_name").alias("region_name"), "polygons",
        F.size("polygons").cast("int").alias("parts"),
        F.aggregate(F.col("polygons"), F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0)))
        .cast("int").alias("holes"),
        F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"))
