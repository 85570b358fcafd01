"""Spatial jobs: projected points, nearest station and PM2.5 matches, regions and density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import from_utm, to_utm, wkt_point
from ..functions.stats import pearson, pearson_from_sums
from ..functions.text import collapse_ws
from ..functions.timefmt import hour_of
from ..operators import spatial as G
from ..operators.heat import hotspots, smoothed
from ..operators.ingest import ingest_boundaries as region_table
from ..operators.nearest import nearest
from ..session import new_output_dir
from ..sources.files import csv_text, sink_csv_lines, sink_parquet, sink_points_wkt
from ..sources.tables import read_parquet
from .common import clean_points, clean_readings, raw, stations
from .reference_sql import CLEAN_READINGS_CTE, clean_points_cte, pearson_sql, utm_sql, with_ctes

STATION_MATCH_COLUMNS = ["source", "line_no", "ts", "latitude", "longitude", "site_name", "station_latitude",
                         "station_longitude", "distance_meters"]
PM25_MATCH_COLUMNS = ["source", "line_no", "ts", "latitude", "longitude", "location", "reading_ts", "pm25",
                      "distance_meters"]


def _projected_points(spark: SparkSession, folder: str) -> DataFrame:
    pts = clean_points(spark, folder).select("source", "line_no", "ts", "latitude", "longitude")
    return to_utm(pts)


def ingest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with an id by stored name order, a cleaned name and UTM zone 44 north metres."""
    return stations(spark, folder)


def ingest_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Regions with trimmed names, their multipolygons, part and hole counts and bounding boxes."""
    return region_table(raw(spark, folder, "boundaries"))


def traffic_utm_points(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points with both coordinates, projected to UTM zone 44 north metres."""
    pts = clean_points(spark, folder).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return to_utm(pts.select("source", "line_no", "latitude", "longitude"))


def utm_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stations projected to UTM metres and back to degrees."""
    st = to_utm(raw(spark, folder, "stations").select("site_name", "latitude", "longitude"))
    return from_utm(st).select("site_name", "x", "y", "lat_back", "lon_back")


def station_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean point with its nearest station(s) by planar UTM distance, ties kept."""
    cands = G.station_candidates(raw(spark, folder, "stations"))
    matched = nearest(_projected_points(spark, folder), cands,
                        ["site_name", "station_latitude", "station_longitude"])
    return matched.select(*STATION_MATCH_COLUMNS)


def traffic_nearest_station(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nearest-station match of every clean point, written as CSV with a WKT point geometry."""
    out = out_dir or new_output_dir(spark, "traffic_nearest_station")
    return _write_matches(spark, station_matches(spark, folder), f"{out}/traffic_site_joined")


def _write_matches(spark: SparkSession, matched: DataFrame, path: str) -> DataFrame:
    """Write matched points once as Parquet, export that as CSV with WKT, and return the Parquet.

    The match is computed a single time; the CSV and the returned rows both come from the
    written table.
    """
    sink_parquet(matched, f"{path}_table")
    written = read_parquet(spark, f"{path}_table")
    sink_points_wkt(written, path)
    return written


def _pm25_readings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(spark, folder).filter(
        (F.col("indicator") == "PM2.5") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _nearest_positions(spark: SparkSession, folder: str, positions: DataFrame, payload: list[str],
                       keep_unmatched: bool) -> DataFrame:
    cands = G.position_candidates(positions, "reading_latitude", "reading_longitude")
    return nearest(_projected_points(spark, folder), cands, ["reading_latitude", "reading_longitude", *payload],
                     keep_unmatched=keep_unmatched)


#: Most readings sent to every task, and joined rows that a task makes on average.
SENT_READINGS, TASK_ROWS = 250_000, 2_000_000
_HERE = ["reading_latitude", "reading_longitude"]


def with_readings(near: DataFrame, readings: DataFrame, sent: int = SENT_READINGS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Matched points with every reading at their nearest position; without a position, one row with null readings.

    A point has as many rows as its position has readings, so the points are dealt out by the number of joined rows.
    More than ``sent`` readings are not sent to every task: the points of a position then go to several slots, each
    of which gets that position's readings.
    """
    held = readings.groupBy(*_HERE).agg(F.count(F.lit(1)).alias("_k"))
    rows = near.join(held, _HERE, "left").agg(F.sum(F.coalesce("_k", F.lit(1)))).first()[0] or 0
    tasks = rows // task_rows + 1
    sizes = held.agg(F.sum("_k").alias("readings"), F.count(F.lit(1)).alias("positions")).first()
    if (sizes["readings"] or 0) <= sent:
        return near.repartition(tasks, "source", "line_no").join(F.broadcast(readings), _HERE, "left")
    slots, keys = tasks // sizes["positions"] + 1, [*_HERE, "_slot"]
    points = near.withColumn("_slot", F.pmod(F.xxhash64("source", "line_no"), F.lit(slots)))
    copies = readings.withColumn("_slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    return points.repartition(tasks, *keys).join(copies.repartition(tasks, *keys), keys, "left").drop("_slot")


def traffic_nearest_pm25(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every clean point with all PM2.5 readings at its nearest reading position, of any time, also written as
    delimited text with a WKT point geometry.

    The match and the readings are stored, not their join, which has a row for each point and reading. Values become
    text before the join, once for each point and reading.
    """
    out = out_dir or new_output_dir(spark, "traffic_nearest_pm25")
    pm = _pm25_readings(spark, folder).select(F.col("latitude").alias(_HERE[0]), F.col("longitude").alias(_HERE[1]), "location",
                                              F.col("ts").alias("reading_ts"), F.col("value").alias("pm25"))
    near = _nearest_positions(spark, folder, pm.select(*_HERE).distinct(), [], keep_unmatched=True)
    near = read_parquet(spark, sink_parquet(near.drop("x", "y"), f"{out}/nearest_positions"))

    point, reading, rest = PM25_MATCH_COLUMNS[:5], PM25_MATCH_COLUMNS[5:8], ["distance_meters", "geometry"]
    texts = with_readings(
        near.withColumn("geometry", wkt_point("longitude", "latitude")).select(
            "source", "line_no", *_HERE, csv_text(*point).alias("_point"), csv_text(*rest).alias("_rest")),
        pm.select(*_HERE, csv_text(*reading).alias("_reading")))
    no_reading = F.lit("," * (len(reading) - 1))
    sink_csv_lines(texts, F.concat_ws(",", "_point", F.coalesce("_reading", no_reading), "_rest"), [*point, *reading, *rest],
                   f"{out}/traffic_pm25_joined")
    return with_readings(near, pm).select(*PM25_MATCH_COLUMNS)


def _position_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _pm25_readings(spark, folder).groupBy(
        F.col("latitude").alias("reading_latitude"), F.col("longitude").alias("reading_longitude")).agg(
        F.count(F.lit(1)).alias("pm25_readings"), F.avg("value").alias("pm25_mean"),
        F.count("value").alias("_k"), F.sum("value").alias("_s"), F.sum(F.col("value") * F.col("value")).alias("_ss"))


def nearest_pm25_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per located point, its nearest PM2.5 position(s) with the count and mean of values there."""
    near = _nearest_positions(spark, folder, _position_stats(spark, folder), ["pm25_readings", "pm25_mean"],
                              keep_unmatched=False)
    return near.select("source", "line_no", "reading_latitude", "reading_longitude", "distance_meters",
                       "pm25_readings", "pm25_mean")


def distance_pm25_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of a point's distance to its nearest PM2.5 position and the readings there.

    Computed from per-position sums without building the point-by-reading rows: a point at
    distance d from a position with k non-null values of sum s and square sum q adds k pairs,
    with sums d*k, d*d*k, s, q and d*s.
    """
    near = _nearest_positions(spark, folder, _position_stats(spark, folder), ["_k", "_s", "_ss"],
                              keep_unmatched=False)
    d = F.col("distance_meters")
    k = F.col("_k").cast("double")
    sums = near.agg(F.sum(k).alias("n"), F.sum(d * k).alias("sx"), F.sum(F.col("_s")).alias("sy"),
                    F.sum(d * d * k).alias("sxx"), F.sum(F.col("_ss")).alias("syy"),
                    F.sum(d * F.col("_s")).alias("sxy"))
    return sums.select(F.coalesce(F.col("n"), F.lit(0.0)).cast("long").alias("pairs"),
                       pearson_from_sums(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"),
                                         F.col("sxy")).alias("r"))


def grid_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean point with its nearest roadside sensor(s) out of the whole register, ties kept."""
    sensors = raw(spark, folder, "sensors").select("sensor_id", F.col("latitude").alias("sensor_latitude"),
                                                   F.col("longitude").alias("sensor_longitude"))
    cands = G.position_candidates(sensors, "sensor_latitude", "sensor_longitude")
    matched = nearest(_projected_points(spark, folder), cands, ["sensor_id", "sensor_latitude", "sensor_longitude"])
    return matched.select("source", "line_no", "sensor_id", "sensor_latitude", "sensor_longitude", "distance_meters")


def station_mean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance and number of matched points per station."""
    m = station_matches(spark, folder).filter(F.col("site_name").isNotNull())
    return m.groupBy("site_name").agg(F.avg("distance_meters").alias("mean_distance_meters"),
                                      F.count(F.lit(1)).alias("points"))


def station_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Every station with the number of points matched to it and a matched flag."""
    counts = station_matches(spark, folder).filter(F.col("site_name").isNotNull()).groupBy("site_name").agg(
        F.count(F.lit(1)).alias("_n"))
    st = raw(spark, folder, "stations").select("site_name", "latitude", "longitude")
    j = st.join(counts, "site_name", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select("site_name", "latitude", "longitude", n.alias("matched_points"), (n > 0).alias("matched"))


def station_traffic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Matched points and their mean distance per station and hour of day."""
    m = station_matches(spark, folder).filter(F.col("site_name").isNotNull())
    return m.groupBy("site_name", hour_of("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("distance_meters").alias("mean_distance_meters"))


def station_hourly_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and pollutant, r of hourly nearby traffic and the station's hourly mean level."""
    m = station_matches(spark, folder).filter(F.col("site_name").isNotNull())
    traffic = m.groupBy("site_name", hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("_count"))
    level = clean_readings(spark, folder).groupBy("location", hour_of("ts").alias("hour"), "indicator").agg(
        F.avg("value").alias("_level"))
    st = raw(spark, folder, "stations").select("site_name", collapse_ws("site_name").alias("_name"))
    lv = level.join(F.broadcast(st), level["location"] == st["_name"]).filter(F.col("_level").isNotNull())
    j = lv.join(traffic, ["site_name", "hour"], "left")
    paired = F.when(F.col("_count").isNotNull(), F.lit(1))
    return j.groupBy("site_name", "indicator").agg(
        F.count(paired).alias("hours"), pearson(F.col("_level"), F.col("_count").cast("double")).alias("r"))


def _located_points(spark: SparkSession, folder: str) -> DataFrame:
    return clean_points(spark, folder).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def points_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each located point with every region containing it; a point in none gets a null region."""
    regions = region_table(raw(spark, folder, "boundaries"))
    pts = _located_points(spark, folder).select("source", "line_no", "latitude", "longitude")
    return G.tag_regions(pts, regions).select("source", "line_no", "region_name")


def region_traffic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Located points inside each region, listing regions with none as 0."""
    regions = region_table(raw(spark, folder, "boundaries"))
    pts = _located_points(spark, folder).select("source", "line_no", "latitude", "longitude")
    counts = G.tag_regions(pts, regions, keep_unmatched=False).groupBy("region_name").agg(
        F.count(F.lit(1)).alias("_n"))
    return regions.select("region_name").join(counts, "region_name", "left").select(
        "region_name", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("points"))


def region_points(spark: SparkSession, folder: str, name: str = "Riverland") -> DataFrame:
    """Located points inside the one region whose stored name equals ``name`` exactly."""
    chosen = raw(spark, folder, "boundaries").filter(F.col("region_name") == name)
    regions = region_table(chosen)
    pts = _located_points(spark, folder).select("source", "line_no", "ts", "latitude", "longitude")
    return G.tag_regions(pts, regions, keep_unmatched=False).select("source", "line_no", "ts", "latitude",
                                                                     "longitude")


def density_grid(spark: SparkSession, folder: str, cell_m: float = 500.0) -> DataFrame:
    """Located points per square cell of a UTM metre grid."""
    return G.density_grid(to_utm(_located_points(spark, folder)), cell_m)


def traffic_hotspots(spark: SparkSession, folder: str, reach: int = 3, factor: float = 3.0, cell_m: float = 500.0,
                     out_dir: str | None = None) -> DataFrame:
    """The hotspots of the smoothed heat map, each with the station nearest to its hottest cell; every cell's heat is written."""
    out = out_dir or new_output_dir(spark, "traffic_hotspots")
    sink_parquet(smoothed(density_grid(spark, folder, cell_m), reach), f"{out}/heat")
    spots = hotspots(read_parquet(spark, f"{out}/heat"), factor)
    centres = spots.withColumns({"x": (F.col("cell_x") + 0.5) * cell_m, "y": (F.col("cell_y") + 0.5) * cell_m})
    near = nearest(centres, G.station_candidates(raw(spark, folder, "stations")), ["site_name"])
    return near.groupBy(*spots.columns).agg(F.min(F.struct("site_name", "distance_meters")).alias("_s")).select(*spots.columns, "_s.*")


# ---------------------------------------------------------------- reference statements (DuckDB)

_PX, _PY = utm_sql("c.latitude", "c.longitude")
_SX, _SY = utm_sql("s.latitude", "s.longitude")
_RX, _RY = utm_sql("p.reading_latitude", "p.reading_longitude")

TRAFFIC_UTM_POINTS_SQL = with_ctes(
    clean_points_cte(),
    query=f"""SELECT c.source, c.line_no, c.latitude, c.longitude, {_PX} AS x, {_PY} AS y FROM clean c
              WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL""")

_STX, _STY = utm_sql("latitude", "longitude")

INGEST_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY site_name) - 1 AS INTEGER) AS site_id,
       regexp_replace(trim(site_name, ' \t\n\x0b\f\r'), '\\s+', ' ', 'g') AS site_name,
       site_name AS raw_name, board, city, latitude, longitude, {_STX} AS x, {_STY} AS y
FROM stations"""

INGEST_BOUNDARIES_SQL = """
SELECT trim(region_name, ' \t\n\x0b\f\r') AS region_name, polygons,
       CAST(len(polygons) AS INTEGER) AS parts,
       CAST(list_sum(list_transform(polygons, lambda p: greatest(len(p) - 1, 0))) AS INTEGER) AS holes,
       list_min(list_transform(flatten(flatten(polygons)), lambda v: v[1])) AS min_lon,
       list_min(list_transform(flatten(flatten(polygons)), lambda v: v[2])) AS min_lat,
       list_max(list_transform(flatten(flatten(polygons)), lambda v: v[1])) AS max_lon,
       list_max(list_transform(flatten(flatten(polygons)), lambda v: v[2])) AS max_lat
FROM boundaries"""

STATION_MATCH_CTE = f"""pairs AS (
    SELECT c.source, c.line_no, c.ts, c.latitude, c.longitude, s.site_name, s.latitude AS station_latitude,
           s.longitude AS station_longitude, sqrt(({_PX} - {_SX}) ** 2 + ({_PY} - {_SY}) ** 2) AS d
    FROM clean c, stations s WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
ranked AS (SELECT *, min(d) OVER (PARTITION BY source, line_no) AS best FROM pairs),
station_match AS (
    SELECT source, line_no, ts, latitude, longitude, site_name, station_latitude, station_longitude,
           d AS distance_meters FROM ranked WHERE d = best
    UNION ALL
    SELECT source, line_no, ts, latitude, longitude, NULL, NULL, NULL, NULL FROM clean
    WHERE latitude IS NULL OR longitude IS NULL)"""

TRAFFIC_NEAREST_STATION_SQL = with_ctes(clean_points_cte(), STATION_MATCH_CTE,
                                        query="SELECT * FROM station_match")

_NX, _NY = utm_sql("n.latitude", "n.longitude")

GRID_NEAREST_STATION_SQL = with_ctes(
    clean_points_cte(),
    f"""pairs AS (
    SELECT c.source, c.line_no, n.sensor_id, n.latitude AS sensor_latitude, n.longitude AS sensor_longitude,
           sqrt((px - nx) ** 2 + (py - ny) ** 2) AS d
    FROM (SELECT *, {_PX} AS px, {_PY} AS py FROM clean c WHERE latitude IS NOT NULL AND longitude IS NOT NULL) c,
         (SELECT *, {_NX} AS nx, {_NY} AS ny FROM sensors n WHERE latitude IS NOT NULL AND longitude IS NOT NULL) n)""",
    query="""SELECT source, line_no, sensor_id, sensor_latitude, sensor_longitude, d AS distance_meters
             FROM (SELECT *, min(d) OVER (PARTITION BY source, line_no) AS best FROM pairs) WHERE d <= best + 1e-7
             UNION ALL
             SELECT source, line_no, NULL, NULL, NULL, NULL FROM clean
             WHERE latitude IS NULL OR longitude IS NULL""")

STATION_MEAN_DISTANCE_SQL = with_ctes(
    clean_points_cte(), STATION_MATCH_CTE,
    query="""SELECT site_name, avg(distance_meters) AS mean_distance_meters, count(*) AS points
             FROM station_match WHERE site_name IS NOT NULL GROUP BY 1""")

STATION_MARKERS_SQL = with_ctes(
    clean_points_cte(), STATION_MATCH_CTE,
    query="""SELECT s.site_name, s.latitude, s.longitude, count(m.site_name) AS matched_points,
                    count(m.site_name) > 0 AS matched
             FROM stations s LEFT JOIN station_match m ON s.site_name = m.site_name
             GROUP BY s.site_name, s.latitude, s.longitude""")

STATION_TRAFFIC_HOURLY_SQL = with_ctes(
    clean_points_cte(), STATION_MATCH_CTE,
    query="""SELECT site_name, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS points,
                    avg(distance_meters) AS mean_distance_meters
             FROM station_match WHERE site_name IS NOT NULL GROUP BY 1, 2""")

STATION_HOURLY_CORRELATION_SQL = with_ctes(
    clean_points_cte(), STATION_MATCH_CTE, CLEAN_READINGS_CTE,
    """tr AS (SELECT site_name, hour(ts) AS hour, count(*) AS cnt FROM station_match
              WHERE site_name IS NOT NULL GROUP BY 1, 2)""",
    """lv AS (SELECT s.site_name, hour(r.ts) AS hour, r.indicator, avg(r.value) AS lvl
              FROM readings r JOIN stations s
                ON r.location = regexp_replace(regexp_replace(s.site_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
              GROUP BY 1, 2, 3 HAVING avg(r.value) IS NOT NULL)""",
    query=f"""SELECT lv.site_name, lv.indicator, count(tr.cnt) AS "hours",
                     {pearson_sql('lv.lvl', 'CAST(tr.cnt AS DOUBLE)')} AS r
              FROM lv LEFT JOIN tr ON lv.site_name = tr.site_name AND lv.hour = tr.hour
              GROUP BY 1, 2""")

_PM25_POSITIONS_CTE = f"""pm AS (SELECT * FROM readings WHERE indicator = 'PM2.5' AND latitude IS NOT NULL
                                  AND longitude IS NOT NULL),
pos AS (SELECT latitude AS reading_latitude, longitude AS reading_longitude, count(*) AS pm25_readings,
               avg(value) AS pm25_mean FROM pm GROUP BY 1, 2),
pos_pairs AS (
    SELECT c.source, c.line_no, c.ts, c.latitude, c.longitude, p.reading_latitude, p.reading_longitude,
           p.pm25_readings, p.pm25_mean, sqrt(({_PX} - {_RX}) ** 2 + ({_PY} - {_RY}) ** 2) AS d
    FROM clean c, pos p WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
pos_best AS (SELECT * FROM (SELECT *, min(d) OVER (PARTITION BY source, line_no) AS best FROM pos_pairs)
             WHERE d = best)"""

NEAREST_PM25_SUMMARY_SQL = with_ctes(
    clean_points_cte(), CLEAN_READINGS_CTE, _PM25_POSITIONS_CTE,
    query="""SELECT source, line_no, reading_latitude, reading_longitude, d AS distance_meters, pm25_readings,
                    pm25_mean FROM pos_best""")

_PM25_MATCH_CTE = """pm25_match AS (
    SELECT b.source, b.line_no, b.ts, b.latitude, b.longitude, pm.location, pm.ts AS reading_ts, pm.value AS pm25,
           b.d AS distance_meters
    FROM pos_best b JOIN pm ON pm.latitude = b.reading_latitude AND pm.longitude = b.reading_longitude
    UNION ALL
    SELECT source, line_no, ts, latitude, longitude, NULL, NULL, NULL, NULL FROM clean
    WHERE latitude IS NULL OR longitude IS NULL)"""

TRAFFIC_NEAREST_PM25_SQL = with_ctes(clean_points_cte(), CLEAN_READINGS_CTE, _PM25_POSITIONS_CTE,
                                     _PM25_MATCH_CTE, query="SELECT * FROM pm25_match")

DISTANCE_PM25_CORRELATION_SQL = with_ctes(
    clean_points_cte(), CLEAN_READINGS_CTE, _PM25_POSITIONS_CTE, _PM25_MATCH_CTE,
    """pr AS (SELECT distance_meters AS x, pm25 AS y FROM pm25_match
              WHERE distance_meters IS NOT NULL AND pm25 IS NOT NULL)""",
    query=f"SELECT count(*) AS pairs, {pearson_sql('y', 'x')} AS r FROM pr")

DENSITY_GRID_SQL = with_ctes(
    clean_points_cte(),
    query=f"""SELECT CAST(floor({_PX} / 500.0) AS BIGINT) AS cell_x, CAST(floor({_PY} / 500.0) AS BIGINT) AS cell_y,
                     count(*) AS points FROM clean c
              WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL GROUP BY 1, 2""")
