"""Jobs on pollutant readings: ingest, coverage, trends, box statistics and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import aqi_category, colour_band
from ..functions.text import collapse_ws
from ..operators import episodes as EP
from ..operators import ingest as I
from ..operators import summaries as S
from ..session import new_output_dir
from ..sources.files import sink_parquet
from ..sources.tables import read_parquet
from .common import clean_readings, raw
from .reference_sql import CLEAN_READINGS_CTE, with_ctes

READING_COLUMNS = I.READING_COLUMNS


def ingest_air_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean long readings table, written with its quarantine and the keys holding conflicting values."""
    src = raw(spark, folder, "air_readings")
    out = out_dir or new_output_dir(spark, "ingest_air_readings")
    sink_parquet(I.ingest_air_readings(src), f"{out}/readings")
    clean = read_parquet(spark, f"{out}/readings")
    sink_parquet(I.readings_quarantine(src), f"{out}/quarantine")
    sink_parquet(I.reading_conflicts(clean), f"{out}/conflicts")
    return clean.select(*READING_COLUMNS)


def readings_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and pollutant: readings, missing and negative values, conflicting times, span."""
    return I.readings_coverage(clean_readings(spark, folder))


def pollution_episodes(spark: SparkSession, folder: str, limit: float = 100.0) -> DataFrame:
    """Each location's unbroken runs of PM2.5 levels above ``limit`` (the upper end of the category Moderate)."""
    runs = EP.runs_above(EP.highest_levels(clean_readings(spark, folder), "PM2.5"), limit)
    return runs.select("location", "start_ts", "end_ts", "readings", "peak", "mean_level")


def pollutant_trend(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Mean level with a 95% band per day (or hour of day) and pollutant."""
    return S.pollutant_trend(clean_readings(spark, folder), grain)


def pollutant_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts per pollutant."""
    return S.box_stats(clean_readings(spark, folder))


def pollutant_box_stats_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles with exact fences, whiskers and outlier counts per pollutant."""
    return S.box_stats_approx(clean_readings(spark, folder), accuracy=accuracy)


def aqi_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 readings per location and air-quality category."""
    pm = clean_readings(spark, folder).filter(F.col("indicator") == "PM2.5")
    return pm.groupBy("location", aqi_category("value").alias("category")).agg(
        F.count(F.lit(1)).alias("readings"))


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, "stations")


def station_pollution_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's mean PM2.5 (readings matched by cleaned name) and its map colour."""
    pm = (clean_readings(spark, folder).filter(F.col("indicator") == "PM2.5")
          .groupBy("location").agg(F.avg("value").alias("pm25_mean")))
    st = _stations(spark, folder).select("site_name", "latitude", "longitude",
                                         collapse_ws("site_name").alias("_name"))
    # The station list is the bounded side: broadcast it and keep every station (right join).
    joined = pm.join(F.broadcast(st), st["_name"] == pm["location"], "right")
    return joined.select("site_name", "latitude", "longitude", "pm25_mean",
                         colour_band("pm25_mean").alias("band"))


def reading_location_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading location with its station (by cleaned name) and whether positions agree."""
    per_pos = clean_readings(spark, folder).groupBy("location", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("_n"))
    st = _stations(spark, folder).select(collapse_ws("site_name").alias("_name"),
                                         F.col("site_name").alias("_site"),
                                         F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    j = per_pos.join(F.broadcast(st), per_pos["location"] == st["_name"], "left")
    has_pair = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    same = F.when(has_pair, (F.col("latitude") == F.col("_slat")) & (F.col("longitude") == F.col("_slon")))
    out = j.groupBy("location", "_site").agg(F.sum("_n").alias("readings"), F.bool_and(same).alias("_same"))
    return out.select("location", "readings", F.col("_site").alias("site_name"),
                      F.when(F.col("_site").isNotNull(), F.col("_same")).alias("same_position"))


# ---------------------------------------------------------------- reference statements (DuckDB)

POLLUTION_EPISODES_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    """levels AS (SELECT location, ts, max(value) AS level FROM readings
                  WHERE indicator = 'PM2.5' AND value IS NOT NULL GROUP BY 1, 2)""",
    """placed AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY ts)
                           - row_number() OVER (PARTITION BY location, level > 100 ORDER BY ts) AS island FROM levels)""",
    query="""SELECT location, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(level) AS peak,
                    avg(level) AS mean_level FROM placed WHERE level > 100 GROUP BY location, island""")

_NAME_SQL = "regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

INGEST_AIR_READINGS_SQL = with_ctes(CLEAN_READINGS_CTE, query="SELECT * FROM readings")

READINGS_COVERAGE_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    """pk AS (SELECT location, indicator, ts, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls,
                     count(*) FILTER (WHERE value < 0) AS neg FROM readings GROUP BY 1, 2, 3)""",
    query="""SELECT location, indicator, sum(n) AS readings, sum(nulls) AS null_values, sum(neg) AS negative_values,
                    count(*) FILTER (WHERE n > 1) AS conflict_keys, min(ts) AS first_ts, max(ts) AS last_ts
             FROM pk GROUP BY 1, 2""")

POLLUTANT_TREND_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    """g AS (SELECT strftime(CAST(ts AS DATE), '%Y-%m-%d') AS step, indicator, count(value) AS n,
                    avg(value) AS mean_value, CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS sd
             FROM readings GROUP BY 1, 2)""",
    query="""SELECT step, indicator, n, mean_value, sd, mean_value - 1.96 * sd / sqrt(n) AS lower,
                    mean_value + 1.96 * sd / sqrt(n) AS upper FROM g WHERE n > 0""")

POLLUTANT_BOX_STATS_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    "v AS (SELECT indicator, value FROM readings WHERE value IS NOT NULL)",
    """q AS (SELECT indicator, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                    quantile_cont(value, 0.75) AS q3, min(value) AS min_value, max(value) AS max_value
             FROM v GROUP BY 1)""",
    "f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)",
    query="""SELECT f.indicator, f.n, f.q1, f.median, f.q3, f.iqr,
                    min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
                    max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
                    count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS outliers, f.min_value, f.max_value
             FROM f JOIN v USING (indicator)
             GROUP BY f.indicator, f.n, f.q1, f.median, f.q3, f.iqr, f.min_value, f.max_value""")

AQI_CASE_SQL = """CASE WHEN {v} IS NULL THEN NULL WHEN {v} <= 50 THEN 'Good' WHEN {v} <= 100 THEN 'Moderate'
     WHEN {v} <= 150 THEN 'Unhealthy (Sensitive Groups)' WHEN {v} <= 200 THEN 'Unhealthy'
     WHEN {v} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""

AQI_CATEGORY_COUNTS_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    query=f"""SELECT location, {AQI_CASE_SQL.format(v='value')} AS category, count(*) AS readings
              FROM readings WHERE indicator = 'PM2.5' GROUP BY 1, 2""")

STATION_POLLUTION_COLOURS_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    "pm AS (SELECT location, avg(value) AS pm25_mean FROM readings WHERE indicator = 'PM2.5' GROUP BY 1)",
    query=f"""SELECT s.site_name, s.latitude, s.longitude, pm.pm25_mean,
                     CASE WHEN pm.pm25_mean IS NULL THEN NULL WHEN pm.pm25_mean < 50 THEN 'green'
                          WHEN pm.pm25_mean < 100 THEN 'orange' ELSE 'red' END AS band
              FROM stations s LEFT JOIN pm ON {_NAME_SQL.format(c='s.site_name')} = pm.location""")

READING_LOCATION_MATCH_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    f"st AS (SELECT site_name, {_NAME_SQL.format(c='site_name')} AS name, latitude AS slat, longitude AS slon FROM stations)",
    query="""SELECT r.location, count(*) AS readings, st.site_name,
                    CASE WHEN st.site_name IS NULL THEN NULL
                         ELSE bool_and(r.latitude = st.slat AND r.longitude = st.slon)
                              FILTER (WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL) END AS same_position
             FROM readings r LEFT JOIN st ON r.location = st.name GROUP BY r.location, st.site_name""")
