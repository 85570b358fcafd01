"""Jobs that tie traffic to readings through the monitoring stations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import collapse_ws
from ..functions.timefmt import hour_of
from ..operators import forest as RF
from ..operators import stations as ST
from ..operators.ordered import row_index
from ..schemas import INDICATOR_COLUMNS
from ..session import new_output_dir
from ..sources.files import sink_parquet
from ..sources.tables import read_parquet
from .common import clean_readings, raw
from .reference_sql import CLEAN_READINGS_CTE, clean_points_cte, with_ctes
from .space import STATION_MATCH_CTE, station_matches


def _readings_at_stations(spark: SparkSession, folder: str) -> DataFrame:
    return ST.readings_at_stations(clean_readings(spark, folder), raw(spark, folder, "stations"))


def station_hour_join_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic-to-readings join keyed by station and hour: mean levels and joined counts."""
    return ST.station_hour_join(station_matches(spark, folder), _readings_at_stations(spark, folder))


def traffic_point_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean point with its one nearest station and the station's usual levels at that hour."""
    return ST.exposure(station_matches(spark, folder), _readings_at_stations(spark, folder))


def traffic_effect_on_pm25(spark: SparkSession, folder: str, folds: int = 5, num_trees: int = 100, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """How well PM2.5 is predicted at stations held out from training, with and without the traffic near them.

    Both forests of a fold learn from the same rows and predict the same rows; all predictions are written.
    """
    out = out_dir or new_output_dir(spark, "traffic_effect_on_pm25")
    names = raw(spark, folder, "stations").select(collapse_ws("site_name").alias("station")).distinct()
    pm25 = clean_readings(spark, folder).where("indicator = 'PM2.5' AND value IS NOT NULL").join(names, F.col("location") == F.col("station"))
    near = station_matches(spark, folder).where("site_name IS NOT NULL").groupBy(
        collapse_ws("site_name").alias("station"), hour_of("ts").alias("hour")).agg(F.count("*").alias("traffic"))
    ranked = row_index(pm25.select("station").distinct().withColumn("_h", F.xxhash64(F.lit(seed), "station")), ["_h", "station"], name="_rank")
    rows = pm25.withColumn("hour", hour_of("ts")).join(near, ["station", "hour"], "left").join(
        ranked.select("station", (F.col("_rank") % folds).cast("int").alias("fold")), "station")
    numbers = {"hour": F.col("hour").cast("double"), "month": F.month("ts").cast("double"), "traffic": F.coalesce("traffic", F.lit(0)).cast("double")}
    sink_parquet(rows.select("location", "ts", "value", "fold", *(c.alias(n) for n, c in numbers.items())), f"{out}/rows")
    rows = read_parquet(spark, f"{out}/rows")

    def evaluate(job: tuple[int, bool]) -> None:
        fold, with_traffic = job
        features = ["hour", "month", "traffic"][: 3 if with_traffic else 2]
        model = RF.forest_pipeline(features, "value", num_trees=num_trees, seed=seed).fit(rows.where(F.col("fold") != fold))
        found = model.transform(rows.where(F.col("fold") == fold))
        sink_parquet(found.select("location", "ts", "value", "predicted"), f"{out}/predictions/fold={fold}/with_traffic={str(with_traffic).lower()}")

    there = [r["fold"] for r in rows.select("fold").distinct().collect()]
    schema = "fold int, with_traffic boolean, stations long, rows long, mse double, r2 double"
    if len(there) < 2:  # no other station to learn from
        return spark.createDataFrame([], schema)
    with ThreadPoolExecutor(len(there)) as pool:
        list(pool.map(evaluate, [(fold, w) for fold in there for w in (True, False)]))
    error = F.col("value") - F.col("predicted")
    scored = read_parquet(spark, f"{out}/predictions").groupBy("fold", F.col("with_traffic").cast("boolean").alias("with_traffic")).agg(
        F.count_distinct("location").alias("stations"), F.count("*").alias("rows"), F.avg(error * error).alias("mse"), F.var_pop("value").alias("_var"))
    return scored.select("fold", "with_traffic", "stations", "rows", "mse", F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


# ---------------------------------------------------------------- reference statements (DuckDB)

_STATION_READINGS_CTE = r"""station_readings AS (
    SELECT s.site_name, hour(r.ts) AS hour, r.indicator, r.value FROM readings r JOIN stations s
    ON r.location = regexp_replace(regexp_replace(s.site_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"""

STATION_HOUR_JOIN_STATS_SQL = with_ctes(
    clean_points_cte(), STATION_MATCH_CTE, CLEAN_READINGS_CTE, _STATION_READINGS_CTE,
    """n AS (SELECT site_name, hour(ts) AS hour, count(*) AS n FROM station_match WHERE site_name IS NOT NULL GROUP BY 1, 2)""",
    """m AS (SELECT site_name, hour, count(*) AS m FROM station_readings GROUP BY 1, 2)""",
    """mi AS (SELECT site_name, hour, indicator, count(*) AS mi, avg(value) AS mean_value FROM station_readings GROUP BY 1, 2, 3)""",
    query="""SELECT site_name, CAST(hour AS INTEGER) AS hour, indicator, n AS points, mi AS readings, mean_value,
                    CAST(n AS DOUBLE) * m AS joined_count, CAST(n AS DOUBLE) * m * n * mi AS count_sum
             FROM mi JOIN m USING (site_name, hour) JOIN n USING (site_name, hour)""")

TRAFFIC_POINT_EXPOSURE_SQL = with_ctes(
    clean_points_cte(), STATION_MATCH_CTE, CLEAN_READINGS_CTE, _STATION_READINGS_CTE,
    """one AS (SELECT source, line_no, CAST(hour(any_value(ts)) AS INTEGER) AS hour, min(site_name) AS site_name,
                      min(distance_meters) AS distance_meters FROM station_match GROUP BY 1, 2)""",
    """lv AS (SELECT site_name AS s, hour AS h, """ + ", ".join(
        f"avg(value) FILTER (WHERE indicator = '{i}') AS {c}" for i, c in INDICATOR_COLUMNS.items()) + """
              FROM station_readings GROUP BY 1, 2)""",
    query="""SELECT source, line_no, hour, site_name, distance_meters, pm25, no2, ozone, co, so2
             FROM one LEFT JOIN lv ON s = site_name AND h = hour""")
