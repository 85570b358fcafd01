"""Model inputs: the per-second feature table, min-max scaling, a seeded exact split, sequences.

Traffic times are times of day, so the feature table has at most one row per second of the
day (86,400) whatever the size of the traffic table; it is built from grouped counts and a
broadcast 24-row hourly table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import hour_of, to_second
from ..schemas import FEATURES, LABEL, SCALED_COLUMNS
from .hourly import readings_hourly
from .ordered import row_index

FEATURE_COLUMNS = ["ts_second", "hour", "traffic_count", "no2", "pm25", "ozone", "co", "so2"]


def feature_table(points: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per distinct traffic second: hour, n*m (the study's joined count) and hourly means."""
    n = points.groupBy(hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    m = readings.groupBy(hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("_m"))
    rh = readings_hourly(readings)
    means = rh.groupBy("hour").agg(
        F.max(F.when(F.col("indicator") == "NO2", F.col("mean_value"))).alias("no2"),
        F.max(F.when(F.col("indicator") == "PM2.5", F.col("mean_value"))).alias("pm25"),
        F.max(F.when(F.col("indicator") == "Ozone", F.col("mean_value"))).alias("ozone"),
        F.max(F.when(F.col("indicator") == "CO", F.col("mean_value"))).alias("co"),
        F.max(F.when(F.col("indicator") == "SO2", F.col("mean_value"))).alias("so2"),
        F.count("mean_value").alias("_present"))
    hourly = (means.filter(F.col("_present") > 0).join(n, "hour").join(m, "hour")
              .withColumn("traffic_count", (F.col("_n") * F.col("_m")).cast("long")))
    seconds = points.select(to_second("ts").alias("ts_second")).distinct().withColumn("hour", hour_of("ts_second"))
    return seconds.join(F.broadcast(hourly), "hour").select(*FEATURE_COLUMNS)


def fit_minmax(df: DataFrame, cols: Sequence[str] = SCALED_COLUMNS) -> DataFrame:
    """Bounds per column (``column``, ``min``, ``max``) over non-null values, as a small table."""
    agg = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in cols])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
               for c in cols]
    return agg.select(F.explode(F.array(*entries)).alias("b")).select("b.*")


def bounds_dict(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The bounds as a dictionary; one row per column, so this is a handful of numbers."""
    return {r["column"]: (r["min"], r["max"]) for r in bounds.collect()}


def apply_minmax(df: DataFrame, bounds: dict, keep: Sequence[str] = ("ts_second",)) -> DataFrame:
    """``(x - min) / (max - min)``; a constant column gives 0 and nulls stay null."""
    out = [F.col(k) for k in keep]
    for c, (lo, hi) in bounds.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*out)


def invert_minmax(col, bounds: dict, name: str):
    lo, hi = bounds[name]
    c = F.col(col) if isinstance(col, str) else col
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return c * F.lit(hi - lo) + F.lit(lo)


def train_test_split(df: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = "ts_second") -> DataFrame:
    """``is_test`` for exactly ceil(share * n) rows, chosen by a seeded hash of each row's key.

    Rows are ranked by ``xxhash64(seed, key)`` with the ordered row numbering, so the choice
    depends only on the seed and the rows themselves, never on partitioning or order.
    """
    n = df.count()
    n_test = math.ceil(Fraction(str(test_share)) * n)
    keyed = df.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    ranked = row_index(keyed, ["_h", key], name="_rank")
    return ranked.select(key, (F.col("_rank") < n_test).alias("is_test"))


def to_sequences(df: DataFrame, layout: str = "steps", features: Sequence[str] = FEATURES,
                 label: str = LABEL, keys: Sequence[str] = ("ts_second",)) -> DataFrame:
    """Each row as recurrent-model input: ``steps`` gives one value per step, ``channels`` one step."""
    vals = [F.col(c).cast("double") for c in features]
    if layout == "steps":
        x = F.array(*[F.array(v) for v in vals])
    elif layout == "channels":
        x = F.array(F.array(*vals))
    else:
        raise ValueError("layout must be 'steps' or 'channels'")
    return df.select(*keys, x.alias("x"), F.col(label).cast("double").alias("label"))
