"""How certain a correlation is, from resampling whole days.

Days are drawn with replacement, so all readings of a day come or stay away together. Readings are reduced to
sums per day and hour first; a resample is then a weighted sum of days, and all resamples are one matrix product.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import date_of, hour_of


def correlations(means: np.ndarray, traffic: np.ndarray) -> np.ndarray:
    """Pearson r of each row of hourly means with the hourly traffic, over hours that have both; NaN if there is none."""
    there = ~np.isnan(means) & ~np.isnan(traffic)
    n = there.sum(1, keepdims=True)
    x, y = np.where(there, means, 0), np.where(there, traffic, 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        dx, dy = np.where(there, x - x.sum(1, keepdims=True) / n, 0), np.where(there, y - y.sum(1, keepdims=True) / n, 0)
        spread = np.sqrt((dx * dx).sum(1) * (dy * dy).sum(1))
        flat = ((dx * dx).sum(1) <= 1e-13 * (x * x).sum(1)) | ((dy * dy).sum(1) <= 1e-13 * (y * y).sum(1))
        return np.where((n[:, 0] >= 2) & ~flat, (dx * dy).sum(1) / spread, np.nan)


def correlation_bands(readings: DataFrame, traffic_hourly: DataFrame, resamples: int, seed: int, share: float = 0.95) -> DataFrame:
    """Per indicator the number of ``days`` with values, and the band that holds ``share`` of the resampled correlations."""
    counts = {r["hour"]: r["traffic_count"] for r in traffic_hourly.collect()}  # a row an hour of the day
    traffic = np.array([counts.get(h, np.nan) for h in range(24)], float)
    sums = readings.where("value IS NOT NULL").groupBy("indicator", date_of("ts").alias("day"), hour_of("ts").alias("hour")).agg(
        F.sum("value").alias("total"), F.count("*").alias("n"))

    def band(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """``rows`` has at most 24 for each day."""
        days, at = np.unique(rows["day"].to_numpy(), return_inverse=True)
        total, n = np.zeros((len(days), 24)), np.zeros((len(days), 24))
        total[at, rows["hour"]], n[at, rows["hour"]] = rows["total"], rows["n"]
        rng, found = np.random.default_rng([seed, zlib.crc32(key[0].encode())]), []
        for first in range(0, resamples, 100):
            drawn = rng.multinomial(len(days), np.full(len(days), 1 / len(days)), min(100, resamples - first))
            with np.errstate(invalid="ignore"):
                found.append(correlations((drawn @ total) / (drawn @ n), traffic))
        r = np.concatenate(found)
        r = r[~np.isnan(r)]
        low, high = np.quantile(r, [(1 - share) / 2, (1 + share) / 2]) if len(r) else (None, None)
        return pd.DataFrame({"indicator": [key[0]], "days": [len(days)], "lower": [low], "upper": [high]})

    return sums.groupBy("indicator").applyInPandas(band, "indicator string, days long, lower double, upper double")
