"""Runs above a limit against a plain scan, and resampled correlation bands."""

from __future__ import annotations

import datetime
import random
from itertools import groupby

import numpy as np
import pytest

from aqtraffic.operators.episodes import highest_levels, runs_above
from aqtraffic.operators.resampling import correlation_bands, correlations

START = datetime.datetime(2019, 1, 1)


def _levels():
    rnd = random.Random(4)
    rows = [("hot", k, rnd.choice([90.0, 100.0, 100.5, 130.0, 150.0, 170.0])) for k in range(900)]
    rows += [("hot", k, 120.0) for k in range(900, 1500)]  # one run over several ranges
    return rows + [(f"l{k % 7}", k, rnd.uniform(50, 150)) for k in range(300)] + [("calm", 1, 100.0), ("single", 1, 101.0)]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_runs_above(spark, buckets):
    rows, expected = _levels(), []
    by_location = sorted(rows)
    for location, own in groupby(by_location, key=lambda r: r[0]):
        for above, run in groupby(own, key=lambda r: r[2] > 100):
            values = [(k, v) for _, k, v in run]
            if above:
                expected.append((location, values[0][0], values[-1][0], len(values), max(v for _, v in values), round(sum(v for _, v in values) / len(values), 6)))
    frame = spark.createDataFrame([(loc, START + datetime.timedelta(minutes=k), v) for loc, k, v in rows], "location string, ts timestamp_ntz, level double")
    minute = lambda t: int((t - START).total_seconds() // 60)
    found = [(r.location, minute(r.start_ts), minute(r.end_ts), r.readings, r.peak, round(r.mean_level, 6)) for r in runs_above(frame.repartition(5), 100.0, buckets).collect()]
    assert sorted(found) == expected


def test_highest_levels(spark):
    rows = [("a", START, "PM2.5", 5.0), ("a", START, "PM2.5", 7.0), ("a", START, "CO", 9.0), ("a", START + datetime.timedelta(1), "PM2.5", None)]
    frame = spark.createDataFrame(rows, "location string, ts timestamp_ntz, indicator string, value double")
    assert [tuple(r) for r in highest_levels(frame, "PM2.5").collect()] == [("a", START, 7.0)]


def test_correlation_bands(spark):
    """The band is that of plain resampling, and the same for any order of the rows."""
    rng = np.random.default_rng(2)
    traffic = rng.integers(100, 1000, 24)
    rows = [(START + datetime.timedelta(days=d, hours=h), "CO", float(traffic[h] / 100 + rng.normal(0, 3))) for d in range(60) for h in range(24)]
    rows += [(START, "SO2", 1.0), (START, "NO2", None)]
    frame = spark.createDataFrame(rows, "ts timestamp_ntz, indicator string, value double")
    hours = spark.createDataFrame([(h, int(n)) for h, n in enumerate(traffic)], "hour int, traffic_count long")
    found = {r.indicator: r for r in correlation_bands(frame, hours, 500, 42).collect()}
    again = {r.indicator: r for r in correlation_bands(frame.repartition(7), hours, 500, 42).collect()}
    means = np.array([[np.mean([v for t, i, v in rows if i == "CO" and t.hour == h]) for h in range(24)]])
    r = correlations(means, traffic.astype(float))[0]
    assert abs(r - np.corrcoef(means[0], traffic)[0, 1]) < 1e-12
    levels = np.array([v for _, i, v in rows if i == "CO"]).reshape(60, 24)
    plain = [np.corrcoef(levels[rng.integers(0, 60, 60)].mean(0), traffic)[0, 1] for _ in range(3000)]
    assert found["CO"].days == 60 and np.allclose([found["CO"].lower, found["CO"].upper], np.quantile(plain, [0.025, 0.975]), atol=0.003)
    assert abs(found["CO"].lower - again["CO"].lower) < 1e-9
    assert (found["SO2"].days, found["SO2"].lower, "NO2" in found) == (1, None, False)
