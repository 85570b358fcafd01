"""The hour join: broadcast and salted paths agree with a brute-force pairing; closed forms agree with it."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aqtraffic.operators import hourly as H

POINTS_SCHEMA = "source string, line_no long, ts timestamp_ntz"
READINGS_SCHEMA = "location string, ts timestamp_ntz, indicator string, value double"


def _points(seed=1, n=120):
    rnd = random.Random(seed)
    base = dt.datetime(1900, 1, 1)
    rows = []
    for i in range(n):
        # Hours 0-5 only, most points in hour 2 (a hot key); hour 5 gets no reading.
        hour = 2 if rnd.random() < 0.5 else rnd.randint(0, 5)
        rows.append((f"primary/d{i % 3}", i, base.replace(hour=hour, minute=rnd.randint(0, 59))))
    rows.append(("primary/d0", 0, base.replace(hour=2)))  # a repeated point row
    return rows


def _readings(seed=2, n=40):
    rnd = random.Random(seed)
    day = dt.datetime(2019, 7, 11)
    rows = []
    for _ in range(n):
        hour = rnd.randint(0, 4)
        value = None if rnd.random() < 0.2 else float(rnd.randint(0, 99))
        rows.append((rnd.choice(["Old Market", "West Bridge"]), day.replace(hour=hour, minute=rnd.randint(0, 59)),
                     rnd.choice(["PM2.5", "NO2"]), value))
    rows.append(rows[0])  # an exact repeat
    return rows


def _brute(points, readings):
    out = []
    for s, ln, ts in points:
        matched = [r for r in readings if r[1].hour == ts.hour]
        if not matched:
            out.append((s, ln, ts, ts.hour, None, None, None, None))
        for loc, rts, ind, v in matched:
            out.append((s, ln, ts, ts.hour, loc, rts, ind, v))
    return Counter(out)


def _frames(spark):
    points, readings = _points(), _readings()
    return points, readings, spark.createDataFrame(points, POINTS_SCHEMA), spark.createDataFrame(readings, READINGS_SCHEMA)


def test_hour_join_broadcast_matches_brute_force(spark):
    points, readings, p, r = _frames(spark)
    got = Counter(tuple(row) for row in H.hour_join(p, r).collect())
    assert got == _brute(points, readings)


def test_large_hour_join_deals_out_points_of_one_file(spark, monkeypatch):
    monkeypatch.setattr(H, "HOUR_JOIN_TASK_ROWS", 10)
    points, readings, p, r = _frames(spark)
    joined = H.hour_join(H.deal_out_points(p.coalesce(1), r), r)
    assert joined.select(F.spark_partition_id()).distinct().count() > 4
    assert Counter(tuple(row) for row in joined.collect()) == _brute(points, readings)


def test_points_of_one_hour_are_dealt_out_by_their_joined_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "HOUR_JOIN_TASK_ROWS", 100)
    _, _, p, r = _frames(spark)
    same_time = F.lit("2019-07-11 09:00:00").cast("timestamp_ntz")
    p, r = p.withColumn("ts", same_time), r.withColumn("ts", same_time)
    counted = H.attach_group_count(p.withColumn("hour", F.hour("ts")), p, r)
    joined = H.hour_join(H.deal_out_points(counted.coalesce(1), r), r, carry=["traffic_count"])
    rows = p.count() * r.count()
    assert [tuple(x) for x in joined.groupBy("traffic_count").count().collect()] == [(rows, rows)]
    assert joined.select(F.spark_partition_id()).distinct().count() > 4


def test_hour_join_salted_matches_brute_force(spark):
    points, readings, p, r = _frames(spark)
    got = Counter(tuple(row) for row in H.hour_join(p, r, broadcast_rows=0, salt=4).collect())
    assert got == _brute(points, readings)


def test_group_count_closed_form_matches_join(spark):
    points, readings, p, r = _frames(spark)
    joined = H.hour_join(p, r, broadcast_rows=0, salt=3)
    rows = H.attach_group_count(joined, p, r).collect()
    per_hour = Counter(row["hour"] for row in rows)
    assert all(row["traffic_count"] == per_hour[row["hour"]] for row in rows)
    assert sum(_brute(points, readings).values()) == len(rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_hour_join_carries_columns_of_the_points(spark, broadcast_rows):
    points, readings, p, r = _frames(spark)
    stamped = p.withColumn("stamp", F.concat("source", F.lit(":"), "line_no"))
    rows = H.hour_join(stamped, r, broadcast_rows=broadcast_rows, salt=3, carry=["stamp"]).collect()
    assert all(row["stamp"] == f"{row['source']}:{row['line_no']}" for row in rows)
    assert len(rows) == sum(_brute(points, readings).values())
