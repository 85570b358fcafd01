"""Column functions: time parsing, names, projection, categories, correlation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqtraffic.functions import geo, stats, text, timefmt


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_clock_cases(spark):
    # Made-up camera clock texts, including malformed ones.
    rows = [("09-03-57-305238",), ("\t9-03-57-305238 ",), ("21-05-09-000",), ("23-59-59-999999",),
            ("24-00-00-000",), ("09-60-00-000",), ("09-03-57-30523",), ("junk",), (None,), ("9-3-57-000",),
            ("+9-03-57-000",), ("9-03-57-+00",), ("9- 3-57-000",), ("9-03-57-000-1",), ("\uff19-03-57-000",),
            ("-03-57-000",), ("9-03-57-",), ("09-03-61-000",)]
    got = _one(spark, rows, "t string", timefmt.parse_clock("t"))
    base = dt.datetime(1900, 1, 1)
    assert got[0] == base.replace(hour=9, minute=3, second=57, microsecond=305238)
    assert got[1] == got[0]
    assert got[2] == base.replace(hour=21, minute=5, second=9)
    assert got[3] == base.replace(hour=23, minute=59, second=59, microsecond=999999)
    assert got[4:] == [None] * 14


def test_parse_reading_time(spark):
    rows = [("1/7/2019", "2:00"), ("01/07/2019", "02:00"), ("31/2/2019", "1:00"), ("11/7/2019", "24:00"),
            ("11-7-2019", "1:00"), (None, "1:00")]
    got = _one(spark, rows, "d string, t string", timefmt.parse_reading_time("d", "t"))
    assert got[0] == got[1] == dt.datetime(2019, 7, 1, 2, 0)
    assert got[2:] == [None] * 4


def test_names(spark):
    rows = [(" Old  Market ", "pm 2.5"), ("West\tBridge", " NO2"), ("A", "ozone"), ("B", "SO2\t"), ("C", "CO2")]
    df = spark.createDataFrame(rows, "l string, i string")
    got = df.select(text.collapse_ws("l"), text.indicator_name("i")).collect()
    assert [tuple(r) for r in got] == [("Old Market", "PM2.5"), ("West Bridge", "NO2"), ("A", "Ozone"),
                                       ("B", "SO2"), ("C", None)]


def test_decimal_text(spark):
    rows = [(" 17.4",), ("n/a",), ("",), ("17.4x",), (None,), ("-78.1",)]
    assert _one(spark, rows, "v string", text.decimal_text("v")) == [17.4, None, None, None, None, -78.1]


@pytest.mark.parametrize("lat,lon,x,y", [(0.0, 81.0, 500000.000, 0.000), (17.5, 81.0, 500000.000, 1934868.898),
                                         (17.5, 78.5, 234538.143, 1936611.220), (17.3, 78.1, 191700.843, 1915064.624)])
def test_utm_known_points(spark, lat, lon, x, y):
    df = geo.to_utm(spark.createDataFrame([(lat, lon)], "latitude double, longitude double"))
    r = geo.from_utm(df).first()
    assert round(r.x, 3) == pytest.approx(x, abs=1e-3)
    assert round(r.y, 3) == pytest.approx(y, abs=1e-3)
    assert abs(r.lat_back - lat) < 1e-9 and abs(r.lon_back - lon) < 1e-9


def test_pearson_edges(spark):
    rows = [("up", 1.0, 2.0), ("up", 2.0, 4.0), ("up", 3.0, 6.0), ("down", 1.0, 3.0), ("down", 2.0, 1.0),
            ("flat", 1.0, 5.0), ("flat", 2.0, 5.0), ("one", 1.0, 1.0), ("half", 1.0, None), ("half", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: (r.n, r.r) for r in df.groupBy("g").agg(stats.pair_count("y", "x").alias("n"),
                                                          stats.pearson("y", "x").alias("r")).collect()}
    assert got["up"] == (3, pytest.approx(1.0))
    assert got["down"] == (2, pytest.approx(-1.0))
    assert got["flat"][1] is None and got["one"][1] is None and got["half"] == (1, None)


def test_to_second(spark):
    df = spark.createDataFrame([(dt.datetime(1900, 1, 1, 9, 0, 6, 999999),)], "t timestamp_ntz")
    assert df.select(timefmt.to_second(F.col("t"))).first()[0] == dt.datetime(1900, 1, 1, 9, 0, 6)


def test_correlation_from_sums_is_null_on_a_constant_column(spark):
    from pyspark.sql import functions as F

    from aqtraffic.functions.stats import pearson_from_sums

    rows = spark.createDataFrame([(0.1, float(i)) for i in range(10)], "x double, y double")
    sums = rows.agg(F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                    F.sum(F.col("y") * F.col("y")).alias("syy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    assert sums.select(pearson_from_sums(*map(F.col, ("n", "sx", "sy", "sxx", "syy", "sxy")))).first()[0] is None
