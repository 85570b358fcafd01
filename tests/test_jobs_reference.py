"""Each job with a reference statement, against DuckDB over the same tables (sf0.01)."""

import pytest

from aqtraffic.plans import readings


def test_station_projection_example(spark):
    """A station at 17.5 N, 78.5 E lands at the published UTM zone 44 north metres."""
    from aqtraffic.operators.ingest import ingest_stations

    # Made-up station for the test.
    df = spark.createDataFrame([("  Test   Site ", "board", "city", 17.5, 78.5)],
                               "site_name string, board string, city string, latitude double, longitude double")
    row = ingest_stations(df).first()
    assert row["site_id"] == 0 and row["site_name"] == "Test Site" and row["raw_name"] == "  Test   Site "
    assert abs(row["x"] - 234538.143) < 1e-3 and abs(row["y"] - 1936611.220) < 1e-3
