"""Nearest neighbours and polygon containment against brute force."""

import glob
import math
import random

import pytest
from pyspark.sql import functions as F
from aqtraffic.operators import spatial as G
from aqtraffic.plans import space
from aqtraffic.sources.files import csv_text, sink_csv_lines, sink_points_wkt

from .conftest import assert_same_rows, duck


def _brute(points, cands):
    out = set()
    for pid, x, y in points:
        if x is None or y is None:
            out.add((pid, None, None))
            continue
        ds = [(math.hypot(x - cx, y - cy), name) for name, cx, cy in cands]
        best = min(d for d, _ in ds)
        out |= {(pid, name, round(best, 6)) for d, name in ds if d == best}
    return out


def _data():
    rnd = random.Random(3)
    cands = [(f"c{i}", float(rnd.randint(0, 5000)), float(rnd.randint(0, 5000))) for i in range(60)]
    cands.append(("twin", cands[0][1], cands[0][2]))  # two candidates at one position
    points = [(i, float(rnd.randint(-500, 5500)), float(rnd.randint(-500, 5500))) for i in range(400)]
    points += [(1000, None, 5.0), (1001, cands[0][1], cands[0][2])]
    return points, cands


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


@pytest.mark.parametrize("max_broadcast_vertices", [G.MAX_BROADCAST_VERTICES, 0])
def test_containment_hole_and_parts(spark, max_broadcast_vertices):
    regions = [
        ("holed", [[_square(0, 0, 10, 10), _square(4, 4, 6, 6)]]),
        ("two_parts", [[_square(20, 0, 22, 2)], [_square(30, 0, 32, 2)]]),
        ("overlap", [[_square(8, 8, 12, 12)]]),
    ]
    rdf = spark.createDataFrame(regions, "region_name string, polygons array<array<array<array<double>>>>")
    from aqtraffic.operators.ingest import ingest_boundaries
    reg = ingest_boundaries(rdf)
    pts = [(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 21.0, 1.0), (4, 31.0, 1.5), (5, 9.0, 9.0), (6, 50.0, 50.0),
           (7, 25.0, 1.0)]
    p = spark.createDataFrame(pts, "pid long, longitude double, latitude double")
    got = {(r.pid, r.region_name) for r in G.tag_regions(
        p, reg, cell_deg=3.0, max_broadcast_vertices=max_broadcast_vertices).collect()}
    assert got == {(1, "holed"), (2, None), (3, "two_parts"), (4, "two_parts"), (5, "holed"), (5, "overlap"),
                   (6, None), (7, None)}


def test_density_grid_counts(spark):
    df = spark.createDataFrame([(0.0, 0.0), (499.9, 10.0), (500.0, 0.0), (-0.1, 0.0)], "x double, y double")
    got = {(r.cell_x, r.cell_y): r.points for r in G.density_grid(df, 500.0).collect()}
    assert got == {(0, 0): 2, (1, 0): 1, (-1, 0): 1}
    assert df.select(F.count("*")).first()[0] == sum(got.values())


def test_nearest_sensor_of_a_register(spark, sf0001):
    assert_same_rows(space.grid_nearest_station(spark, sf0001), duck(sf0001), space.GRID_NEAREST_STATION_SQL)


def _lines(folder) -> list[list[str]]:
    return [open(f, encoding="utf-8", newline="").read().split("\n")[:-1] for f in sorted(glob.glob(f"{folder}/part-*"))]


def test_pm25_match_text_holds_the_returned_rows(spark, odd, tmp_path):
    rows = space.traffic_nearest_pm25(spark, odd, out_dir=str(tmp_path / "out"))
    sink_points_wkt(rows, str(tmp_path / "whole"))
    (header, *got), whole = _lines(tmp_path / "out/traffic_pm25_joined")[0], _lines(tmp_path / "whole")
    assert header == ",".join([*rows.columns, "geometry"]) == whole[0][0]
    assert len(got) == rows.count() > 0
    assert sorted(got) == sorted(line for file in whole for line in file[1:])
    # The join itself is not stored a second time as a table.
    assert not (tmp_path / "out/traffic_pm25_joined_table").exists()


@pytest.mark.parametrize("sent", [100, 0])
def test_readings_of_a_crowded_position_are_joined_by_many_tasks(spark, sent, tmp_path):
    # Made-up points and readings: nearly all at one position, some points without any.
    near = spark.range(60).selectExpr("'a' source", "id line_no", "if(id % 10 = 9, null, if(id = 0, 2D, 1D)) reading_latitude",
                                      "if(id % 10 = 9, null, 1D) reading_longitude")
    readings = spark.range(50).selectExpr("if(id = 0, 2D, 1D) reading_latitude", "1D reading_longitude", "if(id % 7 = 0, 'x, \"y\"', null) location")
    found = space.with_readings(near, readings, sent=sent, task_rows=100)
    counts = {r["line_no"]: r["count"] for r in found.groupBy("line_no").count().collect()}
    assert counts == {i: 1 if i % 10 == 9 or i == 0 else 49 for i in range(60)}
    parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) > 5 and max(parts) < found.count() / 3
    path = sink_csv_lines(found, csv_text("location", "line_no"), ["location", "line_no"], str(tmp_path / "text"))
    files = [f for f in _lines(path) if f]
    assert len(files) == len(parts) and all(f[0] == "location,line_no" and f.count(f[0]) == 1 for f in files)
    back = spark.read.option("header", "true").option("escape", '\\').csv(path)
    assert back.count() == found.count()
    assert {r[0] for r in back.select("location").distinct().collect()} == {None, 'x, "y"'}


def test_finished_lines_of_no_rows_are_a_header(spark, tmp_path):
    path = sink_csv_lines(spark.range(0), csv_text("id"), ["id"], str(tmp_path / "none"))
    assert _lines(path) == [["id"]]
