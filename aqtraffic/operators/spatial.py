"""Spatial tables: candidates of the nearest match in UTM metres, region containment, density grids.

Containment. Regions are spread over the grid cells their bounding box covers, with one
row per cell listing its candidate regions; each point joins its cell and is tested by
even-odd ray casting against each candidate's rings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import to_utm


# ---------------------------------------------------------------- candidates of the nearest match

def station_candidates(stations: DataFrame, zone: int = 44) -> DataFrame:
    """Stations as nearest-neighbour candidates, keeping the stored name and position."""
    st = to_utm(stations.select("site_name", F.col("latitude").alias("station_latitude"),
                                F.col("longitude").alias("station_longitude")),
                lat="station_latitude", lon="station_longitude", zone=zone, x="_x", y="_y")
    return st


def position_candidates(positions: DataFrame, lat: str, lon: str, zone: int = 44) -> DataFrame:
    return to_utm(positions, lat=lat, lon=lon, zone=zone, x="_x", y="_y")


# ---------------------------------------------------------------- containment

def _ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd rule: does a closed ring of [lon, lat] vertices contain (px, py)?"""
    def step(acc, i):
        a = F.get(ring, i)
        b = F.get(ring, i + 1)
        ax, ay, bx, by = F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1)
        crosses = ((ay > py) != (by > py)) & (px < (bx - ax) * (py - ay) / (by - ay) + ax)
        return acc != F.coalesce(crosses, F.lit(False))
    return F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), F.lit(False), step)


def polygons_contain(polygons: Column, px: Column, py: Column) -> Column:
    """A multipolygon contains the point if some polygon's outer ring does and none of its holes."""
    def in_polygon(poly):
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
        return _ring_contains(F.get(poly, 0), px, py) & ~F.exists(holes, lambda h: _ring_contains(h, px, py))
    return F.exists(polygons, in_polygon)


def region_cells(regions: DataFrame, cell_deg: float) -> DataFrame:
    """One row per grid cell with the regions whose bounding box touches it."""
    ix = F.sequence(F.floor(F.col("min_lon") / cell_deg), F.floor(F.col("max_lon") / cell_deg))
    iy = F.sequence(F.floor(F.col("min_lat") / cell_deg), F.floor(F.col("max_lat") / cell_deg))
    spread = regions.select("region_name", "polygons", "min_lon", "min_lat", "max_lon", "max_lat",
                            F.explode(ix).alias("_cx")).select("*", F.explode(iy).alias("_cy"))
    return spread.groupBy("_cx", "_cy").agg(F.collect_list(F.struct(
        "region_name", "polygons", "min_lon", "min_lat", "max_lon", "max_lat")).alias("_regions"))


# Most polygon vertices, summed over all cell rows, sent to every task when tagging points
# (16 bytes a vertex: about 32 MB per copy).
MAX_BROADCAST_VERTICES = 2_000_000


def cell_vertices(cells: DataFrame) -> int:
    """Total vertices carried by the cell table, each region counted once per cell it covers."""
    per_cell = F.aggregate(F.col("_regions"), F.lit(0).cast("long"),
                           lambda acc, r: acc + F.size(F.flatten(F.flatten(r["polygons"]))))
    return cells.select(F.sum(per_cell)).first()[0] or 0


def tag_regions(points: DataFrame, regions: DataFrame, lon: str = "longitude", lat: str = "latitude",
                cell_deg: float = 0.05, keep_unmatched: bool = True,
                max_broadcast_vertices: int = MAX_BROADCAST_VERTICES) -> DataFrame:
    """Each point with every region containing it (``region_name``); none gives one null row.

    A city spans only a few cells, so one cell may hold a large share of all points. The
    cell table is therefore broadcast when its counted size allows, and the points are never
    shuffled; a larger table is joined by shuffle, where adaptive execution splits a crowded
    cell over several tasks.
    """
    cells = region_cells(regions, cell_deg)
    if cell_vertices(cells) <= max_broadcast_vertices:
        cells = F.broadcast(cells)
    px, py = F.col(lon), F.col(lat)
    probe = points.select("*", F.floor(px / cell_deg).alias("_cx"), F.floor(py / cell_deg).alias("_cy"))
    joined = probe.join(cells, ["_cx", "_cy"], "left")
    inside = F.filter(F.coalesce(F.col("_regions"), F.array()), lambda r: (
        (px >= r["min_lon"]) & (px <= r["max_lon"]) & (py >= r["min_lat"]) & (py <= r["max_lat"])
        & polygons_contain(r["polygons"], px, py)))
    explode = F.explode_outer if keep_unmatched else F.explode
    out = joined.select(*points.columns, explode(F.transform(inside, lambda r: r["region_name"])).alias("region_name"))
    return out


# ---------------------------------------------------------------- density

def density_grid(points: DataFrame, cell_m: float = 500.0, x: str = "x", y: str = "y") -> DataFrame:
    """Points per square cell of ``cell_m`` metres (map-side combined count per cell)."""
    return points.groupBy(F.floor(F.col(x) / cell_m).cast("long").alias("cell_x"),
                          F.floor(F.col(y) / cell_m).cast("long").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("points"))
