"""A smoothed heat map over counted grid cells, and its hotspots.

Points are counted per cell first, and only cells are spread, joined and labelled, so the work depends on the
area with traffic and not on the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["cell_x", "cell_y"]


def _around(cells: DataFrame, reach: int) -> DataFrame:
    """Each cell once for every cell up to ``reach`` columns and rows away, with the distances ``dx`` and ``dy``."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return cells.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))


def smoothed(cells: DataFrame, reach: int = 3) -> DataFrame:
    """``heat`` of every cell that gets some, and its own ``points``: each point's share falls off linearly in both directions.

    Shares are summed as whole numbers, so equal cells are exactly equal; all heat sums to the points.
    """
    share = (reach + 1 - F.abs("dx")) * (reach + 1 - F.abs("dy")) * F.col("points")
    own = F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("points")).otherwise(0)
    spread = _around(cells, reach).groupBy((F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"))
    return spread.agg(F.sum(own).alias("points"), (F.sum(share) / (reach + 1) ** 4).alias("heat"))


def joined_cells(cells: DataFrame) -> DataFrame:
    """The cells with ``spot``, the least cell that each is joined to by edges or corners, directly or through others.

    In each step a cell takes the least label around it, and then that label's own label, so chains shorten fast.
    """
    labels = cells.select(*CELL, F.struct(*CELL).alias("spot")).checkpoint()
    while True:
        near = _around(labels, 1).groupBy((F.col("cell_x") + F.col("dx")).alias("x"), (F.col("cell_y") + F.col("dy")).alias("y")).agg(F.min("spot").alias("near"))
        taken = labels.join(near, (F.col("cell_x") == F.col("x")) & (F.col("cell_y") == F.col("y"))).select(*CELL, "spot", "near")
        onward = taken.select(F.struct(*CELL).alias("of"), F.col("near").alias("next"))
        moved = taken.join(onward, F.col("near") == F.col("of")).select(*CELL, F.least("near", "next").alias("spot"), (F.least("near", "next") != F.col("spot")).alias("changed")).checkpoint()
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return cells.join(labels, CELL)


def hotspots(heat: DataFrame, factor: float = 3.0) -> DataFrame:
    """Joined cells of at least ``factor`` times the mean heat: the hottest cell, and their number, points and heat."""
    mean = heat.agg(F.avg("heat")).first()[0]
    if mean is None:
        return heat.select(*CELL, F.lit(0).cast("long").alias("cells"), "points", "heat")
    hot = joined_cells(heat.where(F.col("heat") >= factor * mean))
    hottest = F.min(F.struct((-F.col("heat")).alias("h"), *CELL)).alias("top")
    return hot.groupBy("spot").agg(hottest, F.count("*").alias("cells"), F.sum("points").alias("points"), F.sum("heat").alias("heat")).select(
        "top.cell_x", "top.cell_y", "cells", "points", "heat")
