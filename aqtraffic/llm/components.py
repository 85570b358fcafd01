"""Connected components of a table of links, by alternating star contractions.

Each round joins every node to the smallest node it knows: first its larger neighbours, then its
smaller ones. Links only ever shorten, so a few rounds turn each component into a star around its
smallest node. Every round works on links alone, with partial minimums before each shuffle, and is
written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import kept


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    return (both.join(least, F.col("a") == F.col("n")).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    return (links.join(least, F.col("a") == F.col("n"))
            .select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))))
            .where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that ``a`` or ``b`` names."""
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = kept(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
