"""Exact search for the highest inner products, over an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance from it, which deals the table into annuli:
rings around pivots. For a query, the triangle inequality bounds the inner product with anything in an
annulus. A query first searches the annulus that promises most; the others follow in the order of their
bounds, until a bound falls below the ``k``-th best score found: no later annulus can hold a better one.

Pivots are a sample of bounded size and only steer the search; the result is exact for any pivots.
Crowded annuli are split over several tasks, so a vector that a third of the rows repeat does no harm.

Defined cases: vectors that are null, or hold null or non-finite components, take no part; shorter
vectors count as padded with zeros; ties go to the smaller id; a row never matches its own id; equal rows
count once, and of different rows that share an id the one with the least vector asks; queries with fewer than ``k`` candidates get all; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .packed import rows_of
from .tables import column, id_back, id_of, kept, read

PIVOTS, RINGS = 32, 8
#: Vectors that one task compares at once.
CROWD = 8192
FOUND = "query_id long, vec_id long, score long"


def _matrix(values: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    joined = b"".join(v.as_py() for v in values)
    return np.frombuffer(joined, np.int64).reshape(-1, dimensions)


def whole_vectors(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, int]:
    """``id`` and the components as ``floor(scale * x)`` in packed 64-bit numbers, and how many there are."""
    sound = vectors.select(id_of(id_column).alias("id"), column(vector_column).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & ~F.coalesce(F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False)))
    dimensions = sound.agg(F.max(F.size("v"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            sizes = np.diff(lists.offsets.to_numpy())
            out = np.zeros((len(lists), dimensions), np.int64)
            out[np.arange(dimensions) < sizes[:, None]] = np.floor(lists.flatten().to_numpy() * scale).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), rows_of(out.ravel(), np.arange(len(lists) + 1) * dimensions)], ["id", "vector"])

    return sound.mapInArrow(run, "id long, vector binary"), dimensions


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = vectors.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def bounds(queries: np.ndarray, pivots: np.ndarray, annuli: np.ndarray) -> np.ndarray:
    """The highest inner product that each query can have with a vector of each annulus.

    ``annuli`` has a row of pivot, least and greatest distance, and greatest length of a vector.
    """
    q, of = queries.astype(float), annuli[:, 0].astype(int)
    size, far = np.sqrt((q * q).sum(1))[:, None], _distances(queries, pivots)[:, of]
    from_pivot = (q @ pivots.astype(float).T)[:, of] + size * annuli[:, 2]
    gap = np.maximum(0, np.maximum(far - annuli[:, 2], annuli[:, 1] - far))
    by_gap = (size**2 + annuli[:, 3] ** 2 - gap**2) / 2
    best = np.minimum(np.minimum(from_pivot, by_gap), size * annuli[:, 3])
    return best + 1e-6 * (np.abs(best) + 1)  # rounding must never hide a match


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for each query, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # floats hold these sums exactly up to 2**53, and multiply much faster
    small = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1]) < 2**53
    scores = (queries.astype(float) @ vectors.astype(float).T).astype(np.int64) if small else queries @ vectors.T
    own = query_ids[:, None] == ids[None, :]
    ranked = np.where(own, np.iinfo(np.int64).min, scores)
    least = np.partition(ranked, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), np.iinfo(np.int64).min)
    row, at = np.nonzero((ranked >= least[:, None]) & ~own)
    found = scores[row, at]
    order = np.lexsort((at, -found, row))
    row, at, found = row[order], at[order], found[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    top = place < k
    return query_ids[row[top]], ids[at[top]], found[top]


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ``is_query`` is a condition on ``id``."""
    spark = vectors.sparkSession
    rows, dimensions = whole_vectors(vectors, scale, id_column, vector_column)
    rows = kept(rows.distinct(), "vectors")
    pivots = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow().column("vector"), dimensions) if dimensions else np.zeros((0, 0), np.int64)
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("vector"), dimensions)
            far = _distances(v, pivots)
            nearest = far.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(far[np.arange(len(v)), nearest]), pa.array(np.sqrt((v.astype(float) ** 2).sum(1)))],
                                             ["id", "vector", "pivot", "distance", "size"])

    placed = kept(rows.mapInArrow(place, "id long, vector binary, pivot int, distance double, size double"), "placed-vectors")
    reach = {r["pivot"]: (r["a"], r["b"]) for r in placed.groupBy("pivot").agg(F.min("distance").alias("a"), F.max("distance").alias("b")).collect()}
    edges = F.create_map(*(F.lit(x) for p, (a, b) in reach.items() for x in (p, float(a)))), F.create_map(*(F.lit(x) for p, (a, b) in reach.items() for x in (p, max(float(b - a), 1e-9))))
    ring = F.least(F.floor((F.col("distance") - edges[0][F.col("pivot")]) / edges[1][F.col("pivot")] * RINGS), F.lit(RINGS - 1)).cast("int")
    keyed = placed.withColumn("annulus", F.col("pivot") * RINGS + ring)
    known = keyed.groupBy("annulus").agg(F.first("pivot").alias("p"), F.min("distance").alias("a"), F.max("distance").alias("b"), F.max("size").alias("s"), F.count("*").alias("n")).orderBy("annulus").collect()
    annuli = np.array([(r["p"], r["a"], r["b"], r["s"]) for r in known])
    names, parts = np.array([r["annulus"] for r in known]), np.array([-(-r["n"] // CROWD) for r in known])
    split = F.create_map(*(F.lit(int(x)) for pair in zip(names, parts) for x in pair))
    indexed = keyed.select("annulus", F.pmod(F.xxhash64("id"), split[F.col("annulus")]).cast("int").alias("part"), "id", "vector")

    def needed(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = bounds(_matrix(batch.column("vector"), dimensions), pivots, annuli)
                home = np.arange(len(annuli)) == best.argmax(1)[:, None]
                wanted = home if first else ~home & (best >= batch.column("least").to_numpy(zero_copy_only=False)[:, None])
                row, at = np.nonzero(wanted)
                row, at, each = np.repeat(row, parts[at]), np.repeat(at, parts[at]), parts[at]
                part = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
                yield pa.RecordBatch.from_arrays([pa.array(names[at].astype(np.int32)), pa.array(part.astype(np.int32)), batch.column("id").take(pa.array(row)), batch.column("vector").take(pa.array(row))],
                                                 ["annulus", "part", "id", "vector"])
        return run

    def compare(queries: pa.Table, found: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 3]
        if len(found):
            ids, v = found.column("id").to_numpy(), _matrix(found.column("vector"), dimensions)
            for at in range(0, len(queries), 512):
                some = queries.slice(at, 512)
                out.append(_best(some.column("id").to_numpy(), _matrix(some.column("vector"), dimensions), ids, v, k))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    def search(queries: DataFrame, first: bool) -> DataFrame:
        asked = queries.mapInArrow(needed(first), "annulus int, part int, id long, vector binary")
        return asked.groupBy("annulus", "part").cogroup(indexed.groupBy("annulus", "part")).applyInArrow(compare, FOUND)

    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = placed.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    home = kept(search(queries, True), "home-matches")
    least = home.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    rest = queries.join(least, F.col("id") == F.col("query_id"), "left").select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    found = home.unionByName(search(rest, False))
    return found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector of ``embeddings`` with all others."""
    found = top_inner_products(read(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5, scale=256)
    return found.select("query_id", "rank", id_back("vec_id").alias("vec_id"), "score")
