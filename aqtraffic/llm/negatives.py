"""Hard negatives: for each anchor and positive, the rows of other labels that score nearly as high as the positive.

A score is an inner product. With one more component that gives all vectors the same length, it turns into a
distance, and "between these scores" into an annulus around the anchor. The vectors are dealt by a tree: each
node has several split points, and a vector goes to the nearest. A node knows, for each split point and each
of its subtrees, the least and greatest distance between them. A subtree is left out as soon as, for one split
point, no distance in that range can belong to the annulus. The leaves that remain are compared exactly.

Split points come from a sample of bounded size and only steer the search: the result is exact for any of them.
Every search first looks into one leaf for each anchor; what it finds there narrows the annulus for the others.
Crowded leaves are compared in parts, so that a vector which many rows repeat does no harm.

Defined cases: rows with a null label or a vector that is null or holds null or non-finite components take no
part; shorter vectors count as padded with zeros; ties go to the smaller id; a row is no match for rows of its own
id; rows equal in id, label and vector count once, while other rows that share an id are anchors and matches of
their own; an anchor alone with its label has no rows; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import column, id_of, kept

#: Split points of a node, the vectors that a leaf should hold, and the sample that the tree is grown from.
WAYS, LEAF, SAMPLE = 16, 2048, 16_384
#: Vectors that one task compares at once, and anchors.
CROWD, ANCHORS = 8192, 128
HELD = "id long, own long, label long, v array<long>, square long"
MATCHES = "anchor long, anchor_id long, window int, id long, own long, score long"


def _numbers(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(-1, dimensions)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def lifted(vectors: np.ndarray, longest: int) -> np.ndarray:
    """The vectors with a component more, which makes all as long as the longest."""
    v = vectors.astype(float)
    return np.hstack([v, np.sqrt(np.maximum(longest - (v * v).sum(1), 0))[:, None]])


class Tree:
    """Split points in nodes; a child is another node or a leaf, both known by number."""

    def __init__(self, points: np.ndarray, rows: int, leaf: int, ways: int = WAYS):
        self.splits: list[np.ndarray] = []
        self.children: list[list[tuple[bool, int]]] = []
        self.leaves = 0
        self.root = self._grow(points, rows / max(1, len(points)), leaf, ways)
        self.near = [np.full((len(s), len(s)), np.inf) for s in self.splits]
        self.far = [np.full((len(s), len(s)), -np.inf) for s in self.splits]

    def _grow(self, points: np.ndarray, each: float, leaf: int, ways: int) -> tuple[bool, int]:
        chosen, gap, some = [0], None, points[: 3 * ways]
        while len(points) * each > leaf and len(chosen) < ways:  # each split point lies as far as possible from those before
            far = _distances(some, some[chosen[-1:]])[:, 0]
            gap = far if gap is None else np.minimum(gap, far)
            if gap.max() <= 1e-6:
                break
            chosen.append(int(gap.argmax()))
        if len(chosen) < 2:
            self.leaves += 1
            return False, self.leaves - 1
        node = len(self.splits)
        self.splits.append(points[chosen])
        self.children.append([])
        nearest = _distances(points, points[chosen]).argmin(1)
        for k in range(len(chosen)):
            self.children[node].append(self._grow(points[nearest == k], each, leaf, ways))
        return True, node

    def place(self, points: np.ndarray, learn: bool = False) -> np.ndarray:
        """The leaf of each point; ``learn`` widens the ranges of distances to hold these points."""
        out, open_ = np.zeros(len(points), np.int32), [(self.root, np.arange(len(points)))]
        while open_:
            (inner, number), at = open_.pop()
            if not inner:
                out[at] = number
            elif len(at):
                far = _distances(points[at], self.splits[number])
                nearest = far.argmin(1)
                for k, child in enumerate(self.children[number]):
                    own = nearest == k
                    if learn and own.any():
                        self.near[number][:, k] = np.minimum(self.near[number][:, k], far[own].min(0))
                        self.far[number][:, k] = np.maximum(self.far[number][:, k], far[own].max(0))
                    open_.append((child, at[own]))
        return out

    def meeting(self, points: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and leaf that may hold something between the distances ``inner`` and ``outer`` of the point."""
        found, open_ = [(np.empty(0, np.int64), np.empty(0, np.int64))], [(self.root, np.arange(len(points)))]
        while open_:
            (is_node, number), at = open_.pop()
            if not is_node:
                found.append((at, np.full(len(at), number)))
            elif len(at):
                far = _distances(points[at], self.splits[number])
                least = np.maximum(far - outer[at, None], inner[at, None] - far)
                most = far + outer[at, None]
                slack = 1e-6 * (far + 1)  # rounding must never hide a match
                for k, child in enumerate(self.children[number]):
                    open_.append((child, at[((least - slack <= self.far[number][:, k]) & (most + slack >= self.near[number][:, k])).all(1)]))
        return tuple(map(np.concatenate, zip(*found)))


def sound_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> tuple[DataFrame, int]:
    """Rows that take part, with components ``floor(scale * x)``, and how many components there are.

    ``own`` tells rows apart that share an id; ``square`` is the vector's squared length.
    """
    v = column(vector_column).cast("array<double>")
    rows = vectors.select(id_of(id_column).alias("id"), column(label_column).cast("long").alias("label"), v.alias("v")).where(
        F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False)))
    dimensions = rows.agg(F.max(F.size("v"))).first()[0] or 0
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(dimensions) - F.size("v")))
    whole = rows.select("id", "label", F.transform(padded, lambda x: F.floor(x * scale)).alias("v")).distinct()
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    return whole.select("id", F.xxhash64("id", "label", "v").alias("own"), "label", "v", square.alias("square")), dimensions


def best_scores(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest fitting scores of each row; of equal ones the first."""
    n = scores.shape[1]
    if np.abs(scores).max(initial=0) < 2**62 // max(n, 1):  # score and place in one number
        ranked = np.where(fits, scores * n + np.arange(n - 1, -1, -1), np.iinfo(np.int64).min)
        top = np.argpartition(ranked, -k, axis=1)[:, -k:] if k < n else np.broadcast_to(np.arange(n), scores.shape)
    else:
        top = np.lexsort((-scores, ~fits), axis=1)[:, :k]
    row, at = np.nonzero(np.take_along_axis(fits, top, 1))
    return row, top[row, at]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products; floats hold them exactly up to 2**53, and multiply much faster."""
    small = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1]) < 2**53
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if small else a @ b.T


def _windows(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest and highest score of each window, and the row that it belongs to."""
    lists = batch.column("windows")
    flat = lists.flatten()
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), flat.field(0).to_numpy(), flat.field(1).to_numpy()


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "own")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Index:
    """All vectors in the leaves of a tree, for searches between scores."""

    def __init__(self, rows: DataFrame, dimensions: int, leaf: int = LEAF):
        rows = kept(rows, "labelled-vectors")
        count, longest = rows.agg(F.count("*"), F.max("square")).first()
        sample = rows.orderBy(F.xxhash64("own")).limit(SAMPLE).select("v").toArrow()
        tree = Tree(lifted(_numbers(sample.column("v"), dimensions), longest), count, leaf)
        self.dimensions, self.longest, self.tree = dimensions, longest, tree

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(tree.place(lifted(_numbers(b.column("v"), dimensions), longest)))], [*b.schema.names, "leaf"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                tree.place(lifted(_numbers(b.column("v"), dimensions), longest), learn=True)
            for node, (near, far) in enumerate(zip(tree.near, tree.far)):
                split, child = np.nonzero(near <= far)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(split), node)), pa.array(split), pa.array(child), pa.array(near[split, child]), pa.array(far[split, child])],
                                                 ["node", "split", "child", "near", "far"])

        self.rows = kept(rows.mapInArrow(place, HELD + ", leaf int"), "vectors-in-leaves")
        known = rows.select("v").mapInArrow(ranges, "node long, split long, child long, near double, far double")
        for r in known.groupBy("node", "split", "child").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
            tree.near[r.node][r.split, r.child], tree.far[r.node][r.split, r.child] = r.near, r.far
        sizes = {r.leaf: r["count"] for r in self.rows.groupBy("leaf").count().collect()}
        self.parts = np.array([-(-sizes.get(k, 0) // CROWD) for k in range(tree.leaves)])
        parts = F.array(*(F.lit(max(1, int(p))) for p in self.parts))
        self.dealt = self.rows.withColumn("part", F.pmod(F.col("own"), parts[F.col("leaf")]).cast("int"))

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best matches in each of the ``windows`` (``low`` and ``high`` score) of ``anchors``: ``rank`` and ``MATCHES``."""
        first = kept(self._compared(anchors, True, k, same_label), "first-matches")
        least = ranked(first, k).where(F.col("rank") == k).groupBy(F.col("anchor").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))
        narrowed = F.transform("windows", lambda w, i: F.struct(F.greatest(w["low"], F.coalesce(F.col("least")[i], w["low"])).alias("low"), w["high"].alias("high")))
        rest = anchors.join(least, F.col("own") == F.col("of"), "left").withColumn("windows", narrowed).select(anchors.columns)
        return ranked(first.unionByName(self._compared(rest, False, k, same_label)), k)

    def _compared(self, anchors: DataFrame, first: bool, k: int, same_label: bool) -> DataFrame:
        dimensions, longest, tree, parts = self.dimensions, self.longest, self.tree, self.parts

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in (whole.slice(at, 1024) for at in range(0, len(whole), 1024)):
                    v = _numbers(batch.column("v"), dimensions)
                    points = np.hstack([v.astype(float), np.zeros((len(v), 1))])
                    home = tree.place(points)
                    if first:
                        row, leaf = np.arange(len(v)), home
                    else:
                        of, low, high = _windows(batch)
                        level = (points * points).sum(1)[of] + longest
                        edge = lambda score: np.sqrt(np.maximum(level - 2 * score.astype(float), 0))
                        at, leaf = tree.meeting(points[of], edge(high), edge(low))
                        row, leaf = np.unique(np.stack([of[at], leaf]), axis=1)
                        row, leaf = row[leaf != home[row]], leaf[leaf != home[row]]
                    each = parts[leaf]
                    part = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    sent = pa.Table.from_batches([batch]).take(pa.array(np.repeat(row, each)))
                    for b in sent.append_column("leaf", pa.array(np.repeat(leaf, each).astype(np.int32))).append_column("part", pa.array(part.astype(np.int32))).to_batches():
                        yield b

        def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
            found = [tuple(np.empty(0, np.int64) for _ in range(6))]
            held = held.sort_by([("id", "ascending"), ("own", "ascending")])
            ids, own, labels = (held.column(c).to_numpy() for c in ("id", "own", "label"))
            vectors = _numbers(held.column("v"), dimensions)
            for at in range(0, len(asked) if len(held) else 0, ANCHORS):
                some = asked.slice(at, ANCHORS).combine_chunks().to_batches()[0]
                of, low, high = _windows(some)
                anchors_ = _numbers(some.column("v"), dimensions)
                fits = ((some.column("label").to_numpy()[:, None] == labels) == same_label) & (some.column("id").to_numpy()[:, None] != ids)
                scores = _products(_numbers(some.column("v"), dimensions), vectors)[of]
                row, match = best_scores(scores, fits[of] & (scores >= low[:, None]) & (scores <= high[:, None]), k)
                window = (np.arange(len(of)) - np.searchsorted(of, of))[row]
                mine = of[row]
                found.append((some.column("own").to_numpy()[mine], some.column("id").to_numpy()[mine], window, ids[match], own[match], scores[row, match]))
            names = MATCHES.replace(" long", "").replace(" int", "").split(", ")
            return pa.table([pa.array(np.concatenate(c).astype(np.int32 if n == "window" else np.int64)) for n, c in zip(names, zip(*found))], names)

        columns = "id long, own long, label long, v array<long>, windows array<struct<low: long, high: long>>"
        asked = anchors.select("id", "own", "label", "v", "windows").mapInArrow(ask, columns + ", leaf int, part int")
        return asked.groupBy("leaf", "part").cogroup(self.dealt.groupBy("leaf", "part")).applyInArrow(compare, MATCHES)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, leaf: int = LEAF,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor (a condition on ``id``) and each of its best ``positives``, the best ``negatives`` that score at least so many percent of the positive, and no more than it."""
    rows, dimensions = sound_vectors(vectors, scale, id_column, vector_column, label_column)
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    index = Index(rows, dimensions, leaf)
    anywhere = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    anchors = index.rows.where(is_anchor).select("id", "own", "label", "v")
    near = kept(index.search(anchors.withColumn("windows", anywhere), positives, same_label=True), "positives")
    window = F.struct("rank", F.ceil(F.col("score") * least_percent / 100).alias("low"), F.col("score").alias("high"))
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("w")).select("anchor", F.transform("w", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    far = index.search(anchors.join(windows, F.col("own") == F.col("anchor")).drop("anchor"), negatives, same_label=False)
    of = near.select(F.col("anchor").alias("a"), (F.col("rank") - 1).alias("w"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(of, (F.col("anchor") == F.col("a")) & (F.col("window") == F.col("w"))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
