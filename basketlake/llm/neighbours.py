"""Nearest neighbours by Euclidean distance: one vantage-point tree per shard of vectors.

A tree splits its vectors by their distance to a vantage point and remembers the
range of distances on either side. By the triangle inequality a side whose range
lies further from the query than its k-th best neighbour so far holds nothing
better and is skipped. ``relax`` divides that reach: 1 gives the exact result,
larger values skip more and may miss neighbours.

Shards hold a bounded number of vectors, so trees stay small at any size. The
queries are streamed past the trees; each tree answers with its k best, and the
best k of all answers remain.

Defined results: vectors that are null, all zero, or hold a null or non-finite
component take no part, neither do rows without an id; vectors are compared only
with vectors of equal length; a query never finds rows with its own id; equal
distances go to the smaller id; fewer candidates than ``k`` are all returned.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a tree and in one of its leaves; tasks that share a shard's queries.
SHARD_ROWS, LEAF_ROWS, SLICES = 20_000, 128, 4
QUERIES_AT_ONCE = 64
NO_ID = np.iinfo(np.int64).max


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(-1))


class VantageTree:
    """Vectors in tree order. A node covers ``start`` to ``end`` and names its vantage point and two halves.

    ``ranges`` holds the least and greatest distance to the vantage point in
    either half. Halves are cut by rank, so equal vectors never stop the split.
    """

    FIELDS = ("points", "ids", "nodes", "ranges")

    def __init__(self, points: np.ndarray, ids: np.ndarray, nodes: np.ndarray, ranges: np.ndarray):
        self.points, self.ids, self.nodes, self.ranges = points, ids, nodes, ranges

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray) -> VantageTree:
        order, nodes, ranges, todo = np.arange(len(ids)), [], [], [(0, len(ids), None, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            at, vantage = len(nodes), order[start]
            nodes.append([start, end, vantage, -1, -1])
            ranges.append([0.0] * 4)
            if parent is not None:
                nodes[parent][3 + side] = at
            if end - start > LEAF_ROWS:
                away = _distances(points[order[start:end]], points[vantage])
                by, half = np.argsort(away, kind="stable"), (end - start) // 2
                order[start:end], away = order[start:end][by], away[by]
                ranges[at] = [away[0], away[half - 1], away[half], away[-1]]
                todo += [(start, start + half, at, 0), (start + half, end, at, 1)]
        place = np.argsort(order)
        table = np.array(nodes, np.int64)
        table[:, 2] = place[table[:, 2]]
        return cls(points[order], ids[order], table, np.array(ranges))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f: getattr(self, f) for f in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        with np.load(io.BytesIO(data)) as stored:
            return cls(*(stored[f] for f in cls.FIELDS))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest per query, nearest first; free places have id ``NO_ID``."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), NO_ID)

        def visit(node: int, active: np.ndarray) -> None:
            start, end, vantage, *halves = self.nodes[node]
            if halves[0] < 0:
                for some in np.array_split(active, -(-len(active) // QUERIES_AT_ONCE)):
                    away = _distances(self.points[None, start:end], queries[some][:, None])
                    ids = np.broadcast_to(self.ids[start:end], away.shape)
                    mine = ids == own[some][:, None]
                    away = np.concatenate([best[some], np.where(mine, np.inf, away)], 1)
                    ids = np.concatenate([found[some], np.where(mine, NO_ID, ids)], 1)
                    first = np.lexsort((ids, away), axis=-1)[:, :k]
                    best[some], found[some] = np.take_along_axis(away, first, 1), np.take_along_axis(ids, first, 1)
                return
            away = _distances(queries[active], self.points[vantage])
            inner = away <= self.ranges[node, 1:3].mean()
            for group, sides in ((inner, (0, 1)), (~inner, (1, 0))):
                for side in sides:
                    low, high = self.ranges[node, 2 * side : 2 * side + 2]
                    reach = best[active, -1] / relax + 1e-9 * (1 + away)
                    go = group & (away - reach <= high) & (away + reach >= low)
                    if go.any():
                        visit(halves[side], active[go])

        if len(queries) and len(self.ids):
            visit(0, np.arange(len(queries)))
        return best, found


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, dims)`` of the rows that can take part, with components in double precision."""
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), numbers.alias("vector"), F.size(vector_col).alias("dims")
    ).where(finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` nearest rows of ``vectors`` for each row of ``queries``."""
    rows = usable_vectors(vectors, id_col, vector_col)
    shards = max(1, -(-rows.count() // SHARD_ROWS))

    def plant(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree.build(np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy(np.int64))
        return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "tree": [tree.to_bytes()]})

    shard = F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int")
    trees = rows.withColumn("shard", shard).groupBy("dims", "shard").applyInPandas(plant, "dims int, shard int, tree binary")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = usable_vectors(queries, id_col, vector_col).select(
        "dims", everywhere.alias("shard"), F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("int").alias("slice"),
        F.lit(None).cast("binary").alias("tree"), "id", "vector",
    )
    planted = trees.select(
        "dims", "shard", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"), "tree",
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("array<double>").alias("vector"),
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            place = np.column_stack([batch.column(c).to_numpy() for c in ("dims", "shard", "slice")])
            cuts = [0, *(np.flatnonzero((np.diff(place, axis=0) != 0).any(1)) + 1), len(place)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, end - start)
                if start:
                    tree = None  # another shard begins, with its tree in front if it has one
                if part.num_rows and part.column("tree")[0].is_valid:
                    tree, part = VantageTree.from_bytes(part.column("tree")[0].as_py()), part.slice(1)
                if tree is None or not part.num_rows or tree.points.shape[1] != place[start][0]:
                    continue
                own = part.column("id").to_numpy()
                points = part.column("vector").flatten().to_numpy().reshape(len(own), -1)
                away, ids = tree.search(points, own, k, relax)
                full = ids.ravel() != NO_ID
                columns = [np.repeat(own, k)[full], ids.ravel()[full], away.ravel()[full]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", id_col, "score"])

    answers = (
        asked.unionByName(planted).repartition("dims", "shard", "slice")
        .sortWithinPartitions("dims", "shard", "slice", F.col("tree").isNull())
        .mapInArrow(answer, f"query_id long, {id_col} long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
