"""Nearest neighbours by inner product with a vantage-point tree in every shard.

A tree splits its points by their distance to a vantage point.  The triangle
inequality tells which side cannot hold a nearer point than those found; a
factor over one prunes more, and one restores the exact search.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intake.llm.batches import column

LEAF = 128
#: Vectors of one shard differ in length by at most this factor, which keeps the trees tight.
LENGTH_STEP = 1.1
#: So many queries go through a tree at once.
QUERIES = 256


class Tree:
    """A vantage-point tree over distinct vectors.

    Inner products become distances by one more coordinate, which gives all
    vectors the same length: the largest product is then the smallest distance.
    """

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max()
        norms = (vectors**2).sum(1)
        vectors, norms = vectors / np.sqrt(norms.max()), norms / norms.max()
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(1 - norms, 0))])
        self.root = self.split(np.arange(len(vectors)))

    def split(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        # The point farthest from the members' mean separates them best.
        own = self.points[members]
        vantage = own[((own - own.mean(0)) ** 2).sum(1).argmax()]
        away = np.sqrt(((own - vantage) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        half = len(members) // 2
        return vantage, away[order[half - 1]], away[order[half]], self.split(members[order[:half]]), self.split(members[order[half:]])

    def nearest(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, point): the k nearest points found for each query, and all that are as near as the last of them."""
        aimed = queries / np.abs(queries).max(1)[:, None]
        aimed = np.column_stack([aimed / np.sqrt((aimed**2).sum(1))[:, None], np.zeros(len(queries))])
        distance, home = np.full((len(aimed), k), np.inf), np.full(len(aimed), -1)

        def apart(active, points):
            return np.sqrt(np.maximum(2 - 2 * aimed[active] @ points.T, 0))

        def read(members, active):
            near = np.concatenate((distance[active], apart(active, self.points[members])), axis=1)
            distance[active] = np.partition(near, k - 1, axis=1)[:, :k]

        def descend(node, active):
            """Read only the leaf that each query falls into, for a first bound."""
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                read(node, active)
                home[active] = node[0]
                return
            vantage, inner, outer, near, far = node
            inside = apart(active, vantage[None])[:, 0] <= (inner + outer) / 2
            descend(near, active[inside])
            descend(far, active[~inside])

        def search(node, active, visit, slack=1e-9):
            """Visit the leaves that may hold points as near as those found."""
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                visit(node, active)
                return
            vantage, inner, outer, near, far = node
            away = apart(active, vantage[None])[:, 0]
            search(near, active[away - inner <= distance[active].max(1) / factor + slack], visit)
            search(far, active[outer - away <= distance[active].max(1) / factor + slack], visit)

        def improve(members, active):
            active = active[home[active] != members[0]]
            if len(active):
                read(members, active)

        pairs = []

        def gather(members, active):
            # Rounding may hide that two products are equal, so a little more is taken; exact scores decide.
            query, place = np.nonzero(apart(active, self.points[members]) <= distance[active].max(1)[:, None] + 1e-7)
            pairs.append((active[query], members[place]))

        everyone = np.arange(len(aimed))
        descend(self.root, everyone)
        search(self.root, everyone, improve)
        search(self.root, everyone, gather, 1e-7)
        return tuple(np.concatenate(side) for side in zip(*pairs))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def search_shard(points: pa.Table, queries: pa.Table, k: int, factor: float) -> pa.Table:
    """The k best points of a shard for each query: (query_id, vec_id, score)."""
    if not len(points) or not len(queries):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    vectors, ids = _matrix(points["vector"]), points["id"].to_numpy()
    every, all_asking = _matrix(queries["vector"]), queries["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order] + 0.0, ids[order]
    # Equal vectors are one point of the tree; of their rows only the first k + 1 can be among the k nearest.
    keys = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    rows = np.argsort(which, kind="stable")
    starts = np.searchsorted(which[rows], np.arange(len(first) + 1))
    tree, best = Tree(vectors[first]), []
    for at in range(0, len(every), QUERIES):
        asked, asking = every[at : at + QUERIES], all_asking[at : at + QUERIES]
        query, point = tree.nearest(asked, min(k + 1, len(first)), factor)
        many = np.minimum(np.diff(starts)[point], k + 1)
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[point], many)
        query, row = np.repeat(query, many), rows[nth]
        other = asking[query] != ids[row]
        query, row = query[other], row[other]
        score = np.concatenate([(asked[q] * vectors[r]).sum(1) for q, r in zip(*(np.array_split(a, 1 + len(query) // 65536) for a in (query, row)))])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        best.append((asking[query[kept]], ids[row[kept]], score[kept]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*best)))))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.3, key: str = "vec_id", vector: str = "embedding",
    shard_rows: int = 8192, query_rows: int = 8192,
) -> DataFrame:
    """The k nearest rows of ``vectors`` for every row of ``queries``: query_id, rank (from 1), vec_id, score.

    Nearness is the inner product in double precision, ties go to the smaller
    key, and a row is not its own neighbour.  A shard holds about ``shard_rows``
    vectors of similar length; each meets every block of about ``query_rows``
    queries in a task of its own.  ``factor`` prunes the trees harder; 1 is exact.

    Rows without a key, and vectors that are null, zero or hold a null or
    non-finite component take no part.  Vectors with different numbers of
    components have no product: each is compared with those of its own number.  A
    repeated query is answered once; several vectors under one query key share
    one ranking.  Repeated rows of ``vectors`` are neighbours of their own.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(column(rows, key).cast("long").alias("id"), column(rows, vector).cast("array<double>").alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.where(F.col("id").isNotNull() & sound)

    points, asked = usable(vectors), usable(queries).distinct()
    # Dividing by the largest component first keeps squares within range.
    largest = F.array_max(F.transform("vector", F.abs))
    length = F.log(largest) + F.log(F.aggregate(F.transform("vector", lambda x: (x / F.col("largest")) ** 2), F.lit(0.0), lambda a, x: a + x)) / 2
    points = points.withColumn("largest", largest).withColumn("step", F.round(length / math.log(LENGTH_STEP)).cast("int")).drop("largest")
    points = points.withColumn("size", F.size("vector"))
    # One row per number of components and step of length.
    kinds = points.groupBy("size", "step").count().collect()
    parts = [-(-r["count"] // shard_rows) for r in kinds]
    starts = [sum(parts[:i]) for i in range(len(parts))]
    kinds = [(r["size"], r["step"], start, n) for r, start, n in zip(kinds, starts, parts)]
    kinds = F.broadcast(vectors.sparkSession.createDataFrame(kinds, "size INT, step INT, start INT, parts INT"))
    blocks = -(-asked.count() // query_rows) or 1
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    points = points.join(kinds, ["size", "step"]).select(
        "id", "vector", (F.col("start") + part(F.col("parts"))).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    asked = asked.withColumn("size", F.size("vector")).join(kinds, "size").select(
        "id", "vector", F.explode(F.sequence("start", F.col("start") + F.col("parts") - 1)).alias("shard"), part(F.lit(blocks)).alias("block")
    )
    near = points.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        lambda left, right: search_shard(left, right, k, factor), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
