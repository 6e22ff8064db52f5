"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into halves, and each half is quantised with its own ``CENTROIDS``
centroids, so a vector falls into one of ``CENTROIDS`` squared cells. A query visits
cells in the order of the inner product with their centroids, taken from a heap, until they hold
``SHARE`` of all entries, and the entries of those cells are ranked by their exact
inner product. The share is what fixes recall: on embeddings with little structure
0.65 finds 95 of 100 true neighbours, and clustered ones need far less.

Entries are spread over shards by a hash of their id, so a vector that occurs very
often loads no single task; each shard holds its part of every cell.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

CENTROIDS = 64
SHARE = 0.65
SAMPLE = 20_000
SHARD_ROWS = 8192
QUERY_ROWS = 65_536
CHUNK = 512


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means over a sample; never more centroids than distinct points."""
    found = np.unique(points, axis=0)
    found = found[np.random.default_rng(5).permutation(len(found))[:k]]
    for _ in range(rounds):
        near = nearest(points, found)
        size = np.bincount(near, minlength=len(found))
        total = np.stack([np.bincount(near, column, len(found)) for column in points.T], 1)
        found = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], found)
    return found


def nearest(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The number of the centroid next to each point."""
    return ((to ** 2).sum(1) / 2 - points @ to.T).argmin(1)


def cells_to_visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """The cells that a query visits, as a mask over all pairs of centroids.

    ``first`` and ``second`` are the query's negative inner products with the centroids
    of either half, so long vectors come early whatever their distance. The heap holds the frontier of pairs not yet visited, so pairs leave it by
    growing sum without all of them being sorted.
    """
    i, j = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b, count = first[i].tolist(), second[j].tolist(), sizes.tolist()
    heap, visited, held = [(a[0] + b[0], 0, 0)], np.zeros(sizes.shape, bool), 0
    while heap and held < wanted:
        _, x, y = heapq.heappop(heap)
        visited[i[x], j[y]] = True
        held += count[i[x]][j[y]]
        if y + 1 < len(b):
            heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
        if y == 0 and x + 1 < len(a):
            heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
    return visited.ravel()


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part.

    Left out are null ids, vectors that are null, zero or hold a null or non-finite
    component, and those of another length than most.
    """
    v = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = (rows.select(F.col("vec_id").cast("long"), v.alias("vector")).where("vec_id is not null and vector is not null")
            .where(fine & F.exists("vector", lambda x: x != 0)))
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").head()
    return rows.where(F.size("vector") == (lengths["d"] if lengths else 0))


def nearest_neighbours(rows: DataFrame, every: int = 20, k: int = 20, share: float = SHARE,
                       n_centroids: int = CENTROIDS) -> DataFrame:
    """The ``k`` nearest rows found for each row whose vec_id is divisible by ``every``.

    ``rows`` has vec_id and embedding. Returns query_id, rank, vec_id and score, the
    inner product in double precision; ties go to the smaller vec_id. See
    :func:`usable_vectors` for rows that take no part. Rows that share a vec_id are
    one query and no candidates of each other. All rows are indexed; the centroids
    are fitted on at most ``SAMPLE`` rows. No usable rows give an empty result.
    """
    rows = saved(usable_vectors(rows), "vectors")
    schema = "query_id long, vec_id long, score double"
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.stack(sample["vector"])
    half = points.shape[1] // 2
    books = centroids(points[:, :half], n_centroids), centroids(points[:, half:], n_centroids)
    shape = len(books[0]), len(books[1])

    def with_cells(batches):
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["vector"])
                pdf["cell"] = nearest(x[:, :half], books[0]) * shape[1] + nearest(x[:, half:], books[1])
                yield pdf

    index = saved(rows.mapInPandas(with_cells, "vec_id long, vector array<double>, cell int"), "multi-index")
    sizes = np.zeros(shape[0] * shape[1], np.int64)
    for r in index.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    # A small table is visited whole: a share of it may hold fewer than the neighbours asked for.
    wanted = max(share * n, 50 * k)

    def with_visits(batches):
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["vector"])
                halves = [-(q @ b.T) for q, b in zip((x[:, :half], x[:, half:]), books)]
                pdf["visits"] = [np.packbits(cells_to_visit(a, b, sizes.reshape(shape), wanted)).tobytes() for a, b in zip(*halves)]
                yield pdf

    queries = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards, blocks = math.ceil(n / SHARD_ROWS), math.ceil(n / every / QUERY_ROWS)
    spread = lambda df, own, n_own, other, n_other: (
        df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))
    queries = spread(queries.repartition(min(shards, 64), "vec_id")
                     .mapInPandas(with_visits, "vec_id long, vector array<double>, visits binary"), "block", blocks, "shard", shards)
    entries = spread(index, "shard", shards, "block", blocks)

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or entries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        entries = entries.sort_values(["cell", "vec_id"])
        x, ids = np.stack(entries["vector"]), entries["vec_id"].to_numpy()
        cells, begins = np.unique(entries["cell"].to_numpy(), return_index=True)
        ends, found = [*begins[1:], len(x)], []
        for at in range(0, len(queries), CHUNK):
            part = queries.iloc[at:at + CHUNK]
            q = np.stack(part["vector"])
            visits = np.unpackbits(np.frombuffer(b"".join(part["visits"]), np.uint8).reshape(len(part), -1), axis=1)
            scores = np.full((len(part), len(x)), -np.inf)
            for cell, begin, end in zip(cells, begins, ends):
                who = np.flatnonzero(visits[:, cell])
                scores[who, begin:end] = q[who] @ x[begin:end].T
            scores[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            least = np.partition(scores, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
            for vector, query_id, row, bound in zip(q, part["vec_id"], scores, least):
                # Products of matrices round differently by place; equal vectors must tie.
                near = np.flatnonzero((row >= bound - 1e-9 * (1 + abs(bound))) & (row > -np.inf)) if np.isfinite(bound) else np.flatnonzero(row > -np.inf)
                exact = (x[near] * vector).sum(1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found)

    found = queries.groupBy("block", "shard").cogroup(entries.groupBy("block", "shard")).applyInPandas(rank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
