"""Exact top-k search by inner product, as a Voronoi nearest-neighbour join.

With one more component that lifts all data vectors to the same length, the
largest inner products are the least distances. Queries and data are grouped
by their nearest of a few pivots. Summaries of the groups (how far members lie
from their pivot) bound the distance of each query group's k-th neighbour, and
a data block is paired only with the query groups it may hold neighbours for.
Each block is solved in one task, and the best k of all blocks stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.session import ship_package

PIVOTS = 16
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 8_192
# Products of whole numbers up to this size add up exactly in floating point.
EXACT = 2**21


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    if max(np.abs(one).max(initial=0), np.abs(other).max(initial=0)) <= EXACT:
        return (one.astype(float) @ other.T.astype(float)).astype(np.int64)
    return one @ other.T


def _distances(vectors: np.ndarray, lift: np.ndarray, pivots: np.ndarray, pivot_lift: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot, both with their further component."""
    one, other = np.column_stack([vectors, lift]).astype(float), np.column_stack([pivots, pivot_lift]).astype(float)
    square = (one**2).sum(axis=1)[:, None] + (other**2).sum(axis=1) - 2 * one @ other.T
    return np.sqrt(np.maximum(square, 0))


def _grouped(vectors: DataFrame, pivots: np.ndarray, longest: float, lifted: bool) -> DataFrame:
    """Add each vector's nearest pivot, ``cell``, and its distance, ``far``."""
    own = np.sqrt(np.maximum(longest - (pivots.astype(float)**2).sum(axis=1), 0))

    @F.pandas_udf("cell int, far double")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        rows = _matrix(batch, pivots.shape[1])
        lift = np.sqrt(np.maximum(longest - (rows.astype(float)**2).sum(axis=1), 0)) if lifted else np.zeros(len(rows))
        away = _distances(rows, lift, pivots, own)
        cell = away.argmin(axis=1)
        return pd.DataFrame({"cell": cell, "far": away[np.arange(len(rows)), cell]})

    return vectors.withColumn("near", nearest("vector")).select("id", "vector", "near.*")


def needed_cells(pivots: np.ndarray, reach: dict[int, float], spread: dict[int, float],
                 nearest: dict[int, list[float]], k: int) -> list[tuple[int, int, float]]:
    """For each query group, the data cells that may hold neighbours, and the
    least distance from the cell's pivot at which they lie.

    ``reach`` and ``spread`` are the largest distances of queries and data from
    their pivot, ``nearest`` the ``k`` least ones of data.
    """
    between = np.sqrt(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2))
    pairs = []
    for group, far in reach.items():
        bounds = sorted(far + between[group, cell] + x for cell, least in nearest.items() for x in least)
        bound = bounds[k - 1] if len(bounds) >= k else np.inf
        for cell, most in spread.items():
            least = between[group, cell] - far - bound
            if most >= least - 1e-6 * (1 + between.max()):
                pairs.append((group, cell, float(least - 1e-6 * (1 + between.max()))))
    return pairs


def _solver(size: int, k: int):
    def solve(key: tuple, queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = []
        data = data.sort_values("id")
        ids, vectors = data.id.to_numpy(), _matrix(data.vector, size)
        for at in range(0, len(queries) if len(data) else 0, 256):
            part = queries.iloc[at: at + 256]
            scores = _products(_matrix(part.vector, size), vectors)
            for query, row in zip(part.id, scores):
                other = ids != query
                # Everything down to the k-th best score, so that ties stay.
                kept = np.flatnonzero(other)
                if len(kept) > k:
                    kept = kept[row[kept] >= np.partition(row[kept], len(kept) - k)[len(kept) - k]]
                kept = kept[np.lexsort([ids[kept], -row[kept]])][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[kept], "score": row[kept]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def _part(count: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count))


def _every_part(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def top_k(data: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product, for each of ``queries``.

    Both hold ``id`` and ``vector``, an array of whole numbers; shorter vectors
    count as ending in zeros. A row is no neighbour of the query with its own
    ``id``; ties go to the smaller ``id``. Rows without ``id`` or ``vector``, or
    with a NULL component, take no part. Repeated rows of ``data`` count once.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than
    ``k`` rows for a query if there are no more neighbours.
    """
    ship_package()
    spark = data.sparkSession
    whole = [df.select("id", F.col("vector").cast("array<bigint>").alias("vector"))
             .where("id is not null and vector is not null and not exists(vector, x -> x is null)") for df in (data, queries)]
    data, queries = stored(whole[0]), stored(whole[1].dropDuplicates(["id"]))
    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    size, longest = data.agg(F.max(F.size("vector")), F.max(length)).first()
    size = max(size or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = data.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    if not len(sample) or not size:
        sample, longest = pd.DataFrame({"vector": [[0]]}), longest or 0.0
    centres = np.unique(_matrix(sample.vector, max(1, size)), axis=0)
    cells = stored(_grouped(data, centres, longest, True))
    groups = stored(_grouped(queries, centres, longest, False))

    spread = {r.cell: r for r in cells.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("rows")).collect()}
    reach = {r.cell: r for r in groups.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("rows")).collect()}
    # One row more than k: a query is no neighbour of itself. Repeats of an id count once.
    least = (cells.groupBy("cell", "id").agg(F.min("far").alias("far"))
             .withColumn("n", F.row_number().over(W.partitionBy("cell").orderBy("far"))).where(F.col("n") <= k + 1))
    nearest: dict[int, list[float]] = {}
    for row in least.collect():
        nearest.setdefault(row.cell, []).append(row.far)
    lifts = np.sqrt(np.maximum(longest - (centres.astype(float)**2).sum(axis=1), 0))
    pairs = needed_cells(np.column_stack([centres, lifts]), {c: r.far for c, r in reach.items()},
                         {c: r.far for c, r in spread.items()}, nearest, k + 1)

    # Large groups are cut into parts; every part of one meets every part of the other.
    parts = [(group, cell, bound, -(-reach[group].rows // BLOCK_QUERIES), -(-spread[cell].rows // BLOCK_ROWS))
             for group, cell, bound in pairs]
    met = F.broadcast(spark.createDataFrame(parts, "query_cell int, cell int, bound double, query_parts long, parts long"))
    asked = (groups.select("id", "vector", F.col("cell").alias("query_cell")).join(met, "query_cell")
             .select(_part("query_parts").alias("query_part"), "cell", _every_part("parts").alias("part"), "id", "vector"))
    # Data is sent once for each part of the queries, however many groups need it.
    needs = met.groupBy("cell").agg(F.min("bound").alias("bound"), F.max("query_parts").alias("query_parts"), F.max("parts").alias("parts"))
    held = (cells.dropDuplicates(["id", "cell"]).join(F.broadcast(needs), "cell").where("far >= bound")
            .select(_every_part("query_parts").alias("query_part"), "cell", _part("parts").alias("part"), "id", "vector"))
    keys = ["query_part", "cell", "part"]
    best = (asked.groupBy(*keys).cogroup(held.groupBy(*keys))
            .applyInPandas(_solver(size, k), "query_id long, vec_id long, score long"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
