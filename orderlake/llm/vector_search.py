"""Exact top-k search by inner product: a Voronoi join of queries with all vectors.

Vectors are grouped by the nearest of a fixed number of pivots. For each cell a summary
tells how far its members lie from the pivot. From the summaries alone, a query knows a
score that its k-th best result reaches at least, and the highest score that a cell can
hold. It is sent only to cells that can beat the former, where it is compared with all members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import drawn, stored, table

PIVOTS = 64
PIVOT_SAMPLE = 4096  # vectors among which the pivots are chosen
SCALE = 256
# Members and queries of a cell that one task compares at once; larger cells are dealt to several tasks.
MEMBERS = 16_384
QUERIES = 8_192
EXACT = 2**53  # up to which sums of whole doubles are exact
CELLS = "row long, vec_id long, vector array<long>, cell int, distance double"
FOUND = "row long, query_id long, vec_id long, score long, found long"


def whole_vector(values: list | None) -> np.ndarray | None:
    """floor(256 * x) of each component; None if the vector is null or has a component that is null or not finite."""
    if values is None or None in values:
        return None
    found = np.floor(np.array(values, np.float64) * SCALE)
    if not np.isfinite(found).all():
        return None
    if (np.abs(found) >= 2.0**63).any():
        raise OverflowError("a component needs more than 64 bits")
    return found.astype(np.int64)


def matrix(vectors: list | pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a product."""
    width = max(map(len, vectors), default=0) if width is None else width
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        part = vector[:width]
        out[i, : len(part)] = part
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` pivots far from each other, from a bounded sample that depends on the vectors alone."""
    usable = vectors.where("embedding is not null")
    sample = usable.where(drawn("vec_id", PIVOT_SAMPLE, usable.count())).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE)
    found = [v for row in sample.collect() if (v := whole_vector(row["embedding"])) is not None]
    points = matrix(found).astype(np.float64)
    if not len(points):
        return np.zeros((1, 0))
    chosen, near = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(count, len(points)) and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From every vector to every pivot. Components beyond the pivots' width count in full."""
    width = pivots.shape[1]
    wide = np.zeros((len(vectors), max(width, vectors.shape[1])))
    wide[:, : vectors.shape[1]] = vectors
    beyond = (wide[:, width:] ** 2).sum(axis=1)
    return np.stack([np.sqrt(((wide[:, :width] - p) ** 2).sum(axis=1) + beyond) for p in pivots], axis=1)


def assign(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector that can take part, in whole numbers, with its nearest pivot and the distance to it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [whole_vector(None if v is None else list(v)) for v in batch["embedding"]]
            batch = batch.assign(vector=whole)[[v is not None for v in whole]]
            if len(batch):
                away = distances(matrix(batch["vector"].tolist()).astype(np.float64), pivots)
                batch = batch.assign(cell=away.argmin(axis=1), distance=away.min(axis=1))
                yield batch[["row", "vec_id", "vector", "cell", "distance"]]

    numbered = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding")
    return stored(numbered.mapInPandas(run, CELLS), "cells")


def summaries(members: DataFrame, k: int) -> pd.DataFrame:
    """For each cell: its members, the largest distance from the pivot, and the k + 1 smallest, one of which may be the query's own."""
    nearest = Window.partitionBy("cell").orderBy("distance", "row")
    close = members.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    close = close.groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("close"))
    whole = members.groupBy("cell").agg(F.count(F.lit(1)).alias("members"), F.max("distance").alias("radius"))
    return whole.join(close, "cell").orderBy("cell").toPandas()


def wanted_cells(vectors: np.ndarray, pivots: np.ndarray, cells: pd.DataFrame, k: int) -> np.ndarray:
    """Which cells may hold one of the k best results of each query.

    A member at distance d from pivot p scores between q.p - |q| d and q.p + |q| d.
    """
    width = max(vectors.shape[1], pivots.shape[1])
    wide, centres = np.zeros((len(vectors), width)), np.zeros((len(cells), width))
    wide[:, : vectors.shape[1]] = vectors
    centres[:, : pivots.shape[1]] = pivots[cells["cell"]]
    centre, length = wide @ centres.T, np.linalg.norm(wide, axis=1)[:, None]
    sure = [centre[:, [i]] - length * np.array(close)[None, :] for i, close in enumerate(cells["close"])]
    sure = np.concatenate(sure, axis=1)
    if sure.shape[1] <= k:
        return np.ones(centre.shape, bool)
    reached = -np.partition(-sure, k, axis=1)[:, k]
    slack = 1e-9 * (np.abs(centre) + length * cells["radius"].to_numpy() + 1)  # for rounding
    return centre + length * cells["radius"].to_numpy() + slack >= reached[:, None]


def send(queries: DataFrame, pivots: np.ndarray, cells: pd.DataFrame, k: int) -> DataFrame:
    """A row for each query and cell that may hold one of its results."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                wanted = wanted_cells(matrix(batch["vector"].tolist()).astype(np.float64), pivots, cells, k)
                query, cell = np.nonzero(wanted)
                yield batch.iloc[query][["row", "vec_id", "vector"]].assign(cell=cells["cell"].to_numpy()[cell])

    return queries.select("row", "vec_id", "vector").mapInPandas(run, "row long, vec_id long, vector array<long>, cell int")


def best_in_block(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best members for each query, ties to the smaller vec_id; a row doesn't find itself."""
    members = members.sort_values(["vec_id", "row"], na_position="last")
    width = max(max(map(len, queries["vector"]), default=0), max(map(len, members["vector"]), default=0))
    data, own = matrix(members["vector"].tolist(), width), members["row"].to_numpy()
    out = []
    for at in range(0, len(queries), 256):
        part = queries.iloc[at : at + 256]
        scores = products(matrix(part["vector"].tolist(), width), data)
        for row, query_id, score in zip(part["row"], part["vec_id"], scores):
            free = np.flatnonzero(own != row)
            if len(free) > k:
                least = np.partition(score[free], len(free) - k)[len(free) - k]
                free = free[score[free] >= least]
            best = free[np.argsort(-score[free], kind="stable")[:k]]
            ids = members["vec_id"].iloc[best]
            out.append(pd.DataFrame({"row": row, "query_id": query_id, "vec_id": ids, "score": score[best], "found": own[best]}))
    return pd.concat(out) if out else pd.DataFrame(columns=[c.split()[0] for c in FOUND.split(", ")])


def top_k(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each row that meets the condition ``is_query``.

    ``vectors`` has vec_id and embedding, whose components count as floor(256 * x). A null vector
    and one with a null or non-finite component take no part. Vectors of different length are
    compared as if the shorter one ended in zeros. All rows but the query's own are
    candidates, so a repeated row finds its copies; ties go to the smaller vec_id, null last.
    A component beyond 64 bits is an error; scores beyond them wrap around.
    """
    centres = choose_pivots(vectors, pivots)
    members = assign(vectors, centres)
    cells = summaries(members, k)
    deal = {int(c): int(n) for c, n in zip(cells["cell"], cells["members"])}
    blocks = F.create_map(*[F.lit(x) for c, n in deal.items() for x in (c, -(-n // MEMBERS))]) if deal else F.create_map(F.lit(0), F.lit(1))
    sent = stored(send(members.where(is_query), centres, cells, k), "queries")
    # Both sides of a large cell are dealt to blocks, and each block of queries meets each block of members.
    groups = {row["cell"]: -(-row["count"] // QUERIES) for row in sent.groupBy("cell").count().collect()}
    parts = F.create_map(*[F.lit(x) for c in (groups or {0: 1}) for x in (int(c), int((groups or {0: 1})[c]))])
    each = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    asked = sent.withColumn("part", F.pmod(F.xxhash64("row"), parts[F.col("cell")])).withColumn("block", each(blocks[F.col("cell")]))
    held = (
        members.where(parts[F.col("cell")].isNotNull())
        .withColumn("block", F.pmod(F.xxhash64("row"), blocks[F.col("cell")]))
        .withColumn("part", each(parts[F.col("cell")]))
        .select("row", "vec_id", "vector", "cell", F.col("block").cast("int"), F.col("part").cast("long"))
    )
    keys = ["cell", "block", "part"]
    search = lambda queries, data: best_in_block(queries, data, k)
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "found")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th id of ``embeddings``, the five vectors with the highest product."""
    return top_k(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)
