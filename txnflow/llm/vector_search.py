"""Approximate nearest neighbours by learned partitions.

The index is fitted on a bounded sample of vectors.  Their neighbour graph is
cut into balanced parts by repeated spectral bisection, and a small neural
network learns in which parts a vector's neighbours lie.  Every vector is then
stored in its most probable part.  A query visits its most probable parts until
they hold enough of the probability and enough vectors, and those are ranked by their
exact inner product in double precision.  How much is enough is set on sampled
queries that the network has not seen.  Queries in a clear cluster visit one or
two parts, and queries without close neighbours visit many.

Vectors that are null, all zero, of another length than most, or that hold null
or non-finite components take no part.  Ties go to the smaller id.  Parts are
searched in blocks of bounded size, so a part with very many equal vectors is
spread over tasks too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.stored import stored
from txnflow.session import ship_package

SAMPLE_VECTORS = 8_000
PARTS = 32
# Vectors and queries that one comparison holds at most, on average.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
_GRAPH_NEIGHBOURS = 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part in a search."""
    e = F.col("embedding")
    good = (vectors.select(F.col("vec_id").cast("long"), e)
            .where(F.size(e) > 0)
            .where(F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)))
    usual = good.groupBy(F.size(e).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(e) == (usual["n"] if usual else 0))


def nearest_in_sample(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` vectors with the largest inner product with each query but itself."""
    found = []
    for rows in np.array_split(queries, max(1, len(queries) // 100)):
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` (a power of two) of equal size with few edges between them."""
    n, k = neighbours.shape
    source, target = np.repeat(np.arange(n), k), neighbours.ravel()
    part = np.zeros(n, dtype=np.int64)
    for _ in range(parts.bit_length() - 1):
        inside = part[source] == part[target]
        a, b = np.concatenate([source[inside], target[inside]]), np.concatenate([target[inside], source[inside]])
        degree = np.bincount(a, minlength=n) + 1.0
        size = np.bincount(part)
        x = rng.standard_normal(n)
        for _ in range(40):  # towards the slowest mode of diffusion inside each part
            x -= (np.bincount(part, weights=x * degree) / np.bincount(part, weights=degree))[part]
            x = 0.5 * (x + (np.bincount(a, weights=x[b], minlength=n) + x) / degree)
            x /= np.sqrt(np.bincount(part, weights=x * x) + 1e-30)[part]
        order = np.lexsort((x, part))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.arange(n) - np.concatenate([[0], np.cumsum(size)])[part[order]]
        part = 2 * part + (rank * 2 >= size[part])
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's share of a vector's neighbours."""

    weights: list[np.ndarray]
    enough: float = 1.0

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        z = np.maximum(vectors @ w + b, 0) @ v + c
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def visits(self, p: np.ndarray, held: np.ndarray | None = None, least: int = 0) -> np.ndarray:
        """Which parts a query with these probabilities visits; those together hold ``least`` vectors, if all do."""
        order = np.argsort(-p, axis=1)
        ranked = np.take_along_axis(p, order, axis=1)
        go_on = np.cumsum(ranked, axis=1) - ranked < self.enough
        if held is not None:
            go_on |= np.cumsum(held[order], axis=1) - held[order] < least
        chosen = np.empty(p.shape, dtype=bool)
        np.put_along_axis(chosen, order, go_on, axis=1)
        return chosen


def _trained(vectors: np.ndarray, shares: np.ndarray, rng: np.random.Generator, hidden: int = 128, epochs: int = 25) -> Router:
    """Fit the network to neighbour shares by stochastic gradient descent with momentum terms (Adam)."""
    d, parts = vectors.shape[1], shares.shape[1]
    weights = [rng.standard_normal((d, hidden)) * np.sqrt(2 / d), np.zeros(hidden), rng.standard_normal((hidden, parts)) * np.sqrt(1 / hidden), np.zeros(parts)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    router = Router(weights)
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 128)):
            x = vectors[rows]
            active = np.maximum(x @ weights[0] + weights[1], 0)
            error = (router.probabilities(x) - shares[rows]) / len(rows)
            back = (error @ weights[2].T) * (active > 0)
            step += 1
            for i, g in enumerate((x.T @ back, back.sum(0), active.T @ error, error.sum(0))):
                g = g + 1e-5 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                weights[i] -= 0.003 * (1 - epoch / epochs) * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return router


def fit_router(vectors: np.ndarray, k: int, parts: int = PARTS, least_recall: float = 0.97, seed: int = 1) -> Router:
    """Partition the sample's neighbour graph, learn the parts and set how many a query visits."""
    rng = np.random.default_rng(seed)
    vectors = np.asarray(vectors, dtype=np.float64)
    while parts > 1 and len(vectors) < 16 * parts:
        parts //= 2
    if parts == 1:
        return Router([np.zeros((vectors.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    near = nearest_in_sample(vectors, np.arange(len(vectors)), min(max(k, _GRAPH_NEIGHBOURS), len(vectors) - 1))
    part = balanced_parts(near[:, :_GRAPH_NEIGHBOURS], parts, rng)
    shares = np.zeros((len(vectors), parts))
    np.add.at(shares, (np.arange(len(vectors))[:, None], part[near]), 1 / near.shape[1])
    held_out = rng.permutation(len(vectors))[:len(vectors) // 8]
    seen = np.ones(len(vectors), dtype=bool)
    seen[held_out] = False
    router = _trained(vectors[seen], shares[seen], rng)
    stored_in = router.probabilities(vectors).argmax(axis=1)[near[held_out]]
    p = router.probabilities(vectors[held_out])
    for router.enough in (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99, 0.995, 0.999, 1.0):
        if np.take_along_axis(router.visits(p), stored_in, axis=1).mean() >= least_recall:
            break
    return router


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query by exact score, then id, without the query itself."""
    near = queries @ vectors.T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # the product's rounding depends on its blocks, so near ties are scored again, each pair alike
    q, v = np.nonzero((near >= least[:, None] - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))[:, None]) & (near > -np.inf))
    score = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return pd.DataFrame({"query_id": query_ids[q[first]], "vec_id": ids[v[first]], "score": score[first]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest ``vectors`` found for each of ``queries``.

    Both tables hold ``vec_id`` and ``embedding``; a query is never its own neighbour.
    """
    ship_package(vectors.sparkSession)
    vectors = usable_vectors(vectors)
    count = vectors.count()
    share = min(1.0, sample / max(count, 1))
    fitted_on = [r["embedding"] for r in vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(10**9)) < share * 10**9).select("embedding").collect()]
    dimension = len(fitted_on[0]) if fitted_on else 0
    router = fit_router(np.array(fitted_on), k) if len(fitted_on) > 1 else Router([np.zeros((max(dimension, 1), 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])

    def place(held: np.ndarray | None):
        """Puts vectors in their most probable part, or queries, given how many each part holds, in all that they visit."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    p = router.probabilities(_matrix(batch.column("embedding")))
                    row, part = np.nonzero(router.visits(p, held, k + 1)) if held is not None else (np.arange(len(p)), p.argmax(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(c.take(pa.array(row)) for c in batch.columns)], names=["part", "vec_id", "embedding"])
        return run

    schema = "part int, vec_id long, embedding array<float>"
    wanted = F.transform("embedding", lambda x: x.cast("float"))

    def placed_in(df: DataFrame, held: np.ndarray | None, name: str) -> DataFrame:
        return stored(df.select("vec_id", wanted.alias("embedding")).mapInArrow(place(held), schema), name)

    def blocks(placed: DataFrame, size: int, prefix: str) -> DataFrame:
        """Vectors of one part in lists of about ``size``."""
        number = placed.groupBy("part").agg(F.ceil(F.count("*") / size).alias("blocks"))
        return (placed.join(number, "part").groupBy("part", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
                .agg(F.collect_list("vec_id").alias(f"{prefix}_ids"), F.flatten(F.collect_list("embedding")).alias(f"{prefix}_values")).drop("block"))

    usable_queries = usable_vectors(queries).where(F.size("embedding") == dimension)
    in_parts = placed_in(vectors, None, "vectors")
    held = np.zeros(router.weights[3].shape[0], dtype=np.int64)
    for row in in_parts.groupBy("part").count().collect():  # one row per part
        held[row["part"]] = row["count"]
    pairs = blocks(placed_in(usable_queries, held, "queries"), BLOCK_QUERIES, "query").join(blocks(in_parts, BLOCK_VECTORS, "vector"), "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b, c, d = (batch.column(x)[i].values.to_numpy(zero_copy_only=False) for x in ("query_ids", "query_values", "vector_ids", "vector_values"))
                found = best_matches(b.astype(np.float64).reshape(len(a), -1), a, d.astype(np.float64).reshape(len(c), -1), c, k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = pairs.drop("part").mapInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
