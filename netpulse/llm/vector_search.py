"""Exact best matches by inner product, with the three-phase uniform threshold method.

A vector's dimensions are cut into slices, and each slice ranks all candidates by its part of the inner
product. Phase one takes every slice's best candidates and works out their whole scores; the k-th best of
these is a safe lower bound for a query's result. A score is the sum of m parts, so whatever reaches the
bound has a part of at least bound / m. Phase two sends each query its bound and collects only entries with
such a part. Phase three works out their whole scores and ranks them.

Queries and candidates meet in pairs of blocks of bounded size. Of equal vectors, only the first few can be
in a result, so the others leave before the search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from netpulse.session import new_table_path, ship_package, write_table
from netpulse.sources.tables import table

BLOCK_ROWS = 4096
SLICES = 4


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component; vectors that are null, or have null or non-finite components, are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )


def _meet(queries: DataFrame, candidates: DataFrame):
    """Both sides repeated for each pair of blocks, grouped for a task per pair. Vectors meet those of their own length."""
    n_queries, n_candidates = (df.count() // BLOCK_ROWS + 1 for df in (queries, candidates))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumns({"size": F.size("vector"), "q": block(n_queries)}).withColumn("c", others(n_candidates))
    right = candidates.withColumns({"size": F.size("vector"), "c": block(n_candidates)}).withColumn("q", others(n_queries))
    return left.groupBy("size", "q", "c").cogroup(right.groupBy("size", "q", "c"))


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)


def _slices(size: int) -> list[slice]:
    """Cuts of the dimensions, none of them empty."""
    edges = np.unique(np.linspace(0, size, min(SLICES, max(size, 1)) + 1).astype(int))
    return [slice(a, b) for a, b in zip(edges, edges[1:])] or [slice(0, 0)]


def best_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both sides hold whole-numbered ``vector`` columns with unique ``vec_id``. A query never finds its own
    id. Equal scores rank by the smaller ``vec_id``. With fewer candidates than ``k``, all are returned.
    """
    ship_package()
    spark = queries.sparkSession
    equal = Window.partitionBy("vector").orderBy("vec_id")
    first = candidates.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    candidates = write_table(first, new_table_path(spark, "distinct_vectors"))

    def bounds(qs: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        """Whole scores of the best candidates of every slice."""
        if not len(qs) or not len(cs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        (ids, q), (names, c) = _arrays(qs), _arrays(cs)
        found = []
        for part in _slices(q.shape[1]):
            top = min(k + 1, len(names))
            best = np.argpartition(-(q[:, part] @ c[:, part].T), top - 1, axis=1)[:, :top]
            found.append(best)
        best = np.concatenate(found, axis=1)
        scores = np.einsum("qd,qnd->qn", q, c[best])
        rows = pd.DataFrame({"query_id": np.repeat(ids, best.shape[1]), "vec_id": names[best].ravel(), "score": scores.ravel().astype(np.int64)})
        rows = rows[rows.query_id != rows.vec_id].drop_duplicates(["query_id", "vec_id"])
        return rows.sort_values("score", ascending=False).groupby("query_id").head(k)

    def entries(qs: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        """Candidates with a large enough part, with their whole scores."""
        if not len(qs) or not len(cs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        (ids, q), (names, c) = _arrays(qs), _arrays(cs)
        bound, parts, rows = qs["bound"].to_numpy(np.float64), _slices(q.shape[1]), []
        for i in range(0, len(ids), 256):
            enough = np.zeros((len(ids[i : i + 256]), len(names)), bool)
            for part in parts:
                enough |= q[i : i + 256, part] @ c[:, part].T >= bound[i : i + 256, None] / len(parts)
            a, b = np.nonzero(enough)
            scores = np.concatenate([np.einsum("nd,nd->n", q[i + a[j : j + 65536]], c[b[j : j + 65536]]) for j in range(0, max(len(a), 1), 65536)])
            good = (scores >= bound[i + a]) & (ids[i + a] != names[b])
            rows.append(pd.DataFrame({"query_id": ids[i + a[good]], "vec_id": names[b[good]], "score": scores[good].astype(np.int64)}))
        return pd.concat(rows).sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    schema = "query_id long, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = _meet(queries, candidates).applyInPandas(bounds, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # Queries with fewer than k candidates take all of them.
    lowest = best.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("bound"))
    bounded = queries.join(lowest, queries.vec_id == lowest.query_id, "left").select("vec_id", "vector", F.coalesce(F.col("bound").cast("double"), F.lit(float("-inf"))).alias("bound"))
    bounded = write_table(bounded, new_table_path(spark, "bounded_queries"))
    ranked = _meet(bounded, candidates).applyInPandas(entries, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_numbers(table(spark, base, "embeddings"))
    return best_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors)
