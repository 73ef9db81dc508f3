"""Exact top-k inner-product search by the threshold algorithm over sorted per-dimension lists."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_top_k(query_ids, queries, ids, vectors, k: int, batch: int = 256):
    """The k best vectors of one block for each query, as (query index, vector index, score) arrays.

    Each dimension has a list of the block's vectors in order of that component. A query reads every
    list from its better end, to twice the depth each time, and scores the vectors that it meets. No
    unmet vector can score more than the bound: the sum of products at the present depth. So a query
    stops once its bound is below its kth score. Queries of a batch share what any of them meets.
    Vectors with the query's own id are no candidates.
    """
    n, dims = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    found = []
    for start in range(0, len(queries), batch):
        active = np.arange(start, min(start + batch, len(queries)))
        scores = np.full((len(active), n), -np.inf)
        seen, depth = np.zeros(n, bool), 0
        while len(active):
            q = queries[active]
            reached = min(n, max(2 * depth, 16))
            met = np.zeros(n, bool)
            met[order[n - reached:n - depth, (q >= 0).any(axis=0)]] = True
            met[order[depth:reached, (q < 0).any(axis=0)]] = True
            new, depth = np.flatnonzero(met & ~seen), reached
            seen |= met
            own = query_ids[active][:, None] == ids[new][None, :]
            scores[np.ix_(active - start, new)] = np.where(own, -np.inf, q @ vectors[new].T)
            bound = np.maximum(q, 0) @ ranked[n - depth] + np.minimum(q, 0) @ ranked[depth - 1]
            kth = np.partition(scores[active - start], -k, axis=1)[:, -k] if n >= k else np.full(len(q), -np.inf)
            done = (bound < kth) | (depth == n)
            for i, least in zip(active[done], kth[done]):
                s = scores[i - start]
                top = np.flatnonzero((s >= least) & (s > -np.inf))
                top = top[np.lexsort((ids[top], -s[top]))][:k]
                found.append((np.full(len(top), i), top, s[top]))
            active = active[~done]
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(values, scale: float, dims: int) -> np.ndarray:
    """Scaled and floored vectors as rows, padded with zeros."""
    out = np.zeros((len(values), dims))
    for row, v in zip(out, values):
        row[:len(v)] = np.floor(scale * np.asarray(v, np.float64))
    return out


def _numbers(n: int):
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def exact_top_k(vectors: DataFrame, is_query, k: int, id: str = "vec_id", vector: str = "embedding",
                scale: float = 64.0, block_rows: int = 32_768) -> DataFrame:
    """(query_id, rank, id, score) of the k highest inner products of each query row with all other rows.

    ``is_query`` is a condition on the input's columns. Components are multiplied by ``scale`` and
    rounded down first, so scores are whole and ties exact; ties go to the smaller id. Rows without
    an id, and vectors that are null, empty or hold a null or non-finite component, take no part.
    Repeated rows count once, and short vectors are padded with zeros.

    Blocks of queries meet blocks of rows, each of at most about ``block_rows``; every meeting sends
    on only its k best for each query.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(id).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")).distinct()
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    slots = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks, n_groups = max(slots, -(-total // block_rows)), max(1, -(-asked // block_rows))
    place = F.xxhash64("id")
    candidates = rows.select("id", "vector", F.pmod(place, F.lit(n_blocks)).alias("block"),
                             F.explode(_numbers(n_groups)).alias("group"))
    queries = rows.where("is_query").select("id", "vector", F.pmod(place, F.lit(n_groups)).alias("group"),
                                            F.explode(_numbers(n_blocks)).alias("block"))

    def meet(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or block.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        dims = max(map(len, [*asking.vector, *block.vector]))
        asking_ids, ids = asking.id.to_numpy(), block.id.to_numpy()
        q, v, score = block_top_k(asking_ids, _matrix(asking.vector, scale, dims), ids,
                                  _matrix(block.vector, scale, dims), k)
        return pd.DataFrame({"query_id": asking_ids[q], "id": ids[v], "score": score})

    found = queries.groupBy("block", "group").cogroup(candidates.groupBy("block", "group")).applyInPandas(
        meet, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id), "score")
