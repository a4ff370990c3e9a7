"""Exact nearest vectors by inner product: term-at-a-time accumulation over inverted lists.

Queries and candidates are dealt into blocks, and every pair of blocks is one
group of work. Within it the candidates are inverted: each dimension lists the
candidates with a weight there. A query adds, for each of its own non-zero
weights, that dimension's weighted list to one score per candidate, and a partial
selection keeps its best. A last window merges the best of all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqar.session import stored

BLOCK_ROWS = 8192


def whole_weights(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component x as whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _score_type(q: np.ndarray, c: np.ndarray):
    """The fastest number type that holds every score exactly."""
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, q.shape[1])
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query, ties to the smaller id, never its own id."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    width = max([0, *map(len, queries["weights"]), *map(len, candidates["weights"])])
    q, c = _matrix(queries["weights"], width), _matrix(candidates["weights"], width)
    kind = _score_type(q, c)
    ids = candidates["vec_id"].to_numpy()
    lists = []
    for t in range(width):
        at = np.flatnonzero(c[:, t])
        full = 2 * len(at) > len(ids)
        lists.append((None if full else at, c[:, t].astype(kind) if full else c[at, t].astype(kind)))
    found = []
    part = np.empty(len(ids), kind)
    for query_id, row in zip(queries["vec_id"], q):
        scores = np.zeros(len(ids), kind)
        for t in np.flatnonzero(row):
            at, weights = lists[t]
            if at is None:
                np.multiply(weights, kind(row[t]), out=part)
                scores += part
            else:
                scores[at] += weights * kind(row[t])
        own = slice(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"))
        others = np.delete(np.arange(len(ids)), own)
        scores = scores[others]
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            top = np.concatenate([above, ties[:k - len(above)]])
        else:
            top = np.arange(len(scores))
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others[top]], "score": scores[top].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id and weights (array of whole numbers; shorter vectors count as 0 beyond their end).
    Rows with a NULL id, NULL weights or a NULL among them take no part. Scores must fit in a long. Equal scores go to
    the smaller vec_id. Candidates with the query's own id are left out. Of rows that share a vec_id, the one with the smallest weights counts.
    """
    sound = F.col("vec_id").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", F.isnull)
    cand = stored(vectors.filter(sound).groupBy("vec_id").agg(F.min("weights").alias("weights")), "vectors")
    ask = stored(queries.filter(sound).groupBy("vec_id").agg(F.min("weights").alias("weights")), "vector-queries")
    c_blocks, q_blocks = (max(1, -(-df.count() // block_rows)) for df in (cand, ask))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    pairs = (dealt(ask, "q_block", q_blocks, "c_block", c_blocks).groupBy("q_block", "c_block")
             .cogroup(dealt(cand, "c_block", c_blocks, "q_block", q_blocks).groupBy("q_block", "c_block"))
             .applyInPandas(lambda q, c: best_in_block(q, c, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
