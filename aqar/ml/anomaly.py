"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

1. Sampling: each tree takes the psi = min(256, n) rows with the smallest hash of
   (seed, tree, key), so it does not depend on partitioning.
2. Building: ``groupBy(tree).applyInPandas`` grows each tree on its own <= psi
   rows (random feature, uniform threshold, depth limit ceil(log2 psi)).
3. Scoring: the forest (trees x <= 2 psi nodes, bounded by psi and the tree
   count) is broadcast and every partition is scored in ``mapInPandas`` with a
   level-by-level vectorised traversal.
4. Cut: rows strictly below the contamination percentile of all scores are
   flagged; the percentile is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqar.functions.ranking import exact_percentile

EULER = 0.5772156649015329
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int, depth int")


def avg_path_length(n) -> np.ndarray:
    """c(n): mean unsuccessful-search path length in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _unit_hash(*cols) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)).cast("double") / float(1 << 30)


def sample_trees(df: DataFrame, key: str, features: list[str], n_trees: int, psi: int, seed: int,
                 n_rows: int) -> DataFrame:
    """Rows of each tree's sample: (tree, features...), psi rows per tree, each drawn from the whole table."""
    take = min(1.0, 3.0 * psi / max(1, n_rows))
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                     lambda t: _unit_hash(F.lit(seed), t, F.col(key)) < take)
    exploded = df.select(key, *features, F.explode(trees).alias("tree"))
    ranked = exploded.withColumn("_h", _unit_hash(F.lit(seed), F.col("tree"), F.col(key)))
    w = Window.partitionBy("tree").orderBy("_h", key)
    return ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r", "_h", key)


def build_tree(pdf: pd.DataFrame, features: list[str], seed: int, max_depth: int) -> pd.DataFrame:
    """Grow one isolation tree on a small sample (pandas, inside one task)."""
    tree = int(pdf["tree"].iloc[0])
    X = pdf[features].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree])
    rows = []
    stack = [(0, np.arange(len(X)), 0)]
    next_id = 1
    while stack:
        nid, idx, depth = stack.pop()
        sub = X[idx]
        lo, hi = (sub.min(axis=0), sub.max(axis=0)) if len(idx) else (None, None)
        splittable = [] if (depth >= max_depth or len(idx) <= 1) else [f for f in range(X.shape[1]) if hi[f] > lo[f]]
        if not splittable:
            rows.append((tree, nid, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f = splittable[rng.integers(len(splittable))]
        thr = rng.uniform(lo[f], hi[f])
        left_mask = sub[:, f] <= thr
        lid, rid = next_id, next_id + 1
        next_id += 2
        rows.append((tree, nid, f, float(thr), lid, rid, len(idx), depth))
        stack.append((lid, idx[left_mask], depth + 1))
        stack.append((rid, idx[~left_mask], depth + 1))
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])


def fit_forest(df: DataFrame, key: str, features: list[str], n_trees: int = 200, seed: int = 42,
               max_samples: int = 256) -> tuple[pd.DataFrame, int]:
    """Grow the forest; returns its node table (bounded by trees x 2 psi rows) and psi."""
    n = df.count()
    psi = max(1, min(max_samples, n))
    depth = max(0, math.ceil(math.log2(psi))) if psi > 1 else 0
    samples = sample_trees(df, key, features, n_trees, psi, seed, n)
    nodes = samples.groupBy("tree").applyInPandas(lambda p: build_tree(p, features, seed, depth), NODE_SCHEMA)
    return nodes.toPandas(), psi


def _forest_arrays(nodes: pd.DataFrame):
    trees = []
    for _, t in nodes.groupby("tree"):
        t = t.sort_values("node")
        size = int(t["node"].max()) + 1
        arr = {k: np.zeros(size, dtype=float if k == "threshold" else np.int64)
               for k in ("feature", "threshold", "left", "right", "size", "depth")}
        for k in arr:
            arr[k][t["node"].to_numpy()] = t[k].to_numpy()
        arr["leaf_len"] = arr["depth"] + avg_path_length(arr["size"])
        trees.append(arr)
    return trees


def score_rows(X: np.ndarray, trees: list[dict], psi: int) -> np.ndarray:
    """Anomaly score -2^(-mean path length / c(psi)); lower is stranger."""
    total = np.zeros(X.shape[0])
    rows = np.arange(X.shape[0])
    for t in trees:
        node = np.zeros(X.shape[0], dtype=np.int64)
        for _ in range(int(t["depth"].max()) + 1):
            feat = t["feature"][node]
            internal = feat >= 0
            if not internal.any():
                break
            go_left = X[rows, np.where(internal, feat, 0)] <= t["threshold"][node]
            node = np.where(internal, np.where(go_left, t["left"][node], t["right"][node]), node)
        total += t["leaf_len"][node]
    c = float(avg_path_length(np.array([psi]))[0]) or 1.0
    return -np.power(2.0, -(total / len(trees)) / c)


def isolation_forest(df: DataFrame, key: str, features: list[str], contamination: float,
                     n_trees: int = 200, seed: int = 42) -> DataFrame:
    """Adds ``anomaly_score`` and ``is_anomaly`` (strictly below the contamination percentile)."""
    nodes, psi = fit_forest(df, key, features, n_trees, seed)
    bc = df.sparkSession.sparkContext.broadcast((_forest_arrays(nodes), psi))
    names = list(features)

    def run(batches):
        trees, p = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            out = pdf.copy()
            out["anomaly_score"] = score_rows(pdf[names].to_numpy(dtype=float), trees, p)
            yield out

    schema = T.StructType(list(df.schema.fields) + [T.StructField("anomaly_score", T.DoubleType())])
    scored = df.mapInPandas(run, schema).persist()
    cut = F.lit(exact_percentile(scored, "anomaly_score", contamination)).cast("double")
    return scored.withColumn("is_anomaly", F.col("anomaly_score") < cut)


def impute_median_finite(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL, NaN and infinite values by the column's exact median (taken before removing infinities)."""
    meds = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols])
    out = df
    for c in cols:
        m = meds.select(F.col(c)).scalar()
        x = F.col(c).cast("double")
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        out = out.withColumn(c, F.when(bad, m).otherwise(x))
    return out
