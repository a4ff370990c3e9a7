import numpy as np
import pytest
from aqar.plans import models


def made_up(n=600, seed=2):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (n, 3)).astype(float)
    return x, np.round(x[:, 0] * 7 - 30 * (x[:, 1] > 6) + rng.normal(0, 3, n), 2)


def frame(spark, x, y):
    return spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")


def test_completion_model_passes_its_quality_gate(spark, data_root):
    tables = data_root + "/sf0.01"
    best = models.train_delivery_model(spark, tables).first()
    assert best["val_r2"] > 0.5 and best["val_mae"] < 20 and best["val_rmse"] >= best["val_mae"]
    runs = models.model_runs(spark, tables).orderBy("setting").collect()
    assert [(r["n_trees"], r["learning_rate"], r["num_leaves"], r["max_depth"]) for r in runs] == [
        (300, 0.05, 31, None), (400, 0.03, 63, 8), (500, 0.05, 15, 6)]
    assert [r["setting"] for r in runs if r["is_best"]] == [min(runs, key=lambda r: (r["val_mae"], r["setting"]))["setting"]] == [best["setting"]]
    bundle, _ = models.delivery_bundle(spark, tables)
    limit = runs[best["setting"] - 1]["num_leaves"]
    leaves = bundle.nodes[(bundle.nodes["treeID"] > 0) & (bundle.nodes["left"] < 0)].groupby("treeID").size()
    assert leaves.max() == limit
    used = models.feature_importance(spark, tables).orderBy("rank").collect()
    assert sum(r["importance"] for r in used) == (bundle.nodes["left"] >= 0).sum() and len(used) == 12
    assert [r["rank"] for r in used] == list(range(1, 13)) and used == sorted(used, key=lambda r: (-r["importance"], r["feature"]))
