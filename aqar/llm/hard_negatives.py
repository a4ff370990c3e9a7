"""Hard negatives for contrastive training, by slots of the score between the positives' limits.

Every anchor has a few positives, the best rows of its own label. A negative of a
positive is a row of another label that scores at most as high as the positive, and
not much lower. These windows overlap. Their upper limits cut the scores of an anchor
into slots that don't: each block of candidates keeps the best few of each slot, the
blocks are merged slot by slot, and the window of a positive is then read off the
slots from its own downwards.

Scores are computed in blocks of anchors against blocks of candidates, so neither
side is ever held whole by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.session import stored

ANCHOR_ROWS = 4096
CANDIDATE_ROWS = 16_384
CELLS = 1 << 24  # scores that a task holds at a time
BEST = "anchor_id long, slot int, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def scores(anchors: pd.Series, candidates: pd.Series) -> np.ndarray:
    """Exact inner products of whole-number vectors, in the fastest type that holds every partial sum."""
    width = max([0, *map(len, anchors), *map(len, candidates)])
    a, c = _matrix(anchors, width), _matrix(candidates, width)
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, width)
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return a.astype(kind) @ c.astype(kind).T


def best_by_slot(score: np.ndarray, allowed: np.ndarray, limits: list[np.ndarray], k: int) -> list[tuple[int, int, int]]:
    """Row, slot and column of the ``k`` best allowed scores in each slot; equal scores by column.

    ``limits`` are falling upper limits of a row's slots: slot s takes scores up to the limit s that exceed limit s + 1.
    """
    out = []
    for i, upper in enumerate(limits):
        row = score[i]
        for s, high in enumerate(upper):
            inside = allowed[i] & (row <= high)
            if s + 1 < len(upper):
                inside &= row > upper[s + 1]
            at = np.flatnonzero(inside)
            if len(at) > k:
                value = row[at]
                least = np.partition(value, len(at) - k)[len(at) - k]
                at = np.concatenate([at[value > least], at[value == least]])[:k]
            out += [(i, s, int(j)) for j in at]
    return out


def _best(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Per anchor and slot the ``k`` best rows of its own label, or of the others."""
    a_blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    v_blocks = max(1, -(-vectors.count() // CANDIDATE_ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def in_block(a: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        c = c.sort_values("vec_id")
        found, step = [pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []}, dtype="int64")], max(1, CELLS // max(1, len(c)))
        ids, label = c["vec_id"].to_numpy(), c["label"].to_numpy()
        for first in range(0, len(a) if len(c) else 0, step):
            part = a.iloc[first:first + step]
            score = scores(part["weights"], c["weights"])
            own = part["label"].to_numpy()[:, None] == label
            allowed = own & (part["vec_id"].to_numpy()[:, None] != ids) if same_label else ~own
            rows = best_by_slot(score, allowed, [np.asarray(x) for x in part["limits"]], k)
            if rows:
                i, s, j = np.array(rows).T
                found.append(pd.DataFrame({"anchor_id": part["vec_id"].to_numpy()[i], "slot": s, "vec_id": ids[j],
                                           "score": score[i, j].astype(np.int64)}))
        return pd.concat(found)

    pairs = (dealt(anchors, "a_block", a_blocks, "v_block", v_blocks).groupBy("a_block", "v_block")
             .cogroup(dealt(vectors, "v_block", v_blocks, "a_block", a_blocks).groupBy("a_block", "v_block"))
             .applyInPandas(in_block, BEST))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "vec_id")
    return pairs.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and weights (array of whole numbers; shorter ones count as 0 beyond their end);
    ``anchors`` has the vec_id of some of them. An anchor's positives are the ``positives`` best other rows of its
    label. For each, the ``negatives`` best rows of other labels are returned whose score is at most the positive's and
    at least ``least_percent`` of it; a positive without any gives no row. Equal scores go to the smaller vec_id. Rows with NULL
    in these columns or among the weights take no part. Of rows that share a vec_id, the one with the smallest label,
    then weights, counts. Scores must fit in a long.
    """
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", F.isnull)
    rows = stored(vectors.filter(sound).groupBy("vec_id").agg(F.min(F.struct("label", "weights")).alias("v"))
                  .select("vec_id", "v.*"), "labelled-vectors")
    asked = stored(rows.join(anchors.select("vec_id"), "vec_id", "left_semi"), "anchors")
    highest = F.array(F.lit((1 << 63) - 1)).alias("limits")
    good = _best(asked.select("*", highest), rows, True, positives)
    # Positives with one score share a slot.
    good = stored(good.groupBy("anchor_id").agg(
        F.sort_array(F.collect_set("score"), asc=False).alias("limits"),
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("of")), "positives")
    limited = stored(asked.join(good.select(F.col("anchor_id").alias("vec_id"), "limits"), "vec_id"), "limited-anchors")
    other = _best(limited, rows, False, negatives)
    slots = other.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("slot")).alias("down"), "score", (-F.col("vec_id")).alias("id"))), asc=False).alias("down"))
    window = F.slice(F.filter("down", lambda x: x["score"] <= F.col("p.positive_score")), 1, negatives)
    near = F.filter(window, lambda x: x["score"] * 100 >= F.col("p.positive_score") * least_percent)
    return (good.join(slots, "anchor_id").select("anchor_id", "down", F.explode("of").alias("p"))
            .select("anchor_id", "p.*", F.posexplode(near).alias("place", "n"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), (-F.col("n.id")).alias("negative_id"),
                    "positive_score", F.col("n.score").alias("negative_score")))
