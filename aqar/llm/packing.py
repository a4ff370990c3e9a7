"""Packing documents into training sequences by cutting-stock column generation.

Documents become pieces: full sequences, and one rest each. Only the histogram of
piece lengths, in steps of 16 ids, reaches the driver. There a linear program
chooses patterns (how many pieces of each length share a sequence) with the fewest
sequences; a knapsack dynamic program finds the next pattern worth adding until
none is. Whole multiples of the patterns are used, and what rounding leaves is
packed first-fit. Each length's pieces are ranked across the cluster, and a piece's
rank says which copy of which pattern it fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.ranking import number_rows
from aqar.llm.texthash import with_missing_ids, with_whole_ids
from aqar.session import stored

SEQUENCE = 4096
STEP = 16  # lengths are rounded up to it when patterns are made
ROUNDS = 5000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_pattern(value: np.ndarray, lengths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of lengths that fits into ``room``, as counts by length (unbounded knapsack)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(lengths[0]), room + 1):
        fits = np.searchsorted(lengths, r, "right")
        gain = best[r - lengths[:fits]] + value[:fits]
        k = int(gain.argmax())
        if gain[k] > best[r - 1]:
            best[r], last[r] = gain[k], k
        else:
            best[r] = best[r - 1]
    counts, r = np.zeros(len(lengths), np.int64), room
    while r > 0:
        if last[r] < 0 or best[r] == best[r - 1]:
            r -= 1
        else:
            counts[last[r]] += 1
            r -= int(lengths[last[r]])
    return float(best[room]), counts


def cutting_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns {length: pieces} and how often each is used, covering ``demand`` {length: pieces} exactly."""
    lengths = np.array(sorted(k for k, n in demand.items() if n > 0), np.int64)
    if not len(lengths):
        return []
    need = np.array([demand[int(k)] for k in lengths], float)
    patterns = np.diag(room // lengths)
    inverse = np.diag(1.0 / (room // lengths))
    used = inverse @ need
    for _ in range(ROUNDS):
        value, new = best_pattern(inverse.sum(0), lengths, room)
        if value <= 1 + 1e-7:
            break
        step = inverse @ new
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = new
    times = np.floor(used + 1e-6).astype(np.int64)
    left = need.astype(np.int64) - patterns @ times
    while (left < 0).any():  # rounding errors only: take back a pattern that covers too much
        over = int(np.flatnonzero(left < 0)[0])
        back = int(np.flatnonzero((patterns[over] > 0) & (times > 0))[0])
        times[back] -= 1
        left += patterns[:, back]
    out = [({int(k): int(n) for k, n in zip(lengths, p) if n}, int(t)) for p, t in zip(patterns.T, times) if t]
    open_: list[list] = []
    for k, n in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            at = next((s for s in open_ if s[0] >= k), None)
            if at is None:
                open_.append(at := [room, {}])
            at[0] -= k
            at[1][k] = at[1].get(k, 0) + 1
    return out + [(s[1], 1) for s in open_]


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, sequence: int = SEQUENCE) -> DataFrame:
    """Full sequences and one rest of each document's ids followed by ``end_id``."""
    shipped = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from aqar.llm.encoding import encoder_of
        encoder = encoder_of(shipped.value)
        for b in batches:
            rows = []
            for d, text in zip(b["doc_id"], b["text"]):
                ids = encoder.ids(text) + end
                rows += [(d, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)
                         for at in range(0, len(ids), 4 * sequence) for part in (ids[at:at + 4 * sequence],)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return with_missing_ids(with_whole_ids(docs.select("doc_id", "text")).mapInPandas(cut, PIECES))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset in the sequence.

    ``sequence`` is a multiple of ``step``. A NULL or empty text is the end mark alone. Rows that share a doc_id are
    packed each on its own. Other columns are not read.
    """
    grade = F.ceil(F.col("length") / step).cast("int")
    pieces = stored(cut_pieces(docs, tokenizer_file, end_id, sequence).withColumn("grade", grade), "pieces")
    ranked = number_rows(pieces, ["grade", "doc_id", "start"], rank="rank")
    ranked = stored(ranked, "ranked-pieces")
    demand = {r["grade"]: r["count"] for r in ranked.groupBy("grade").count().collect()}  # sequence / step rows at most
    before = dict(zip(sorted(demand), np.cumsum([1] + [demand[g] for g in sorted(demand)]).tolist()))
    slots, first = [], 0
    for pattern, times in cutting_patterns(demand, sequence // step):
        for g, n in pattern.items():
            slots.append((g, before[g], before[g] + n * times, n, first))
            before[g] += n * times
        first += times
    table = docs.sparkSession.createDataFrame(slots, "grade int, low long, high long, share long, first long")
    own = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.join(F.broadcast(table), "grade").filter(own).withColumn(  # a few thousand slots, whatever the input
        "sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("share")))
    order = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
