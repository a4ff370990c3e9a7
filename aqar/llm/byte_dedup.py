"""Byte strings that repeat across documents, found by merging Burrows-Wheeler transforms.

Two equal strings of 50 bytes have the same 20 bytes of smallest hash in them. That
hash marks the string, so strings can only be equal within one mark, and only marks
of several documents matter. What a document has under a mark is a piece; equal pieces
are one, by their hash, and its bytes are cut out of one document. The pieces of some marks meet in one task, as shards that each
have their own transform. Merging starts with the shards one after another and
refines their interleaving: each round puts every row into the place of the suffix
two bytes longer, so after 25 rounds the order is that of the first 50 bytes, and no
suffix is ever compared or sorted again. Rows between which no round saw a
difference share 50 bytes: an interval of repeats, which goes to its smallest
document. Marks with too many different pieces are divided by further marks first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqar.llm.repeats import distinct_by_text, shared_marks
from aqar.llm.texthash import U, Chunk, chunks, mix, stretch, stretches, with_missing_ids, with_whole_ids
from aqar.session import stored, stored_within

WINDOW = 50
GRAM = 20
SHARD_BYTES = 1 << 16
GROUP_BYTES = 1 << 20
MARK_PIECES = 20_000  # different pieces of one mark that may meet in a task
DIVISIONS = 3
END = 255  # no byte of UTF-8
PIECES = "mark long, doc_id long, start long, size long, id long"
CUT = "mark long, id long, start long, last long, doc_id long, piece binary"


def window_marks(chunk: Chunk, sums: np.ndarray, division: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text and mark of every window of the chunk. The last division's mark is the hash of the whole window."""
    n = len(chunk.data)
    text = np.repeat(np.arange(len(chunk.start)), chunk.end - chunk.start + 1)
    place = np.arange(max(0, n - WINDOW))
    place = place[place + WINDOW <= chunk.end[text[:len(place)]]]
    if division == DIVISIONS:
        return place, text[place], stretch(sums, place, place + WINDOW)
    least = mix(stretches(sums, GRAM) + U(division))
    span = 1
    while span * 2 <= WINDOW - GRAM + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = WINDOW - GRAM + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return place, text[place], least[place]


def _marks(chunk: Chunk) -> list[np.ndarray]:
    _, text, mark = window_marks(chunk, chunk.sums())
    return distinct_by_text(mark, text, len(chunk.start))


def _pieces(chunk: Chunk, sums: np.ndarray, place, text, mark) -> pd.DataFrame:
    """Every stretch of neighbouring windows with one mark: its mark, text, start in the text, size and hash (``id``)."""
    new = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (place[1:] != place[:-1] + 1))[:len(mark)])
    begin, end, text = place[new], place[np.append(new[1:], len(place))[:len(new)] - 1] + WINDOW, text[new]
    return pd.DataFrame({"mark": mark[new].view(np.int64), "text": text, "start": begin - chunk.start[text],
                         "size": end - begin, "id": stretch(sums, begin, end).view(np.int64)})


def _shared_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for i, j, chunk in chunks(b["text"]):
            sums = chunk.sums()
            place, text, mark = window_marks(chunk, sums)
            cut = np.searchsorted(text, np.arange(j - i + 1))
            keep = np.concatenate([np.isin(mark[x:y], np.asarray(m, np.int64).view(U))
                                   for x, y, m in zip(cut[:-1], cut[1:], b["marks"].iloc[i:j])])
            out = _pieces(chunk, sums, place[keep], text[keep], mark[keep])
            yield out.assign(doc_id=b["doc_id"].to_numpy()[i:j][out["text"]])[["mark", "doc_id", "start", "size", "id"]]


def _divide(division: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i, j, chunk in chunks(b["piece"]):
                sums = chunk.sums()
                out = _pieces(chunk, sums, *window_marks(chunk, sums, division))
                old = b.iloc[i:j].iloc[out["text"]]
                yield pd.DataFrame({"mark": out["mark"] ^ old["mark"].to_numpy(), "doc_id": old["doc_id"].to_numpy(),
                                    "start": out["start"] + old["start"].to_numpy(), "size": out["size"], "id": out["id"]})
    return cut


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for i, j, chunk in chunks(b["text"]):
            part, sums, data = b.iloc[i:j], chunk.sums(), chunk.data.tobytes()
            text = np.repeat(np.arange(j - i), part["start"].map(len))
            rows = pd.DataFrame({c: np.concatenate(part[c].tolist()) for c in ("mark", "id", "start", "last", "size")})
            begin = chunk.start[text] + rows["start"].to_numpy()
            end = np.minimum(begin + rows["size"].to_numpy(), chunk.end[text])
            begin = np.minimum(begin, end)
            # Another row with this doc_id may have another text.
            right = stretch(sums, begin, end).view(np.int64) == rows["id"].to_numpy()
            rows = rows[right].drop(columns="size").assign(doc_id=part["doc_id"].to_numpy()[text[right]])
            yield rows.assign(piece=[data[x:y] for x, y in zip(begin[right].tolist(), end[right].tolist())])


def _with_bytes(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Pieces (mark, id, doc_id, start, size, last) with their bytes from the texts, as CUT."""
    parts = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "id", "start", "last", "size")).alias("parts"))
    columns = [F.col(f"parts.{c}").alias(c) for c in ("mark", "id", "start", "last", "size")]
    return docs.select("doc_id", "text").join(parts, "doc_id").select("doc_id", "text", *columns).mapInPandas(_cut, CUT)


def transform(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of some pieces, each with an end sign, and where each row's suffix starts."""
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    n = len(data)
    key = np.zeros(n, np.int64)  # the first seven bytes, then twice as many in each round
    for k in range(7):
        key[:n - k] |= data[k:].astype(np.int64) << (8 * (6 - k))
    order = np.argsort(key)
    key = key[order]
    at, rank, span = np.arange(n), np.zeros(n, np.int64), 7
    while True:
        new = np.append(True, key[1:] != key[:-1])
        first = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]  # of the rows that are the same so far
        rank[order[at]] = first + 1
        tied = ~(new & np.append(new[1:], True))
        at = at[tied]
        if not len(at):
            return data[order - 1], order
        later = order[at] + span
        key = first[tied] * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)], 0)
        to = np.argsort(key)
        order[at], key = order[at][to], key[to]
        span *= 2


def interleave(transforms: list[np.ndarray], depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms: the rows that share their first ``depth`` bytes with another, in order, and their intervals.

    Rows are numbered through all transforms and intervals from 0. A row that differs from all others after some
    bytes leaves the merge there: whatever stands before these bytes, the longer suffix differs too.
    """
    joined = np.concatenate(transforms)
    longer, first = np.empty(len(joined), np.int32), 0  # the row of the suffix one byte longer, in the same shard
    for t in transforms:
        longer[first + np.argsort(t, kind="stable")] = np.arange(first, first + len(t))
        first += len(t)
    row, interval = np.arange(len(joined), dtype=np.int32), np.zeros(len(joined), np.int32)
    two = joined[longer].astype(np.uint16) << 8 | joined, longer[longer]
    for before, further in [(joined, longer)] * (depth % 2) + [two] * (depth // 2):
        text = before[row]
        to = np.argsort(text, kind="stable")
        row, text, old = further[row[to]], text[to], interval[to]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (text[1:] != text[:-1]) | (old[1:] != old[:-1])
        shared = ~(new[:-1] & new[1:])
        row, interval = row[shared], np.cumsum(new[:-1][shared], dtype=np.int32) - 1
    return row, interval


def first_documents(group: pd.DataFrame) -> pd.DataFrame:
    """For the windows low to high - 1 of each piece, the smallest document that has them, where that isn't its last."""
    group = group.drop_duplicates(["mark", "id"]).sort_values(["mark", "id"])
    shards, part, size = [], [], 0
    for k, p in enumerate(group["piece"]):
        part.append(k)
        size += len(p)
        if size >= SHARD_BYTES:
            shards.append(part)
            part, size = [], 0
    shards += [part] if part else []
    pieces, first, last = group["piece"].tolist(), group["first"].to_numpy(), group["last"].to_numpy()
    made = [transform([pieces[k] for k in s]) for s in shards]
    row, interval = interleave([t for t, _ in made])
    size = np.array([len(p) for p in pieces])
    starts = np.cumsum(size + 1) - size - 1
    offset = np.cumsum([0] + [len(t) for t, _ in made[:-1]])
    place = np.concatenate([o + at for o, (_, at) in zip(offset, made)])[row]
    owner = np.repeat(np.arange(len(pieces)), size + 1)
    least = first[owner]
    if len(place):
        begins = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
        least[place] = np.minimum.reduceat(least[place], begins)[interval]
    at = np.arange(len(owner))
    window = at - starts[owner] <= size[owner] - WINDOW
    at, owner, least = at[window], owner[window], least[window]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])))
    end = at[np.append(new[1:], len(at)) - 1] + 1
    own = owner[new]
    out = pd.DataFrame({"mark": group["mark"].to_numpy()[own], "id": group["id"].to_numpy()[own],
                        "low": at[new] - starts[own], "high": end - starts[own], "first": least[new]})
    return out[least[new] < last[own]]


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for d, text, spans in zip(b["doc_id"], b["text"], b["spans"]):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for s in spans if spans is not None else ():
                edge[s["low"]] += 1
                edge[s["high"]] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            begins = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
            rows.append((d, len(data), int(gone.sum()), begins, data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def _repeated_spans(docs: DataFrame, found: DataFrame, alike: DataFrame, marks: DataFrame, step: Callable) -> DataFrame:
    """Stretches (``span``) of documents under the given marks that stand in a smaller document too."""
    pieces = alike.join(marks.select("mark", "n"), "mark")
    several = pieces.filter("n > 1")
    groups = 1 + (several.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES
    merged = (_with_bytes(docs, several.withColumnRenamed("first", "doc_id")).withColumnRenamed("doc_id", "first")
              .groupBy(F.pmod(F.xxhash64("mark"), F.lit(groups)))
              .applyInPandas(first_documents, "mark long, id long, low long, high long, first long"))
    alone = pieces.filter("n = 1 and first < last").select(
        "mark", "id", F.lit(0).cast("long").alias("low"), (F.col("size") - WINDOW + 1).cast("long").alias("high"), "first")
    repeats = step(merged.unionAll(alone), "repeats")
    return stored(found.select("mark", "id", "doc_id", "start").join(repeats, ["mark", "id"]).filter("doc_id > first").select(
        "doc_id", F.struct((F.col("start") + F.col("low")).alias("low"),
                           (F.col("start") + F.col("high") + WINDOW - 1).alias("high")).alias("span")), "repeated-spans")


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept_bytes.

    A byte of the UTF-8 text goes when a string of 50 bytes covers it that also starts in a document with a smaller
    doc_id. All strings are judged on the input and lie within one document. NULL is an empty text. Rows without
    doc_id keep all; rows that share a doc_id should have one text. Other columns are not read.
    """
    with ExitStack() as steps:
        def step(rows: DataFrame, name: str) -> DataFrame:
            return steps.enter_context(stored_within(rows, name))

        with shared_marks(docs, _marks) as texts:
            found = step(texts.mapInPandas(_shared_pieces, PIECES), "pieces")
        spans = []
        for division in range(1, DIVISIONS + 2):
            alike = step(found.groupBy("mark", "id").agg(
                F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                F.min_by("start", "doc_id").alias("start"), F.max("size").alias("size")), "different-pieces")
            marks = step(alike.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("f"),
                                                   F.max("last").alias("l")).filter("f < l"), "piece-marks")
            large = marks.filter(F.col("n") > MARK_PIECES).select("mark")
            if division > DIVISIONS or large.isEmpty():
                spans.append(_repeated_spans(docs, found, alike, marks, step))
                break
            spans.append(_repeated_spans(docs, found, alike, marks.filter(F.col("n") <= MARK_PIECES), step))
            crowded = found.join(large, "mark", "left_semi").withColumn("last", F.col("doc_id"))
            found = step(_with_bytes(docs, crowded).mapInPandas(_divide(division), PIECES), "pieces")
    spans = reduce(DataFrame.unionAll, spans)
    gone = spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    return with_missing_ids(with_whole_ids(docs.select("doc_id", "text").join(gone, "doc_id", "left")).mapInPandas(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"))
