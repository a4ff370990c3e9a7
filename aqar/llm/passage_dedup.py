"""Long passages that repeat across documents, found by recompression.

A document is a sequence of word names. Each round first names every run of one
symbol, then every pair of neighbours of which the first falls on the left side and
the second on the right; sides and names are hashes, so all documents name alike
without asking one another. Equal stretches so get the same symbols except near
their ends, and symbols grow with each round. A window of 50 words is marked by the
first symbols that its own words decide at the highest level it reaches. Windows
whose mark another document has too are then verified by the hash of all their
words, and the smallest document of each hash keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqar.llm.repeats import distinct_by_text, shared_marks
from aqar.llm.texthash import U, Chunk, chunks, mix, stretch, windows, with_missing_ids, with_whole_ids
from aqar.session import stored

WINDOW = 50
RUN, PAIR = U(0x9FB21C651E98DF25), U(0xE7037ED1A0B428DB)


def window_marks(names: np.ndarray, text: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Start (in words) and mark of every window; ``text`` says whose each word is."""
    start = np.arange(max(0, len(names) - size + 1))
    start = start[text[start] == text[start + size - 1]]
    low, high = start.copy(), start + size  # the symbols that the window decides, at the present level
    mark = mix(names[low] + PAIR * names[low + 1])
    live = np.arange(len(start))
    sym, level = names, 0
    while len(live):
        level += 1
        new = np.append(True, (sym[1:] != sym[:-1]) | (text[1:] != text[:-1]))
        run, first = np.cumsum(new) - 1, np.flatnonzero(new)
        count = np.diff(np.append(first, len(sym))).astype(U)
        sym, text = np.where(count > 1, mix(sym[first] + RUN * count), sym[first]), text[first]
        left = (mix(sym + U(level)) & U(1)).astype(bool)
        second = np.append(False, left[:-1] & ~left[1:] & (text[1:] == text[:-1]))
        head = np.flatnonzero(~second)
        paired = np.append(second[1:], False)[head]
        # The first and last run may go on outside; the next symbol may pair with one outside.
        a, b = run[low] + 1, run[high - 1]
        a += ~left[np.minimum(a, len(sym) - 1)]
        b -= left[np.maximum(b - 1, 0)]
        kept = a < b
        live, a, b = live[kept], a[kept], b[kept]
        to = np.cumsum(~second) - 1
        low, high = to[a], to[b - 1] + 1
        sym = np.where(paired, mix(sym[head] + PAIR * mix(sym[np.minimum(head + 1, len(sym) - 1)])), sym[head])
        text = text[head]
        mark[live] = mix(sym[low] + U(level))
    return start, mark


def _parsed(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    begin, end, first = chunk.words()
    return stretch(chunk.sums(), begin, end), np.repeat(np.arange(len(first) - 1), np.diff(first)), begin, end, first


def _marks(chunk: Chunk) -> list[np.ndarray]:
    names, text, *_ = _parsed(chunk)
    start, mark = window_marks(names, text)
    return distinct_by_text(mark, text[start], len(chunk.start))


def _shared_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for i, j, chunk in chunks(b["text"]):
            names, text, *_ = _parsed(chunk)
            start, mark = window_marks(names, text)
            cut = np.searchsorted(text[start], np.arange(j - i + 1))
            keep = np.concatenate([np.isin(mark[x:y], np.asarray(m, np.int64).view(U))
                                   for x, y, m in zip(cut[:-1], cut[1:], b["marks"].iloc[i:j])])
            hashes = windows(names, WINDOW)[start[keep]]
            yield pd.DataFrame({"doc_id": b["doc_id"].iloc[i:j].to_numpy(),
                                "windows": distinct_by_text(hashes, text[start[keep]], j - i)})


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for i, j, chunk in chunks(b["text"]):
            names, _, begin, end, first = _parsed(chunk)
            hashes, data, rows = windows(names, WINDOW), chunk.data.tobytes(), []
            for k, (x, y, gone) in enumerate(zip(first[:-1], first[1:], b["windows"].iloc[i:j])):
                keep = np.ones(y - x, bool)
                if gone is not None and y - x >= WINDOW:
                    hit = np.isin(hashes[x:y - WINDOW + 1], np.asarray(gone, np.int64).view(U))
                    edge = np.zeros(y - x + 1, np.int64)
                    edge[:len(hit)] += hit
                    edge[WINDOW:WINDOW + len(hit)] -= hit
                    keep = np.cumsum(edge[:-1]) == 0
                text = b" ".join([data[p:q] for p, q in zip(begin[x:y][keep].tolist(), end[x:y][keep].tolist())])
                rows.append((y - x, int((~keep).sum()), text.decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
            out.insert(0, "doc_id", b["doc_id"].iloc[i:j].to_numpy())
            yield out


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_removed and kept_text (the other words, joined by one space).

    A word goes when a window of 50 words of its document covers it whose words also stand in a document with a
    smaller doc_id. All windows are judged on the input. NULL is a text without words. Rows without doc_id keep all
    their words and take none from others; rows that share a doc_id take none from each other. Windows are told
    apart by 64-bit hashes. Other columns are not read.
    """
    with shared_marks(docs, _marks) as texts:
        found = stored(texts.mapInPandas(_shared_windows, "doc_id long, windows array<long>"), "windows")
    each = found.select("doc_id", F.explode("windows").alias("window"))
    first = stored(each.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").select("window", "first"), "first-windows")
    gone = each.join(first, "window").filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    return with_missing_ids(with_whole_ids(docs.select("doc_id", "text").join(gone, "doc_id", "left")).mapInPandas(
        _kept, "doc_id long, n_words long, n_removed long, kept_text string"))
