"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is how much likelier its character triples,
words and word pairs are in good documents than in bad ones, how often it repeats a
word, and the same of the lines beside it; neighbouring lines tend to agree. The
forward-backward marginals of the lines, weighted by their length, make the
document's share of good text, which a logistic curve turns into a score.

Only whole documents carry labels. A first fit gives every line its document's
label; in documents that it finds bad, lines that look good alone are then taken as
good for the final fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqar.llm.texthash import Chunk, chunks, mix, stretch, with_missing_ids, with_whole_ids
from aqar.session import stored

SAMPLE_DOCUMENTS = 8000  # labelled documents that the model is fitted on, at most
STEPS = 150
LINE_FEED = 10
SAMPLE_PARTS = 8  # tasks over the sample


BUCKET_BITS = 13  # hashed names of character triples, words and word pairs
BUCKETS = 1 << BUCKET_BITS
TABLES = 3
WIDTH = TABLES + 3


@dataclass
class Lines:
    """The lines with words of a chunk: bytes from ``a`` to ``b``, first word, number of words, and lines of each text."""

    a: np.ndarray
    b: np.ndarray
    first: np.ndarray
    words: np.ndarray
    of_text: np.ndarray
    grams: list[np.ndarray]  # buckets of the triple that starts at each byte, of each word, and of each word with the next
    repeated: np.ndarray  # words that equal the one before them in the line
    starts: np.ndarray  # words that start a line


def split_lines(chunk: Chunk) -> Lines:
    begin, end, _ = chunk.words()
    line = np.searchsorted(np.flatnonzero(chunk.data == LINE_FEED), begin)  # of each word
    new = np.append(True, line[1:] != line[:-1])[:len(begin)]
    first = np.flatnonzero(new)
    a, b = begin[first], end[np.append(first[1:], len(begin))[:len(first)] - 1]
    names = stretch(chunk.sums(), begin, end)
    d = np.append(chunk.data, [0, 0]).astype(np.uint32)
    triples = ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    top = np.uint64(64 - BUCKET_BITS)
    pairs = mix(names * np.uint64(3) + np.append(names[1:], names[:1]))
    return Lines(a, b, first, np.diff(np.append(first, len(begin))), np.bincount(np.searchsorted(chunk.end, a), minlength=len(chunk.start)),
                 [triples.astype(np.int64), (names >> top).astype(np.int64), (pairs >> top).astype(np.int64)],
                 np.append(False, names[1:] == names[:-1])[:len(begin)] & ~new, new)


def line_features(chunk: Chunk, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line with words, and how many such lines each text has."""
    at = split_lines(chunk)
    if not len(at.a):
        return np.zeros((0, WIDTH), np.float32), np.zeros(0), at.of_text
    length = (at.b - at.a).astype(float)
    upto = np.append(0, np.cumsum(tables[0][at.grams[0]]))
    triples = (upto[np.maximum(at.b - 2, at.a)] - upto[at.a]) / np.maximum(length - 2, 1)
    words = np.add.reduceat(tables[1][at.grams[1]], at.first) / at.words
    inner = np.append(~at.starts[1:], False)  # words with a next one in their line
    pairs = np.add.reduceat(tables[2][at.grams[2]] * inner, at.first) / np.maximum(at.words - 1, 1)
    repeated = np.tanh(5 * np.add.reduceat(at.repeated.astype(float), at.first) / at.words)
    x = np.stack([triples, words, pairs, repeated, np.log1p(at.words) / 6, np.minimum(length / at.words / 12, 3)], 1)
    return x.astype(np.float32), length, at.of_text


def gram_shares(chunk: Chunk) -> np.ndarray:
    """For each kind of gram, the sum over the chunk's texts of every bucket's share of the text, in percent."""
    at, out = split_lines(chunk), np.zeros((TABLES, BUCKETS))
    text = np.repeat(np.arange(len(chunk.start)), chunk.end - chunk.start + 1)
    word = np.repeat(np.repeat(np.arange(len(chunk.start)), at.of_text), at.words)
    for k, owner in enumerate((text, word, word)):
        size = np.bincount(owner, minlength=len(chunk.start))
        out[k] = np.bincount(at.grams[k], 100 / size[owner], BUCKETS)
    return out


def log_odds(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in good text than in bad text; near 0 for rare ones."""
    seen = good + bad
    a, b = ((x + 0.5) / (x.sum(1, keepdims=True) + 0.5 * BUCKETS) for x in (good, bad))
    return np.log(a / b) * seen / (seen + 2)


def with_neighbours(x: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """A line's features, those of the lines before and after it in its text, and a constant."""
    owner = np.repeat(np.arange(len(lines)), lines)
    same = (owner[1:] == owner[:-1])[:, None]
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1] * same, x[1:] * same
    return np.hstack([x, before, after, np.ones((len(x), 1), x.dtype)])


def marginals(evidence: np.ndarray, lines: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """P(line is good) and P(line agrees with the next one), by forward-backward over all chains at once."""
    lines = lines[lines > 0]
    order = np.argsort(-lines, kind="stable")
    start = (np.cumsum(lines) - lines)[order]
    active = np.searchsorted(-lines[order], -np.arange(1, lines.max(initial=0) + 1), "right")  # chains with a line t
    good = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    stay = 1 / (1 + np.exp(-agree))
    fore, back = np.empty(len(good)), np.full(len(good), 0.5)
    both = np.ones(len(good))
    for t, n in enumerate(active):
        at = start[:n] + t
        p = fore[at - 1] * (2 * stay - 1) + 1 - stay if t else np.full(n, 0.5)
        g = p * good[at]
        fore[at] = g / (g + (1 - p) * (1 - good[at]))
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        g, b = good[at] * back[at], (1 - good[at]) * (1 - back[at])
        g = g / (g + b)
        f = fore[at - 1]
        same = stay * (f * g + (1 - f) * (1 - g))
        both[at - 1] = same / (same + (1 - stay) * (f * (1 - g) + (1 - f) * g))
        back[at - 1] = g * (2 * stay - 1) + 1 - stay
    g = fore * back
    return g / (g + (1 - fore) * (1 - back)), both


def _adam(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = STEPS, rate: float = 0.15) -> np.ndarray:
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w


@dataclass
class LineModel:
    """Log odds of the grams, weights of the evidence, how strongly neighbours agree, the curve, and the score without lines."""

    tables: np.ndarray
    weights: np.ndarray
    agree: float
    slope: float
    shift: float
    empty: float

    def share(self, x: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Share of good text of each text; NaN without lines."""
        p, _ = marginals(with_neighbours(x, lines) @ self.weights, lines, self.agree)
        owner = np.repeat(np.arange(len(lines)), lines)
        with np.errstate(invalid="ignore"):
            return np.bincount(owner, p * length, len(lines)) / np.bincount(owner, length, len(lines))

    def scores(self, texts) -> np.ndarray:
        """A score from 0 to 1 for each text, higher for better ones."""
        out = [np.zeros(0)]
        for _, _, chunk in chunks(texts):
            share = self.share(*line_features(chunk, self.tables))
            out.append(np.where(np.isnan(share), self.empty, 1 / (1 + np.exp(-(self.slope * share + self.shift)))))
        return np.concatenate(out)


def fit(x: np.ndarray, length: np.ndarray, lines: np.ndarray, labels: np.ndarray, tables: np.ndarray) -> LineModel:
    """Fit on the lines of whole labelled texts (1 good, 0 bad), as ``line_features`` gives them."""
    base = float(labels.mean()) if len(labels) else 0.5
    if not len(x):
        return LineModel(tables, np.zeros(3 * WIDTH + 1), 0.0, 0.0, float(np.log((base + 0.01) / (1.01 - base))), base)
    wide, n = with_neighbours(x, lines), len(x)
    target = np.repeat(labels.astype(float), lines)

    def alone(w):
        return wide.T @ (1 / (1 + np.exp(-np.clip(wide @ w, -30, 30))) - target) / n + 1e-4 * w

    first = LineModel(tables, _adam(alone, wide.shape[1]), 0.0, 0.0, 0.0, base)
    p, _ = marginals(wide @ first.weights, lines, 0.0)
    target = np.where(np.repeat(np.nan_to_num(first.share(x, length, lines), nan=1.0) < 0.5, lines) & (target == 0), p > 0.5, target)
    owner = np.repeat(np.arange(len(lines)), lines)
    linked = np.append(owner[1:] == owner[:-1], False)
    agrees = np.append(target[1:] == target[:-1], False)

    def chained(w):
        p, both = marginals(wide @ w[:-1], lines, w[-1])
        return np.append(wide.T @ (p - target), ((both - agrees) * linked).sum()) / n + 1e-4 * w

    w = _adam(chained, wide.shape[1] + 1)
    model = LineModel(tables, w[:-1], float(w[-1]), 0.0, 0.0, base)
    share = model.share(x, length, lines)
    known = ~np.isnan(share)
    s = np.stack([share[known], np.ones(known.sum())], 1)

    def curve(w):
        return s.T @ (1 / (1 + np.exp(-np.clip(s @ w, -30, 30))) - labels[known]) / len(s) + 1e-4 * w

    model.slope, model.shift = _adam(curve, 2, 400)
    return model


def fit_on_table(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit on at most ``sample`` documents, drawn by a hash of their ids, of those that ``labels`` (doc_id, quality) marks."""
    chosen = (labels.filter("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(F.xxhash64("doc_id").alias("row"), "text", "quality", half.alias("half")).repartition(SAMPLE_PARTS), "labelled")

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 2, TABLES, BUCKETS))
        for b in batches:
            for (h, q), part in b.groupby(["half", "quality"]):
                for _, _, c in chunks(part["text"]):
                    total[h, q] += gram_shares(c)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "share": total.ravel()[at]})

    total = np.zeros((2, 2, TABLES, BUCKETS))
    found = rows.mapInPandas(shares, "at int, share double").groupBy("at").agg(F.round(F.sum("share"), 6).alias("share")).toPandas()
    total.ravel()[found["at"]] = found["share"]
    # Each half is fitted with the odds of the other, so that no document is evidence for its own label.
    other = docs.sparkSession.sparkContext.broadcast([log_odds(total[1 - h, 1], total[1 - h, 0]) for h in (0, 1)])

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for h, part in b.groupby("half"):
                for i, j, c in chunks(part["text"]):
                    x, length, lines = line_features(c, other.value[h])
                    cut = np.cumsum(lines)[:-1]
                    yield pd.DataFrame({"row": part["row"].iloc[i:j].to_numpy(), "quality": part["quality"].iloc[i:j].to_numpy(),
                                        "x": [v.ravel() for v in np.split(x, cut)], "length": np.split(length, cut)})

    lines = rows.mapInPandas(features, "row long, quality int, x array<float>, length array<double>").toPandas()
    lines = lines.assign(n=lines["length"].map(len)).sort_values(["row", "n"], kind="stable")  # Spark's sort would work out the features twice
    tables = log_odds(total[:, 1].sum(0), total[:, 0].sum(0))
    if not len(lines):
        return fit(np.zeros((0, WIDTH)), np.zeros(0), np.zeros(0, int), np.zeros(0), tables)
    return fit(np.concatenate(lines["x"].tolist()).reshape(-1, WIDTH), np.concatenate(lines["length"].tolist()),
               lines["n"].to_numpy(), lines["quality"].to_numpy(float), tables)


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every row; a text without words, or NULL, gets the share of good labels."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": shipped.value.scores(b["text"])})

    return with_missing_ids(with_whole_ids(docs.select("doc_id", "text")).mapInPandas(score, "doc_id long, score double"))


def drop_bad_documents(docs: DataFrame, model: LineModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``; columns as they are."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shipped.value.scores(text))

    return docs.filter(score("text") >= least)
