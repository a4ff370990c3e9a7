"""Mixing domains to target weights with soft membership.

A classifier fitted on a labelled table gives each document a probability for each
domain; a text in two languages counts for both. Every document has a rate, how often
it is taken. The rates start at 1 and follow the gradient of the squared misfit between
the domains' expected tokens and their targets, held within limits after each step.

A step is one sum over all documents. The gradient of a document's rate depends only on
its probabilities and on one number for each domain, so the rates never need storing:
each pass works them out anew from the few numbers of the steps before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqar.llm.texthash import LOWER, Chunk, chunks
from aqar.session import stored

SAMPLE_DOCUMENTS = 4000  # labelled documents that the classifier is fitted on, at most
PAIRS = 1024  # hashed pairs of neighbouring bytes
PASSES = 40  # over the documents at most; without limits in the way, one step meets the targets
LEAST_GAIN = 0.0001  # of the squared misfit; the fit ends with a step that gains less
MOST = 4.0  # times that a document is taken


def pair_profiles(chunk: Chunk) -> np.ndarray:
    """Square roots of the shares of neighbouring byte pairs of each text."""
    data = LOWER[chunk.data].astype(np.int64)
    text = np.repeat(np.arange(len(chunk.start)), chunk.end - chunk.start + 1)[1:]
    pair = (data[:-1] * 31 + data[1:]) % PAIRS
    counts = np.bincount(text * PAIRS + pair, minlength=len(chunk.start) * PAIRS).reshape(-1, PAIRS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


@dataclass
class DomainModel:
    """Softmax weights of each domain, the last row being constants."""

    domains: list[str]
    weights: np.ndarray

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        z = profiles @ self.weights[:-1] + self.weights[-1]
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def fit_domains(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, among: DataFrame | None = None) -> DomainModel:
    """Fit on at most ``sample`` rows of ``labelled`` (doc_id, text, domain), drawn by a hash; NULLs take no part.

    With ``among``, only rows whose doc_id it has are drawn; no text is shuffled for that.
    """
    known = labelled.filter("doc_id is not null and domain is not null and text is not null")
    ids = known.select("doc_id")
    ids = ids if among is None else ids.join(among, "doc_id", "left_semi")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()

    @F.pandas_udf("array<float>")
    def profile(text: pd.Series) -> pd.Series:  # here, so that no whole text leaves the executors
        return pd.Series([row for _, _, c in chunks(text) for row in pair_profiles(c).astype(np.float32)], dtype="object")

    rows = (known.select("doc_id", "text", "domain").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "domain", F.xxhash64("text").alias("name"), profile("text").alias("x")).toPandas()
            .sort_values(["doc_id", "domain", "name"]))  # sorted here, as Spark's sort would work out the profiles twice
    domains = sorted(rows["domain"].unique())
    if not domains:
        return DomainModel([], np.zeros((PAIRS + 1, 0)))
    x = np.vstack(rows["x"]).astype(float)
    x = np.hstack([x, np.ones((len(x), 1))])
    y = (rows["domain"].to_numpy()[:, None] == np.array(domains)).astype(float)
    w = np.zeros((x.shape[1], len(domains)))
    for _ in range(300):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        w -= 10 * (x.T @ (p / p.sum(1, keepdims=True) - y) / len(x) + 1e-5 * w)
    return DomainModel(domains, w)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def rate_after(steps: list[np.ndarray], least: float, most: float) -> Column:
    """The rate of a document with the probabilities ``p`` after these steps, each a pull for every domain."""
    pulls = F.array(*[F.array(*map(F.lit, map(float, u))) for u in steps]).cast("array<array<double>>")
    return F.aggregate(pulls, F.lit(1.0), lambda r, u: F.greatest(F.least(r + _dot(F.col("p"), u), F.lit(float(most))), F.lit(float(least))))


def fit_rates(known: DataFrame, shared: np.ndarray, target: np.ndarray, least: float, most: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Steps of projected gradient towards ``target`` tokens for each domain, and the tokens that they reach.

    ``known`` has n_tokens and p. ``shared``, the tokens times both probabilities for each pair of domains, scales the
    misfit so that a step of length 1 never overshoots.
    """
    k, steps = len(target), []
    scale = np.linalg.pinv(shared, rcond=1e-6, hermitian=True)
    reached = shared.sum(1)
    misfit = (target - reached) @ scale @ (target - reached)
    enough = 1e-12 * max(reached.sum(), 1.0)  # a millionth of the tokens
    while misfit > enough and len(steps) < PASSES:
        steps.append(scale @ (target - reached))
        taken = F.col("n_tokens") * rate_after(steps, least, most)
        sums = known.select("p", taken.alias("taken")).agg(*[F.sum(F.col("taken") * F.col("p")[d]) for d in range(k)]).first()
        now = np.array([x or 0.0 for x in sums])
        after = (target - now) @ scale @ (target - now)
        if after >= misfit:
            steps.pop()
            break
        reached, misfit, before = now, after, misfit
        if after > (1 - LEAST_GAIN) * before:
            break
    return steps, reached


def _rated(docs: DataFrame, columns: list[str], model: DomainModel, weights: dict[str, float], tokenizer_file: str,
           least: float, most: float) -> DataFrame:
    """For each row of ``docs``: ``row`` with these columns, and the other columns of ``document_rates``."""
    spark, k = docs.sparkSession, len(model.domains)
    shipped = spark.sparkContext.broadcast((model, Path(tokenizer_file).read_text(encoding="utf-8")))

    @F.pandas_udf("n_tokens long, p array<double>")
    def profile(text: pd.Series) -> pd.DataFrame:
        from aqar.llm.encoding import encoder_of
        domains, layout = shipped.value
        encoder, p = encoder_of(layout), []
        for _, _, chunk in chunks(text):
            x = pair_profiles(chunk)
            p += list(domains.probabilities(x)) if k else [np.zeros(0)] * len(x)
        tokens = [len(encoder.ids(t)) // 4 for t in text]
        return pd.DataFrame({"n_tokens": pd.Series(tokens, dtype="int64"), "p": pd.Series(p, dtype="object")})

    known = stored(docs.select(F.struct(*columns).alias("row"), profile("text").alias("of")), "domains").select("row", "of.*")

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for b in batches:
            if len(b):
                p = np.stack(b["p"])
                total += (p * b["n_tokens"].to_numpy()[:, None]).T @ p
        i, j = np.indices((k, k))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "tokens": total.ravel()})

    shared = np.zeros((k, k))
    sums = known.filter("n_tokens > 0").select("n_tokens", "p").mapInPandas(add, "i int, j int, tokens double")
    for i, j, tokens in sums.groupBy("i", "j").agg(F.sum("tokens")).collect():
        shared[i, j] = tokens
    there = shared.sum(1)
    share = np.array([max(weights.get(d, 0.0), 0.0) for d in model.domains])
    listed = np.array([d in weights for d in model.domains], bool) & (share.sum() > 0)
    share = share / (share.sum() or 1)
    wanted = share > 0
    total = max(there[listed].sum(), least * (there[wanted] / share[wanted]).max(initial=0))
    steps, reached = fit_rates(known, shared, np.where(listed, share * total, there), least, most) if k else ([], there)
    reached = reached / (reached[listed].sum() or 1)

    def of_domain(values: list, kind: str) -> Column:
        """The value of the likeliest domain; NULL for a text without tokens."""
        value = F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.array_position("p", F.array_max("p")).cast("int") - 1)
        return F.when(F.col("n_tokens") > 0, value)

    def if_listed(values: np.ndarray) -> list:
        return [float(np.round(x, 6)) if there_is else None for x, there_is in zip(values, listed)]

    rate = F.round(rate_after(steps, least, most), 6)
    chance = F.pmod(F.xxhash64("row.doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return (known.withColumn("rate", F.when((F.col("n_tokens") > 0) & F.lit(k > 0), rate).otherwise(1.0))
            .select("row", "n_tokens", of_domain(model.domains, "string").alias("domain"), "rate",
                    (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"),
                    of_domain(if_listed(share), "double").alias("wanted_share"),
                    of_domain(if_listed(reached), "double").alias("reached_share")))


def document_rates(docs: DataFrame, model: DomainModel, weights: dict[str, float], tokenizer_file: str, least: float = 0.0,
                   most: float = MOST) -> DataFrame:
    """For each row of ``docs``: doc_id, n_tokens, domain (the likeliest), rate, copies, wanted_share and reached_share.

    ``weights`` are the target shares of tokens of the domains they list; others keep their tokens. Rates lie between
    ``least`` and ``most``. The listed domains keep their total of tokens, or get a larger one where ``least`` needs it.
    ``copies`` is the rate rounded up or down by a hash of doc_id, so that it has the rate as its mean. A text without
    tokens, or NULL, has rate 1 and NULL domain; rows with equal or missing ids each get their own row. The last two
    columns are the domain's target and expected shares of the listed domains' tokens: they differ where the limits of the
    rates put the target out of reach.
    """
    return _rated(docs, ["doc_id"], model, weights, tokenizer_file, least, most).select("row.doc_id", "*").drop("row")


def mix_documents(docs: DataFrame, model: DomainModel, weights: dict[str, float], tokenizer_file: str) -> DataFrame:
    """Each row of ``docs`` once, and again as often as its domains need to reach their target shares."""
    rated = _rated(docs, docs.columns, model, weights, tokenizer_file, least=1.0, most=MOST)
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
