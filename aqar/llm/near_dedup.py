"""Near duplicates by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Documents with the same
set are one entry from then on. In each of several independent trees, a node picks
a few minwise tokens at random and sends each entry to one child per picked token;
similar entries agree on most tokens and meet again, others part. Small nodes are
compared exhaustively on their tokens. In a large node all entries are first compared with a
few representatives. Those very close to one leave the node with it: whoever is
similar to them is close enough to the representative to be found there too. The
others branch on.

Entries that look alike form classes, and only these are compared on their full sets, each
sent once. In a class too large for one task, one entry is compared with all others, and
those that it has no link with are then compared with all in blocks.

A pair at the threshold that meets in no small node of six trees with two picks each has a
chance of less than 1 in a million after one branching, and of 80 in a million after
six. Links become components; what a comparison returns is a spanning forest of its
links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.llm.components import components
from aqar.llm.exact_dedup import numbered
from aqar.llm.texthash import U, Chunk, chunks, mix, stretch, windows, with_missing_ids, with_whole_ids
from aqar.session import stored, stored_within

SHINGLE = 5
SAME_OF_100 = 75  # links need 100 * intersection >= 75 * union
TOKENS = 64  # minwise tokens of an entry
TREES = 6
PICKS = 2  # tokens picked by a node
NODE_ENTRIES = 512
REPRESENTATIVES = 8
ALIKE = 32  # equal tokens at which entries of a small node may be linked: half of them, 4.6 deviations below the threshold
NEAR = 22  # the same for an entry and a representative
CLOSE = 48  # equal tokens with a representative at which an entry leaves the node
GROUP_ROWS = 20_000
CLASS_SHINGLES = 4_000_000  # of a class that one task compares
SEEDS = mix(np.arange(1, TOKENS + 1, dtype=U)) | U(1)
LINKS = "a long, b long"


def shingle_sets(chunk: Chunk) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle make one, no words none."""
    begin, end, first = chunk.words()
    names = stretch(chunk.sums(lower=True), begin, end)
    whole = windows(names, SHINGLE)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(whole[a:b - SHINGLE + 1]))
        else:
            out.append(mix(windows(names[a:b], b - a) + U(b - a)) if b > a else np.zeros(0, U))
    return out


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """A row of TOKENS minwise tokens, 32 bits each, for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), TOKENS), U)
    for i, seed in enumerate(SEEDS):
        h = joined * seed
        h ^= h >> U(31)
        out[:, i] = np.minimum.reduceat(h * U(0xC2B2AE3D27D4EB4F), starts)
    return mix(out).astype(np.uint32)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for i, j, chunk in chunks(b["text"]):
            sets = shingle_sets(chunk)
            full = [k for k, s in enumerate(sets) if len(s)]
            tokens = dict(zip(full, minwise_tokens([sets[k] for k in full]).view(np.int32))) if full else {}
            sums = [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s + U(1))))) if len(s) else (0, 0) for s in sets]
            yield pd.DataFrame({"doc_id": b["doc_id"].iloc[i:j].to_numpy(), "n_shingles": [len(s) for s in sets],
                                "same": [f"{x:x}-{y:x}" for x, y in sums],
                                "tokens": [tokens.get(k, np.zeros(0, np.int32)) for k in range(len(sets))]})


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for i, j, chunk in chunks(b["text"]):
            yield pd.DataFrame({"class": b["class"].iloc[i:j], "doc_id": b["doc_id"].iloc[i:j],
                                "shingles": [s.tobytes() for s in shingle_sets(chunk)]})


def _forest(near: Callable[[int], np.ndarray], ids: np.ndarray) -> pd.DataFrame:
    """Each id that is linked, directly or over others, to an earlier one, with it; ``near`` gives the earlier ones linked to k."""
    root = np.arange(len(ids))
    for k in range(1, len(ids)):
        found = near(k)
        if len(found):
            joined = np.unique(np.append(root[found], k))
            root[np.isin(root, joined)] = joined[0]
    low = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[low], "b": ids[root[low]]})


def alike_in_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between entries of one node with at least ALIKE equal tokens."""
    rows = rows.sort_values(["node", "doc_id"])
    node, ids = rows["node"].to_numpy(), rows["doc_id"].to_numpy()
    tokens = np.stack(rows["tokens"]).T.copy()
    cut = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
    first, size = cut[:-1], np.diff(cut)
    two = first[size == 2]
    two = two[(tokens[:, two] == tokens[:, two + 1]).sum(0) >= ALIKE]
    out = [pd.DataFrame({"a": ids[two + 1], "b": ids[two]})]
    for a, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
        own = tokens[:, a:a + n]
        same = np.zeros((n, n), np.uint8)
        for t in own:
            same += t[:, None] == t
        same = same >= ALIKE
        if same.sum() > n:
            out.append(_forest(lambda k, same=same: np.flatnonzero(same[k, :k]), ids[a:a + n]))
    return pd.concat(out)


def links_in_node(node: pd.DataFrame) -> pd.DataFrame:
    """Each entry that is linked, directly or over others of the node, to a smaller doc_id: the pair of both."""
    node = node.drop_duplicates("doc_id").sort_values("doc_id")
    ids = node["doc_id"].to_numpy()
    sets = [np.frombuffer(s, U) for s in node["shingles"]]
    size = np.array([len(s) for s in sets], np.int64)
    _, name, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), size)[np.argsort(name, kind="stable")]
    from_ = np.concatenate([[0], np.cumsum(count)])
    upto = np.cumsum(size)

    def near(k: int) -> np.ndarray:
        own = name[upto[k] - size[k]:upto[k]]
        own = own[count[own] > 1]
        run = count[own]
        spots = np.repeat(from_[own] - np.cumsum(run) + run, run) + np.arange(run.sum())
        shared = np.bincount(owner[spots], minlength=k + 1)[:k]
        return np.flatnonzero(100 * shared >= SAME_OF_100 * (size[:k] + size[k] - shared))

    return _forest(near, ids)


def _children(entries: DataFrame, depth: int) -> DataFrame:
    """Which children the entries (node, doc_id, tokens) go to: node and doc_id."""
    pick = F.explode(F.sequence(F.lit(1), F.lit(PICKS))).alias("pick")
    token = F.pmod(F.xxhash64("node", "pick", F.lit(depth)), F.lit(TOKENS)).cast("int")
    return entries.select("*", pick).select(F.xxhash64("node", token, F.get("tokens", token)).alias("node"), "doc_id").distinct()


def _links_to_first(compared: DataFrame) -> DataFrame:
    """Links (a, b) that connect every entry with all representatives near it (doc_id, ``first`` and ``same``).

    An entry is linked with the first of them only; the others are linked with the first once for all entries that have
    the same ones. So there is about one link for an entry, however large a group of copies is.
    """
    near = F.transform(F.filter(F.arrays_zip("first", "same"), lambda x: x["same"] >= NEAR), lambda x: x["first"])
    rows = compared.select("doc_id", near.alias("near"))
    others = rows.filter("size(near) > 1").select("near").distinct().select(F.explode(F.slice("near", 2, REPRESENTATIVES)).alias("a"),
                                                                           F.col("near")[0].alias("b"))
    return rows.select(F.col("doc_id").alias("a"), F.col("near")[0].alias("b")).filter("a != b").unionAll(others)


def _looking_alike(entries: DataFrame, step: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (a, b) between entries (doc_id, tokens) whose tokens suggest that they are similar."""
    tree = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("node")
    now, links, depth = entries.select("doc_id", "tokens", tree), [], 0

    @F.pandas_udf("array<int>")
    def equal(own: pd.Series, others: pd.Series) -> pd.Series:
        """How many tokens are those of each representative, whose tokens follow one another."""
        return pd.Series([(np.reshape(y, (-1, TOKENS)) == x).sum(1).astype(np.int32) for x, y in zip(own, others)], dtype=object)

    while True:
        children = step(_children(now, depth), "tree-nodes")
        sizes = step(children.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "node-sizes")
        few = F.col("n") <= NODE_ENTRIES

        def with_tokens(nodes: DataFrame) -> DataFrame:
            own = children.join(nodes.select("node"), "node").groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
            return own.join(entries, "doc_id").select(F.explode("nodes").alias("node"), "doc_id", "tokens")

        groups = max(1, (sizes.filter(few).agg(F.sum("n")).first()[0] or 0) // GROUP_ROWS)
        links.append(step(with_tokens(sizes.filter(few)).groupBy(F.pmod(F.xxhash64("node"), F.lit(groups)))
                          .applyInPandas(alike_in_nodes, LINKS), "alike"))
        if sizes.filter(~few).isEmpty():
            return reduce(DataFrame.unionAll, links)
        large = step(with_tokens(sizes.filter(~few)), "large-nodes")
        first = Window.partitionBy("node").orderBy("doc_id")
        chosen = (large.withColumn("k", F.row_number().over(first)).filter(F.col("k") <= REPRESENTATIVES).groupBy("node")
                  .agg(F.sort_array(F.collect_list(F.struct("doc_id", "tokens"))).alias("r")))  # REPRESENTATIVES at most
        compared = step(large.join(chosen, "node").select("node", "doc_id", "r.doc_id", equal("tokens", F.flatten("r.tokens")).alias("same"))
                        .toDF("node", "doc_id", "first", "same").filter(F.array_max("same") >= NEAR), "near-representatives")
        links.append(_links_to_first(compared))
        gone = compared.filter(F.array_max("same") >= CLOSE).select("node", "doc_id")
        now, depth = large.join(gone, ["node", "doc_id"], "left_anti").select("doc_id", "tokens", "node"), depth + 1


def _confirmed(texts: DataFrame, classes: DataFrame, step: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links between documents of one class whose sets are similar; enough of them to connect all that are.

    ``classes`` has doc_id, class and the shingles w of the whole class.
    """
    def sets(own: DataFrame) -> DataFrame:
        # Texts are too wide to be broadcast, and so few columns of classes that a shuffle of them costs nothing.
        return texts.hint("shuffle_merge").join(own, "doc_id").mapInPandas(_full_sets, "class long, doc_id long, shingles binary")

    fits = F.col("w") <= CLASS_SHINGLES
    small = sets(classes.filter(fits)).groupBy("class").applyInPandas(links_in_node, LINKS)
    crowded = classes.filter(~fits).groupBy("class").agg(F.min("doc_id").alias("first"), F.max("w").alias("w"))
    if crowded.isEmpty():
        return small
    large = step(sets(classes.filter(~fits)).join(crowded, "class"), "class-sets")

    @F.pandas_udf("boolean")
    def linked(one: pd.Series, other: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(one, other):
            a, b = np.frombuffer(x, U), np.frombuffer(y, U)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= SAME_OF_100 * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    head = large.filter("doc_id = first").select("class", F.col("shingles").alias("of"))
    compared = step(large.join(head, "class").select("class", "doc_id", "first", "w", linked("shingles", "of").alias("linked")), "compared-with-first")
    star = compared.filter("linked and doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    apart = compared.filter("not linked").select("class", "doc_id")
    # Blocks of those apart from the first meet blocks of all.
    counts = apart.groupBy("class").agg(F.count(F.lit(1)).alias("apart"))
    n = F.ceil(F.col("w") * 2 / CLASS_SHINGLES)
    dealt = large.join(counts, "class").withColumn("block", F.pmod(F.xxhash64("doc_id"), n)).withColumn("n", n)
    mine = dealt.join(apart, ["class", "doc_id"], "left_semi").select("class", "doc_id", "shingles", F.col("block").alias("i"),
                                                                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("j"))
    blocks = mine.select("class", "i").distinct()
    others = dealt.join(blocks, "class").select("class", "doc_id", "shingles", "i", F.col("block").alias("j"))
    pairs = mine.unionByName(others).select(F.xxhash64("class", "i", "j").alias("class"), "doc_id", "shingles")
    return small.unionAll(star).unionAll(pairs.groupBy("class").applyInPandas(links_in_node, LINKS))


def near_groups(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept.

    Words are stretches without white space, A-Z lower-cased. A text of fewer than five words is one shingle; one
    without words, or NULL, has none and is linked with nothing. Rows without doc_id can't be named in a group: they
    form their own, with a NULL component. Rows that share a doc_id count as one node. Other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(with_missing_ids(with_whole_ids(texts).mapInPandas(
        _sketches, "doc_id long, n_shingles long, same string, tokens array<int>")), "sketches")
    full = sketches.filter("n_shingles > 0 and doc_id is not null")
    with ExitStack() as steps:
        def step(rows: DataFrame, name: str) -> DataFrame:
            return steps.enter_context(stored_within(rows, name))

        entries = step(full.groupBy("n_shingles", "same").agg(
            F.min(F.struct("doc_id", "tokens")).alias("e")).select("n_shingles", "same", "e.*"), "entries")
        copies = (full.select("n_shingles", "same", F.col("doc_id").alias("a"))
                  .join(entries.select("n_shingles", "same", F.col("doc_id").alias("b")), ["n_shingles", "same"]).select("a", "b"))
        with ExitStack() as used:
            alike = components(_looking_alike(entries.select("doc_id", "tokens"), lambda rows, name: used.enter_context(stored_within(rows, name))))
        classes = alike.select(F.col("id").alias("doc_id"), F.col("component").alias("class"))
        classes = step(classes.unionAll(classes.select("class", "class").distinct()).join(entries.select("doc_id", "n_shingles"), "doc_id"), "classes")
        weight = classes.groupBy("class").agg(F.sum("n_shingles").alias("w"))
        near = _confirmed(texts, step(classes.join(weight, "class").select("doc_id", "class", "w"), "weighed-classes"), step)
        groups = components(copies.filter("a > b").unionAll(near))
    return (sketches.select("doc_id", "n_shingles").join(groups, sketches["doc_id"] == groups["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are linked to a kept one: of a group, a row with the smallest doc_id stays.

    Rows that share a doc_id are compared each on its own.
    """
    rows = numbered(docs, docs.columns)
    near = near_groups(rows.select(F.col("at").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("at"), "component_id")
    near = stored(near.join(rows.select("at", "row.doc_id"), "at"), "near-rows")
    first = near.groupBy("component_id").agg(F.min(F.struct("doc_id", "at"))["at"].alias("first"))
    dropped = near.join(first, "component_id").filter("at != first").select("at")
    return rows.join(dropped, "at", "left_anti").select("row.*")
