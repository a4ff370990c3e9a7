import hashlib
import re

import numpy as np

from aqar.llm import byte_dedup, exact_dedup, near_dedup, passage_dedup, texthash
from aqar.llm.components import components

NEAR = [f"word{i}" for i in range(80)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_groups(docs, no_docs, with_null_id, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_groups(docs).collect()}
    assert got == want
    assert exact_dedup.exact_groups(no_docs).count() == 0
    assert exact_dedup.drop_exact_copies(with_null_id).columns == docs.columns
    assert exact_dedup.drop_exact_copies(with_null_id).count() == len(groups) + 1


def test_exact_groups_have_one_row_for_each_row(spark):
    rows = [(7, "a copy"), (7, "a text of its own"), (3, "a copy"), (None, "no id"), (5, "twice"), (5, "twice")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    digest = {t: hashlib.sha256(t.replace(" ", "").encode()).hexdigest() for _, t in rows}
    assert sorted((r["text_sha256"], r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == sorted([
        (digest["a copy"], 7, 3, 2, False), (digest["a text of its own"], 7, 7, 1, True), (digest["a copy"], 3, 3, 2, True),
        (digest["no id"], 0, 0, 1, True), (digest["twice"], 5, 5, 2, True), (digest["twice"], 5, 5, 2, False)])


def test_copies_are_dropped_row_by_row(spark):
    near = " ".join(NEAR)
    rows = [(7, near + " end"), (7, "a text of its own"), (3, near), (5, "twice in this table"), (5, "twice in this table")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_dedup.drop_near_copies(docs).collect())) == sorted(set(rows[1:]))
    same = docs.replace(near + " end", near, "text")
    assert sorted(map(tuple, exact_dedup.drop_exact_copies(same).collect())) == sorted(set(rows[1:]))


def _sets(texts):
    out = {}
    for i, t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    return out


def test_near_groups_equal_a_comparison_of_all_pairs(docs, no_docs, with_null_id, texts):
    sets = _sets(texts)
    low = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_groups(docs).collect()}
    assert got == {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}
    assert near_dedup.near_groups(no_docs).count() == 0
    assert near_dedup.drop_near_copies(with_null_id).filter("doc_id is null").count() == 1


def test_large_nodes_and_classes_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ENTRIES", 4)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:-1] + [f"end{i}"])) for i in range(20)] + [(99, "something else entirely, not alike")]
    # A chain whose ends have nothing in common.
    rows += [(1000 + i, " ".join(f"c{j}" for j in range(12 * i, 12 * i + 100))) for i in range(25)]
    want = {**{i: 0 for i in range(20)}, 99: 99, **{1000 + i: 1000 for i in range(25)}}
    for shingles in (near_dedup.CLASS_SHINGLES, 500):
        monkeypatch.setattr(near_dedup, "CLASS_SHINGLES", shingles)
        got = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r["doc_id"]: r["component_id"] for r in got.collect()} == want


def test_links_with_representatives_grow_with_the_entries_alone(spark):
    first = list(range(8))
    rows = [(i, first, [64] * 8) for i in range(100)] + [(200, first, [0, 64, 0, 30] + [0] * 4), (201, [300, 301], [0, 40])]
    links = near_dedup._links_to_first(spark.createDataFrame(rows, "doc_id long, first array<long>, same array<int>"))
    assert links.count() <= len(rows) + 2 * len(first)
    assert {r["id"]: r["component"] for r in components(links).collect()} == {**{i: 0 for i in (*range(1, 100), 200)}, 301: 201}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {r["id"]: r["component"] for r in components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def _kept_units(units, size):
    """Brute force: units of each document that no window of an earlier document covers."""
    seen, out = {}, {}
    for i, u in sorted(units.items()):
        keep = [True] * len(u)
        for k in range(len(u) - size + 1):
            if seen.setdefault(tuple(u[k:k + size]), i) < i:
                keep[k:k + size] = [False] * size
        out[i] = keep
    return out


def test_repeated_passages(docs, no_docs, with_null_id, texts):
    words = {i: WORD.findall(t or "") for i, t in texts}
    keep = _kept_units(words, 50)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert got == {i: (len(w), keep[i].count(False), " ".join(x for x, k in zip(w, keep[i]) if k)) for i, w in words.items()}
    assert got[9][1] == 70 and got[13][1] == 130
    assert passage_dedup.drop_repeated_passages(no_docs).count() == 0
    assert passage_dedup.drop_repeated_passages(with_null_id).filter("doc_id is null").first()["n_removed"] == 0


def test_repeated_bytes(docs, no_docs, texts, monkeypatch):
    data = {i: (t or "").encode() for i, t in texts if i != 15}
    keep = _kept_units(data, 50)
    for pieces in (20_000, 1):  # also with every mark divided further
        monkeypatch.setattr(byte_dedup, "MARK_PIECES", pieces)
        got = {r["doc_id"]: r for r in byte_dedup.drop_repeated_bytes(docs.filter("doc_id != 15")).collect()}
        assert {i: bytes(r["kept_bytes"]) for i, r in got.items()} == {
            i: bytes(b for b, k in zip(d, keep[i]) if k) for i, d in data.items()}
        assert all(r["n_bytes"] == len(data[i]) and r["n_removed"] == keep[i].count(False) for i, r in got.items())
    assert got[9]["n_spans"] == 1 and got[1]["n_spans"] == 0
    assert byte_dedup.drop_repeated_bytes(no_docs).count() == 0


def test_merged_transforms_find_all_suffixes_that_share_their_first_bytes():
    pieces = [b"banana bandana", b"bandana banana", b"an anagram banana"]
    made = [byte_dedup.transform([p]) for p in pieces]
    row, interval = byte_dedup.interleave([t for t, _ in made], depth=4)
    suffixes = [p[a:a + 4] for p, (_, at) in zip(pieces, made) for a in at]
    whole = [(i, suffixes[r]) for r, i in zip(row, interval) if len(suffixes[r]) == 4]
    assert [s for _, s in whole] == sorted(s for s in suffixes if len(s) == 4 and suffixes.count(s) > 1)
    assert len({i for i, _ in whole}) == len({s for _, s in whole}) == len(set(whole))


def test_merge_by_an_odd_number_of_bytes():
    made = [byte_dedup.transform([p]) for p in (b"abcabc", b"xabcx")]
    row, interval = byte_dedup.interleave([t for t, _ in made], depth=3)
    starts = [(k, int(a)) for k, (_, at) in enumerate(made) for a in at]
    same = {}
    for r, i in zip(row, interval):
        same.setdefault(int(i), set()).add(starts[r])
    assert {(0, 0), (0, 3), (1, 1)} in same.values()  # where "abc" starts


def test_hashes_of_all_stretches():
    for text in (b"", b"short", b"a text that is longer than a stretch"):
        sums = texthash.Chunk([text]).sums()
        at = np.arange(max(0, len(sums) - 20))
        assert texthash.stretches(sums, 20).tolist() == texthash.stretch(sums, at, at + 20).tolist()


def test_digest_of_text_without_white_space(docs):
    from pyspark.sql import functions as F
    row = docs.filter("doc_id = 2").select(F.sha2(exact_dedup.without_space(F.col("text")), 256)).first()
    assert row[0] == hashlib.sha256(b"Thequickbrownfox.Itjumpsoverthelazydog.").hexdigest()
