"""Encoding and decoding by a tokenization automaton compiled from merge rules.

The automaton reads tokens and accepts exactly the sequences into which the merge
rules turn a word. It starts as one state with an arc for each single character.
Each rule ``u v -> uv`` then adds a gadget: the arc ``u`` leads to a copy of its old
target without the arc ``v``, and wherever ``u`` may follow, the new arc ``uv`` may
too; it leads to where ``v`` leads. A copy differs from its original by one arc, so a
gadget is stored as that difference, and 50,000 rules take a few MB. Whether a state
has an arc follows from the gadgets by which it was made; answers are kept as the
transition table.

Encoding walks the automaton along a word; decoding writes the labels of the arcs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

MOST_KEPT = 500_000  # words whose ids a worker remembers
SLICE_CHARACTERS = 1 << 21
WESTERN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch  # characters that normal forms keep and that have one lower case


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in tokens: itself where it is visible, else the next from U+0100 on."""
    seen = {b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173}
    rest = iter(range(256, 512))
    return {b: chr(b if b in seen else next(rest)) for b in range(256)}


class TokenAutomaton:
    """The automaton of a list of merge rules; tokens are strings, ``end`` marks a word's last character.

    The state that a token leads to is named by the token.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.id, self.end = vocabulary, end
        made = {a + b for a, b in merges}
        self.since = {t: 0 for t in vocabulary if t not in made}  # the rule that made a token
        self.parts: dict[str, tuple[str, str]] = {}
        self.left_out: dict[tuple[str, str], int] = {}  # the gadget after which v can't follow u
        for rule, (u, v) in enumerate(merges, 1):
            if u in self.since and v in self.since and u + v not in self.since and self.follows(u, v):
                self.since[u + v], self.parts[u + v], self.left_out[u, v] = rule, (u, v), rule
        self.table: dict[tuple[str, str], bool] = {}
        lengths: dict[str, set[int]] = {}
        for t in self.since:
            if len(t) > 2 and not (end and t.endswith(end)):
                lengths.setdefault(t[:3], set()).add(len(t))
        self.lengths = {k: [*sorted(v, reverse=True), 2, 1] for k, v in lengths.items()}  # of tokens that begin so

    def follows(self, last: str, token: str) -> bool:
        """Whether the state after ``last`` has an arc for ``token``."""
        upto = len(self.since) + len(self.left_out)  # later gadgets than this play no part any more
        while True:
            if self.left_out.get((last, token), upto + 1) <= upto:
                return False
            if self.since[token] > self.since[last]:  # the arc came with its first part's
                upto, token = min(upto, self.since[token]), self.parts[token][0]
            elif self.since[last]:  # the state was copied from that after the second part
                upto, last = self.since[last] - 1, self.parts[last][1]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The ids of one word, each of whose characters has a token of its own.

        The longest arc that fits is tried first. No two accepted paths reach the same place, so none is tried twice.
        """
        since, table, lengths, size = self.since, self.table, self.lengths, len(word)
        path, at, last, tries = [], 0, "", iter((size, *lengths.get(word[:3], (2, 1))))
        while at < size:
            for n in tries:
                token = word[at:at + n] if at + n < size else word[at:] + self.end
                if token in since and (not last or table.get((last, token)) or self._new_arc(last, token)):
                    path.append((token, at, last, tries))
                    at, last = at + n, token
                    tries = iter((size - at, *lengths.get(word[at:at + 3], (2, 1))))
                    break
            else:
                _, at, last, tries = path.pop()
        return [self.id[p[0]] for p in path]

    def _new_arc(self, last: str, token: str) -> bool:
        if (last, token) not in self.table:
            self.table[last, token] = self.follows(last, token)
        return self.table[last, token]


class WordCodec(dict):
    """Texts to ids and back. Maps a stretch of text between spaces to its ids."""

    def __init__(self, layout: str):
        super().__init__()
        parts = json.loads(layout)
        model, added = parts["model"], parts.get("added_tokens", [])
        before = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(r"\s", t["content"])
                        for t in added)
        if (model["type"] != "BPE" or not model.get("end_of_word_suffix") or model.get("dropout") or model.get("unk_token")
                or before.get("behavior") != "Removed" or not before.get("invert")
                or [n["type"] for n in parts["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"] or parts.get("decoder") or not plain):
            raise ValueError("needed: merges with word ends, lower case, white space dropped and no decoder")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in added}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.labels = [labels.get(i, "") for i in range(max(labels, default=-1) + 1)]
        self.splitter = Tokenizer.from_str(layout)
        self.pieces = regex.compile(before["pattern"]["Regex"]).findall
        self.letters = byte_letters()
        self.words: dict[str, list[int]] = {}

    def _words(self, text: str) -> list[str]:
        """The words of a stretch of text, as the layout's own steps cut and spell them."""
        if WESTERN(text):
            words = self.pieces(text.lower())
            return words if text.isascii() else [w.encode().decode("latin-1").translate(self.letters) for w in words]
        return [w for w, _ in self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(text))]

    def _encode(self, text: str) -> list[int]:
        ids = []
        for word in self._words(text) if text else ():
            known = self.words.get(word)
            if known is None:
                if len(self.words) >= MOST_KEPT:
                    self.words.clear()
                known = self.words[word] = self.automaton.encode(word)
            ids = ids + known if ids else known
        return ids

    def __missing__(self, stretch: str) -> list[int]:
        if self.cut.search(stretch):
            ids, at = [], 0
            for found in self.cut.finditer(stretch):
                ids += [*self._encode(stretch[at:found.start()]), self.special[found[0]]]
                at = found.end()
            return ids + self._encode(stretch[at:])
        ids = self._encode(stretch)
        if len(stretch) < 40:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text, as the tokenizers library gives them without added special tokens."""
        return list(chain.from_iterable(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))))

    def decode(self, ids) -> str:
        """The tokens of the ids, joined by spaces; special ones stay."""
        return " ".join(map(self.labels.__getitem__, ids))


_CODECS: dict[int, WordCodec] = {}


def codec_of(layout: str) -> WordCodec:
    """The worker's codec of a tokenizer layout, with the words it has met in earlier tasks."""
    if hash(layout) not in _CODECS:
        _CODECS.clear()
        _CODECS[hash(layout)] = WordCodec(layout)
    return _CODECS[hash(layout)]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list]]:
    """The batch's ids and texts by about SLICE_CHARACTERS, or one longer text."""
    texts = batch.column("text").to_pylist()
    first = size = 0
    for i, t in enumerate(texts, 1):
        size += len(t or "") + 1
        if size >= SLICE_CHARACTERS or i == len(texts):
            yield batch.column("doc_id").slice(first, i - first), texts[first:i]
            first, size = i, 0


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """For each row of ``docs``: doc_id, ``ids`` of its whole text and ``decoded``, the text that the ids give back.

    ``tokenizer_file`` holds a merge model with word ends; it is read where the job starts. Special tokens that stand in
    a text get their ids, none are added. NULL and blank texts have no ids and decode to an empty text. Rows may repeat or
    lack a doc_id: each is handled on its own. Other columns are not read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shipped.value)
        for batch in batches:
            for doc_id, texts in _slices(batch):
                ids = [codec.encode(t) for t in texts]
                upto = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(upto[-1]))
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.ListArray.from_arrays(upto, flat), pa.array(map(codec.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
