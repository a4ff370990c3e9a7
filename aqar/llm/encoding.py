"""Token ids of texts through a tokenizer file, encoding each distinct word once per Python worker.

Both supported tokenizer layouts never form a token across the start of a space
that is followed by a non-space, so a text falls into pieces there whose ids, one
after another, are the ids of the text. Pieces repeat a lot; their ids are kept in
a dictionary. A piece of plain Latin letters and punctuation goes straight to the
merge model; all other pieces, and texts or tokenizers to which the splitting
doesn't apply, go through the library's full ``encode``.
"""

from __future__ import annotations

import json
import re
from array import array

from tokenizers import Tokenizer

LETTERS_THEN_MARKS = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)").fullmatch
SPACES_IN_A_ROW = re.compile(r"\s\s|\s\Z")
UNMAPPED = re.compile("[\x00- \x7f-\xa0\xad]").search  # bytes that the byte alphabet shows as other characters
LONGEST_KEPT = 14  # characters; longer pieces seldom come again
MOST_KEPT = 400_000


class MergedRuns(dict):
    """Ids of a run of letters or of marks, with the space before it if any, straight from the merge model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize

    def __missing__(self, run: str) -> bytes:
        shown = run.encode().decode("latin-1")
        if shown[0] == " ":
            shown = "Ġ" + shown[1:]  # how the byte alphabet writes a space
        if UNMAPPED(shown):
            ids = array("I", self.tokenizer.encode(run, add_special_tokens=False).ids).tobytes()
        else:
            ids = array("I", [t.id for t in self.merge(shown)]).tobytes()
        if len(run) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
                self[""] = b""
            self[run] = ids
        return ids


class TextEncoder(dict):
    """Maps a piece of text to its ids, as unsigned 32-bit integers in the byte order of the machine."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        layout = json.loads(tokenizer_json)
        before, norm = layout.get("pre_tokenizer") or {}, layout.get("normalizer") or {}
        plain = layout["model"].get("type") == "BPE" and not layout["model"].get("dropout")
        whole = [t for t in layout.get("added_tokens", []) if re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"]]
        self.spaced = plain and not norm and before.get("type") == "ByteLevel" and before.get("use_regex", True) \
            and not before.get("add_prefix_space")
        steps = [x.get("type") for x in norm.get("normalizers", [])]
        inner = before.get("pretokenizers", [{}])
        self.ended = plain and steps == ["NFC", "Replace", "Lowercase"] and inner[0].get("invert") \
            and inner[0].get("behavior") == "Removed" and layout["model"].get("end_of_word_suffix") == "</w>"
        self.splits = (self.spaced or self.ended) and not whole
        self.runs = MergedRuns(self.tokenizer)

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        m = LETTERS_THEN_MARKS(piece)
        if not m:
            ids = self._library(piece)
        else:
            space, letters, marks = m.groups()
            if self.ended:
                ids = self.runs[letters.lower()] + self.runs[marks] if marks else self.runs[letters.lower()]
            elif letters:
                ids = self.runs[space + letters] + self.runs[marks] if marks else self.runs[piece]
            else:
                ids = self.runs[piece] if marks else self._library(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text without added special tokens; none for an empty or missing one."""
        if not text:
            return b""
        if not self.splits:
            return self._library(text)
        if self.ended:  # white space never reaches the merge model
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if SPACES_IN_A_ROW.search(text):
            return self._library(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text \
            else self._library(text)


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_of(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder of that tokenizer, with what it has learned from earlier tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
