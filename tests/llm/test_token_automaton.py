import os
import random

import pytest
from tokenizers import Tokenizer

from aqar.llm.token_automaton import TokenAutomaton, WordCodec, encode_and_decode


@pytest.fixture(scope="session")
def layout():
    return os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"


def test_documents_equal_the_library(docs, no_docs, with_null_id, texts, layout):
    library = Tokenizer.from_file(layout)
    got = {r["doc_id"]: r for r in encode_and_decode(docs, layout).collect()}
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["decoded"] == library.decode(ids, skip_special_tokens=False), i
    assert encode_and_decode(no_docs, layout).count() == 0
    assert encode_and_decode(with_null_id.unionAll(docs), layout).count() == 2 * len(texts) + 1


def test_random_texts_equal_the_library(layout):
    library = Tokenizer.from_file(layout)
    with open(layout, encoding="utf-8") as f:
        codec = WordCodec(f.read())
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice("aaabtheinrs'1 \t ́é<|>😀ΣςÀß東\r\0") for _ in range(rng.randint(0, 14))) + rng.choice(["", "<|endoftext|>x"])
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids, skip_special_tokens=False), text


def test_the_automaton_accepts_one_sequence_of_each_word():
    merges = [("a", "a"), ("a", "b"), ("aa", "ab"), ("b", "b"), ("aa", "aa")]
    auto = TokenAutomaton({t: i for i, t in enumerate(["a", "b", *(u + v for u, v in merges)])}, merges)

    def merged(word):
        parts = list(word)
        for u, v in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == (u, v):
                    parts[i:i + 2] = [u + v]
                i += 1
        return parts

    def accepted(word, last=""):
        if not word:
            return [[]]
        return [[t, *rest] for t in auto.since if word.startswith(t) and (not last or auto.follows(last, t))
                for rest in accepted(word[len(t):], t)]

    for n in range(1, 1 << 9):
        word = bin(n)[3:].replace("0", "a").replace("1", "b")
        assert accepted(word) == [merged(word)] and auto.encode(word) == [auto.id[t] for t in merged(word)]


def test_other_layouts_are_refused():
    with open(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", encoding="utf-8") as f, pytest.raises(ValueError, match="word ends"):
        WordCodec(f.read())
