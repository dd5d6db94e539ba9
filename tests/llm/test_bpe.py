"""Tokens of the merge automaton against plain merging and the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from topicsift.llm import bpe

TEXTS = [
    None,
    "",
    " ",
    "it's  a\ttest \n\n of words' ends  ",
    "<|endoftext|> after a mark  <|endoftext|><|endoftext",
    "naïve 日本語 é 😀 ​　\x85",
    "a" * 50_001 + " " + "=-" * 20_000,
    "1234567 ,,,... \r\n",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


def merged(word: bytes, merges) -> list[bytes]:
    """All merges in order, each from left to right."""
    parts = [bytes([b]) for b in word]
    for u, v in merges:
        i = 0
        while i + 1 < len(parts):
            if parts[i] == u and parts[i + 1] == v:
                parts[i : i + 2] = [u + v]
            i += 1
    return parts


def test_automaton_spells_as_merging_does():
    rng = random.Random(5)
    for _ in range(60):
        made, merges = [b"a", b"b", b"c"], []
        while len(merges) < 12:
            u, v = rng.choice(made), rng.choice(made)
            if u + v not in made:
                merges.append((u, v))
                made.append(u + v)
        ids = {bytes([b]): b for b in range(256)} | {u + v: 256 + i for i, (u, v) in enumerate(merges)}
        automaton = bpe.MergeAutomaton(ids, merges)
        for _ in range(60):
            word = bytes(rng.choice(b"aabc") for _ in range(rng.randint(1, 14)))
            assert [automaton.label[t] for t in automaton._spell(word)] == merged(word, merges)


def test_words_that_begin_alike_share_the_search_for_tokens():
    made = [b"ab", b"abc", b"abcd", b"abcde", b"abcdef"]
    ids = {bytes([b]): b for b in range(256)} | {token: 256 + i for i, token in enumerate(made)}
    automaton = bpe.MergeAutomaton(ids, [(token[:-1], token[-1:]) for token in made])
    words = {b"abcdefg": b"abcdef", b"abcdx": b"abcd", b"abxyz": b"ab", b"ab": b"ab", b"xabc": b"x"}
    assert {w: automaton.label[automaton._longest(w, 0)] for w in words} == words
    automaton.spelled = {}
    assert automaton.label[automaton._longest(b"abxyq", 0)] == b"ab"


def test_merges_out_of_order_are_refused():
    ids = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257}
    with pytest.raises(ValueError):
        bpe.MergeAutomaton(ids, [(b"ab", b"c"), (b"a", b"b")])


def test_odd_texts_as_the_library_encodes_them(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3])], "doc_id long, text string")
    rows = rows.selectExpr("*", "1 AS tokens_of", "2 AS label")
    automaton = bpe.read_automaton(tokenizer_file)
    encoded = bpe.encode_texts(rows, "text", automaton)
    assert encoded.columns == [*rows.columns, "tokens"]
    for r in bpe.decode_tokens(encoded, "tokens", automaton, "decoded").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["tokens"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(rows.limit(0), "text", automaton).count() == 0
    # A character that is cut in two, and a number no token has.
    cut = [*automaton.encode("日")[:1], 99_999_999]
    assert automaton.decode(cut) == library.decode(cut[:1], skip_special_tokens=False)
    assert automaton.decode([-1, *automaton.encode("a b\0"), -99_999_999]) == "a b\0"


def test_documents_against_the_library(spark, odd_dir, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    expected = {}
    for r in docs:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        expected[r["doc_id"]] = (len(ids), *digests)
    found = bpe.encoded_documents(spark, odd_dir).collect()
    assert len(found) == len(docs)
    assert {r[0]: tuple(r)[1:] for r in found} == expected
