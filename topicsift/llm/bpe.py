"""Byte-level BPE with a tokenization automaton, and back to text.

The automaton reads tokens, not bytes, and accepts exactly the sequences
that byte-pair merging produces.  It starts with one state that loops on
every single byte.  Each merge ``(u, v) -> uv``, in rank order, adds a
gadget: wherever ``u`` then ``v`` could be read, the arc ``u`` is led to a
copy of its target without the arc ``v``, and a new arc ``uv`` leads to where
``v`` led.  All arcs of one token lead to one state, so the last token names
the state, and a gadget is stored as the arc it takes away.  Arcs are looked
up in the stored gadgets when they are first needed and kept in a table.

Exactly one path spells a word, and one each of its beginnings, so a search
that never comes to a position twice finds it in time that grows with the
length of the word.  Decoding joins the bytes that the arcs are labelled with.

Texts are first split at special tokens and then into words, as the tokenizer
file says.  A null or empty text has no tokens.  Only the merges, whose number
the tokenizer bounds, are sent to the executors.
"""

from __future__ import annotations

import json
import os
import sys
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.sources.tables import read_table, spread

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level tokenizers split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Entries that each Python worker keeps of words and arcs seen before.
KEPT_WORDS = 400_000
KEPT_ARCS = 400_000
KEPT_WORD_CHARS = 40

# The longest token at a position is looked up by this many bytes first.
HEAD_BYTES = 4
KEPT_HEADS = 400_000


class _Table(dict):
    """Values worked out when first asked for; starts afresh when it is full."""

    def __init__(self, make, limit: int):
        self._make, self._limit = make, limit

    def __missing__(self, key):
        value = self._make(key)
        if len(self) >= self._limit:
            self.clear()
        self[key] = value
        return value


class MergeAutomaton:
    """Automaton of a list of merges over bytes.

    ``ids`` numbers the tokens, given as bytes, every single byte among them;
    ``merges`` lists pairs of tokens in rank order.  Two merges may not make
    the same token, and a part must be made before the merge that uses it.
    """

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]], specials: dict[str, int] | None = None):
        self.label = {i: token for token, i in ids.items()}
        self.specials = specials or {}
        self.label.update({i: text.encode() for text, i in self.specials.items()})
        self.start = {bytes([b]): ids[bytes([b])] for b in range(256)}
        # Of each token its rank and parts; single bytes are there from the start.
        self.born = {i: -1 for i in self.start.values()}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}
        self.unread: set[int] = set()
        for rank, (u, v) in enumerate(merges):
            self._add_gadget(rank, ids[u], ids[v], ids[u + v])
        # Every beginning of a token, with the token's number where it is one.
        self.spelled: dict[bytes, int] = {}
        for i in self.born:
            token = self.label[i]
            for end in range(1, len(token)):
                self.spelled.setdefault(token[:end], -1)
            self.spelled[token] = i
        self._prepare()

    def _add_gadget(self, rank: int, u: int, v: int, uv: int) -> None:
        if uv in self.born or uv in self.unread or any(t not in self.born and t not in self.unread for t in (u, v)):
            raise ValueError(f"merge {rank} makes a token twice or uses one that is not made yet")
        if u in self.unread or v in self.unread or not self._has_arc(u << 32 | v):
            # Earlier merges keep these two from ever meeting.
            self.unread.add(uv)
            return
        self.removed[u, v] = rank
        self.born[uv], self.left[uv], self.right[uv] = rank, u, v

    def _prepare(self) -> None:
        self._length = {i: len(self.label[i]) for i in self.born}
        self._heads = _Table(self._longest_in_head, KEPT_HEADS)
        self._shorter = {i: self._longest(self.label[i][:-1], 0) if self._length[i] > 1 else -1 for i in self.born}
        self._pieces = np.full(max(self.label) + 2, b"", object)
        self._pieces[list(self.label)] = list(self.label.values())
        self._arcs = _Table(self._has_arc, KEPT_ARCS)
        self._words = _Table(self._spelled_out, KEPT_WORDS)
        self._find = regex.compile(WORDS).findall
        texts = sorted(self.specials, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, texts)) + ")") if texts else None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def _has_arc(self, pair: int) -> bool:
        """Whether the state after one token, the high half of ``pair``, has an arc for another, the low half.

        Goes back through the gadgets.  A state came from that of its token's
        right part, and an arc from that of its left part, so an earlier gadget
        tells, if it came before both.  Equal ranks are one merge that ran from
        left to right: what it joined on the left was taken already.
        """
        u, v = pair >> 32, pair & 0xFFFFFFFF
        state_rank = arc_rank = sys.maxsize
        while True:
            gone = self.removed.get((u, v))
            if gone is not None and gone < state_rank and gone <= arc_rank:
                return False
            back = max(self.born[u], self.born[v])
            if back < 0:
                return True
            if self.born[u] == back:
                state_rank, next_u = back, self.right[u]
            else:
                next_u = u
            if self.born[v] == back:
                arc_rank, v = back, self.left[v]
            u = next_u

    def _longest_in_head(self, head: bytes) -> int:
        """The longest token that ``head`` begins with, as its complement if longer tokens begin with all of ``head``."""
        spelled, token = self.spelled, -1
        for end in range(1, len(head) + 1):
            found = spelled.get(head[:end])
            if found is None:
                return token
            if found >= 0:
                token = found
        return ~token if len(head) == HEAD_BYTES else token

    def _longest(self, word: bytes, at: int) -> int:
        """The longest token that begins at a position of ``word``, which is not its end."""
        token = self._heads[word[at : at + HEAD_BYTES]]
        if token >= 0:
            return token
        spelled, token = self.spelled, ~token
        for end in range(at + HEAD_BYTES + 1, len(word) + 1):
            found = spelled.get(word[at:end])
            if found is None:
                break
            if found >= 0:
                token = found
        return token

    def _spell(self, word: bytes) -> tuple[int, ...]:
        """Tokens of one word: the only path that spells it.

        Takes the longest arc first and steps back where no arc leads on.
        Only one path leads to a position, so none is tried twice.
        """
        size, shorter, arcs, length = len(word), self._shorter, self._arcs, self._length
        tokens: list[int] = []
        dead = set()
        at, token = 0, self._longest(word, 0)
        while True:
            end = at + length[token]
            if end not in dead and (not tokens or arcs[tokens[-1] << 32 | token]):
                tokens.append(token)
                if end == size:
                    return tuple(tokens)
                at, token = end, self._longest(word, end)
                continue
            token = shorter[token]
            while token < 0:
                dead.add(at)
                last = tokens.pop()
                at -= length[last]
                token = shorter[last]

    def _spelled_out(self, word: str) -> bytes:
        """Tokens of one word as the bytes of an int32 array."""
        return array("i", self._spell(word.encode())).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token numbers of a text."""
        parts = self._special.split(text or "") if self._special else [text or ""]
        tokens = []
        for i, part in enumerate(parts):
            if i % 2:
                tokens.append(np.int32(self.specials[part]).tobytes())
            elif part:
                words = self._find(part)
                if max(map(len, words)) <= KEPT_WORD_CHARS:
                    tokens += map(self._words.__getitem__, words)
                else:
                    tokens += [self._words[w] if len(w) <= KEPT_WORD_CHARS else self._spelled_out(w) for w in words]
        return np.frombuffer(b"".join(tokens), np.int32)

    def decode(self, tokens) -> str:
        """Text of token numbers; unknown numbers give nothing, broken characters the replacement mark."""
        tokens = np.asarray(tokens, np.int64)
        # The last piece is empty and stands for every unknown number.
        return b"".join(self._pieces.take(np.where(tokens < 0, len(self._pieces), tokens), mode="clip").tolist()).decode("utf-8", "replace")


def _byte_of_char() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the characters from
    U+0100 on for the other bytes in order.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_automaton(tokenizer_file: str) -> MergeAutomaton:
    """The automaton of a tokenizer file that holds a byte-level BPE model."""
    with open(tokenizer_file, encoding="utf-8") as file:
        saved = json.load(file)
    added, model = saved["added_tokens"], saved["model"]
    kinds = (model["type"], (saved["pre_tokenizer"] or {}).get("type"), (saved["decoder"] or {}).get("type"))
    if kinds != ("BPE", "ByteLevel", "ByteLevel") or saved["normalizer"] or saved["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
    if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
        raise ValueError("special tokens that take in their surroundings are not supported")
    of_char = _byte_of_char()
    specials = {a["content"]: a["id"] for a in added}

    def to_bytes(token: str) -> bytes:
        return bytes(of_char[c] for c in token)

    ids = {to_bytes(token): i for token, i in model["vocab"].items() if token not in specials}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return MergeAutomaton(ids, [(to_bytes(u), to_bytes(v)) for u, v in pairs], specials)


def encode_texts(df: DataFrame, text_col: str, automaton: MergeAutomaton, out: str = "tokens") -> DataFrame:
    """``df`` with the token numbers of ``text_col`` in ``out``, an array of int that is never null."""
    shared = df.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokens = [shared.value.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0] + [len(t) for t in tokens], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*tokens, np.empty(0, np.int32)]))

    return df.withColumn(out, encode(F.col(text_col)))


def decode_tokens(df: DataFrame, tokens_col: str, automaton: MergeAutomaton, out: str = "text") -> DataFrame:
    """``df`` with the text of the token numbers of ``tokens_col`` in ``out``; null counts as no tokens."""
    shared = df.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(t.values.to_numpy() if t.is_valid else ()) for t in tokens], pa.string())

    return df.withColumn(out, decode(F.col(tokens_col)))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token numbers and of the text they decode to.

    Without ``tokenizer_file`` the one in the folder ``TOKENIZER_DIR`` is read.
    """
    automaton = read_automaton(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    encoded = encode_texts(docs, "text", automaton).select("doc_id", "tokens")
    decoded = decode_tokens(encoded, "tokens", automaton)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
