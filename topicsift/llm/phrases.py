"""Collocations: word sequences that occur together far more than their parts.

Counting goes through weighted acyclic automata.  Each task reads its share of
the texts and takes, at every word, the window of words that begins there.  It
sorts the windows and builds an automaton from them: a window adds arcs only
after the part it shares with the one before.  The weight of a node is the sum
of the windows below it, so one window counts all phrases that begin at its
first word.  The language comes first in every path.

Automata are cut at the same paths everywhere, and the pieces of one prefix
range are united in one task, which adds up their weights.  A range holds a
bounded share of all windows, however often a word occurs, since cuts may run
through a word's windows.  A phrase that a cut runs through gets its weight
from several ranges; those sums are added up last.

Looking up the parts of a phrase composes the automaton of wanted parts with
the counts: both are tables of paths by then, so equal paths meet in a join.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsift.llm.text import WHITE_SPACE
from topicsift.operators.ranking import global_rank
from topicsift.operators.skew import hot_key_join
from topicsift.session import fresh_folder
from topicsift.sources.tables import read_table, spread

LONGEST = 4
MIN_COUNT = 30
TOP = 2000

# Words that a task collects before it builds an automaton, bytes of text that
# it splits at once, and bytes of text whose windows make one prefix range.
BLOCK_WORDS = 1_000_000
SPLIT_BYTES = 4_000_000
RANGE_BYTES = 8_000_000
SAMPLED_DOCUMENTS = 2_000
SAMPLED_PATHS = 200

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[ord(c) for c in " \t"]] = _SPACE
_KIND[[ord(c) for c in ".,;:!?" + WHITE_SPACE[2:]]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class CountAutomaton:
    """Distinct paths in order, each with a weight.

    ``paths`` has one row per label position; labels number ``words``, which
    are sorted, from 1 on, and 0 stands for no further label.
    """

    words: pa.Array
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_paths(cls, words: pa.Array, paths: np.ndarray, weights: np.ndarray | None = None) -> CountAutomaton:
        """Sort paths over unsorted or repeated ``words`` and add up the weights of equal ones."""
        coded = words.dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(order) + 1, np.int32)
        rank[order + 1] = np.arange(1, len(order) + 1)
        rank[0] = 0
        place = np.concatenate((rank[:1], rank[coded.indices.to_numpy() + 1]))
        paths = place[paths]
        keys = _packed(paths, len(order) + 1)
        by_key = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
        paths = paths[:, by_key]
        first = np.flatnonzero(_shared(paths) < len(paths))
        if weights is None:
            weights = np.diff(np.append(first, paths.shape[1]))
        else:
            weights = np.add.reduceat(weights[by_key], first)
        return cls(coded.dictionary.take(pa.array(order)), paths[:, first], weights)

    def cut(self, cuts: list[list[str]]) -> Iterator[tuple[int, CountAutomaton]]:
        """The pieces between ``cuts``, numbered from 0; empty ones are left out."""
        bounds = [0, *(self._place(c) for c in cuts), self.paths.shape[1]]
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                yield i, CountAutomaton(self.words, self.paths[:, a:b], self.weights[a:b])

    def _place(self, path: list[str]) -> int:
        """How many paths come before ``path``."""
        low, high = 0, self.paths.shape[1]
        for labels, word in zip(self.paths, path):
            label = bisect_left(range(len(self.words)), word.encode(), key=lambda i: self.words[i].as_py().encode())
            known = label < len(self.words) and self.words[label].as_py() == word
            a = low + np.searchsorted(labels[low:high], np.int32(label + 1))
            b = low + np.searchsorted(labels[low:high], np.int32(label + 2)) if known else a
            low, high = int(a), int(b)
            if low == high:
                break
        return low

    def nodes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth: the first path of each node, its weight, and whether it is at an edge."""
        shared = _shared(self.paths)
        for depth in range(1, len(self.paths) + 1):
            first = np.flatnonzero(shared < depth)
            weight = np.add.reduceat(self.weights, first)
            edge = np.zeros(len(first), bool)
            edge[[0, -1]] = True
            there = self.paths[depth - 1][first] > 0
            yield depth, first[there], weight[there], edge[there]

    def to_row(self, number: int) -> dict:
        """The arcs that each path adds, spelled out; Spark's compression finds the repeats."""
        shared = _shared(self.paths)
        added = (np.arange(len(self.paths)) >= shared[:, None]) & (self.paths.T > 0)
        words = self.words.take(pa.array(self.paths.T[added] - 1))
        ends = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        return {
            "range": number,
            "shared": shared.astype(np.uint8).tobytes(),
            "arcs": added.sum(axis=1).astype(np.uint8).tobytes(),
            "lengths": _small(np.diff(ends)),
            "letters": words.buffers()[2].to_pybytes()[: ends[-1]],
            "weights": _small(self.weights),
        }


def _packed(paths: np.ndarray, base: int) -> list[np.ndarray]:
    """The columns of ``paths`` as few keys of 63 bits that sort alike."""
    keys, room = [], 0
    for labels in paths:
        if room < base:
            keys.append(labels.astype(np.int64))
            room = 2**63 // base
        else:
            keys[-1] = keys[-1] * base + labels
            room //= base
    return keys


def _shared(paths: np.ndarray) -> np.ndarray:
    """How many labels each path shares with the one before; equal paths share all."""
    same = np.zeros(paths.shape, bool)
    same[:, 1:] = paths[:, 1:] == paths[:, :-1]
    return np.logical_and.accumulate(same, axis=0).sum(axis=0)


def _small(values: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs; the first byte tells how many."""
    kind = np.min_scalar_type(int(values.max()))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _large(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _from_rows(rows: list[dict]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words, paths and weights of pieces that ``to_row`` made."""
    shared, arcs = (np.frombuffer(b"".join(r[c] for r in rows), np.uint8) for c in ("shared", "arcs"))
    lengths, weights = (np.concatenate([_large(r[c]) for r in rows]) for c in ("lengths", "weights"))
    ends = np.concatenate(([0], np.cumsum(lengths)))
    words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(b"".join(r["letters"] for r in rows)))
    depth = np.arange(LONGEST + 1)
    added = (depth >= shared[:, None]) & (depth < (shared + arcs)[:, None])
    labels = np.zeros(added.shape, np.int32)
    labels[added] = np.arange(1, len(words) + 1)
    # A shared label is that of the last path that did not share it.
    latest = np.where(depth >= shared[:, None], np.arange(len(shared), dtype=np.int32)[:, None], 0)
    return words, labels[np.maximum.accumulate(latest, axis=0), depth].T, weights


def _windows(langs: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """All words of a batch, the piece each is in, and its language."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    is_word = np.concatenate(([False], kind == _WORD, [False]))
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(is_word[1:-1] & (~is_word[:-2] | new_text[:-1]))
    ends = np.flatnonzero(is_word[1:-1] & (~is_word[2:] | new_text[1:])) + 1
    pieces = np.cumsum((kind == _BREAK) | new_text[:-1], dtype=np.int64)[starts]
    spelled = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    letters = _LOWER[data[is_word[1:-1]]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(spelled), pa.py_buffer(letters))
    of_text = np.searchsorted(offsets, starts, "right") - 1
    return words, pieces, langs.take(pa.array(of_text))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts in slices of about ``SPLIT_BYTES``; no text is cut."""
    for batch in batches:
        slices = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // SPLIT_BYTES
        starts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(slices)]
        for a, b in zip(starts, starts[1:]):
            yield batch.column(0)[a:b], batch.column(1)[a:b]


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Words and languages in one array, and the windows over it as paths."""

    def block(parts):
        words = pa.concat_arrays([p[0] for p in parts])
        shift = np.cumsum([0] + [p[1][-1] + 1 for p in parts])
        pieces = np.concatenate([p[1] + s for p, s in zip(parts, shift)])
        langs = pa.chunked_array([p[2] for p in parts]).combine_chunks().dictionary_encode()
        at = np.arange(1, len(words) + 1, dtype=np.int32)
        paths = np.zeros((LONGEST + 1, len(words)), np.int32)
        paths[0] = langs.indices.to_numpy() + len(words) + 1
        for k in range(LONGEST):
            inside = pieces[k:] == pieces[: len(pieces) - k]
            paths[k + 1, : len(inside)] = np.where(inside, at[k:], 0)
        return pa.concat_arrays([words, langs.dictionary.cast(pa.large_string())]), paths

    parts, size = [], 0
    for langs, texts in _split(batches):
        part = _windows(langs, texts)
        if len(part[0]):
            parts.append(part)
            size += len(part[0])
        if size >= block_words:
            yield block(parts)
            parts, size = [], 0
    if parts:
        yield block(parts)


def _range_cuts(texts: DataFrame, range_bytes: int) -> list[list[str]]:
    """Paths that cut all windows into ranges of about ``range_bytes`` of text.

    Taken from a sample, which only decides how even the ranges are.
    """
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = -(-(size["bytes"] or 0) // range_bytes)
    if ranges < 2:
        return []
    share = min(1.0, max(SAMPLED_DOCUMENTS, ranges) / size["n"])
    keep = min(1.0, SAMPLED_PATHS * ranges / (size["bytes"] * share / 6))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, paths in _blocks(batches, BLOCK_WORDS):
            some = paths[:, :: max(1, round(1 / keep))]
            labels = pa.array(some.T.ravel() - 1, mask=some.T.ravel() == 0)
            path = pa.ListArray.from_arrays(np.arange(0, some.size + 1, LONGEST + 1, np.int32), words.cast(pa.string()).take(labels))
            yield pa.RecordBatch.from_arrays([path], ["path"])

    sampled = texts.sample(share, 1).mapInArrow(sample, "path array<string>")
    ordered = global_rank(sampled.select(F.array_compact("path").alias("path")).distinct(), [F.col("path")], "at")
    every = max(1, ordered.count() // ranges)
    return sorted((r["path"] for r in ordered.where((F.col("at") % every == 0) & (F.col("at") > 0)).collect()), key=lambda p: [w.encode() for w in p])


def phrase_counts(docs: DataFrame, lang_col: str, text_col: str, min_count: int = MIN_COUNT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(lang, words, n)``: phrases of up to four words that occur ``min_count`` times in a language.

    A row without words has the number of all words of its language.  A null
    language counts as ``und`` and a null text as empty.  Phrases don't run
    across punctuation or line ends, and A to Z count as lower case.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = docs.sparkSession.sparkContext.broadcast(_range_cuts(texts, range_bytes))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, paths in _blocks(batches, BLOCK_WORDS):
            pieces = CountAutomaton.of_paths(words, paths).cut(cuts.value)
            yield pa.RecordBatch.from_pylist([piece.to_row(number) for number, piece in pieces], schema)

    def unite(table: pa.Table) -> pa.Table:
        united = CountAutomaton.of_paths(*_from_rows(table.to_pylist()))
        found = []
        for depth, first, weight, edge in united.nodes():
            for i in np.flatnonzero(edge | (weight >= min_count)):
                lang, *phrase = (united.words[int(label) - 1].as_py() for label in united.paths[:depth, first[i]])
                found.append({"lang": lang, "words": phrase, "n": int(weight[i])})
        return pa.Table.from_pylist(found, pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64())]))

    binary = ("shared", "arcs", "lengths", "letters", "weights")
    schema = pa.schema([("range", pa.int32()), *((c, pa.binary()) for c in binary)])
    pieces = texts.mapInArrow(build, "range int, " + ", ".join(f"{c} binary" for c in binary))
    counted = pieces.groupBy("range").applyInArrow(unite, "lang string, words array<string>, n bigint")
    summed = counted.groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return summed.where((F.col("n") >= min_count) | (F.size("words") == 0))


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases per language that hold together best, from ``phrase_counts``.

    A phrase is as good as its worst cut into two parts: twice its count by
    the counts of the parts, in millionths.  A phrase is left out if a longer
    one makes up four fifths of its occurrences.
    """
    spark = counts.sparkSession
    folder = fresh_folder(spark, "phrase-counts")
    counts.withColumn("phrase", F.array_join("words", " ")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    phrases = stored.where(F.size("words") >= 2).withColumnRenamed("n", "a")
    size = F.size("words")

    def within(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    shorter = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: within(i, n)))
    )
    longer = (
        phrases.where(size > 2).select("lang", F.explode(shorter).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("in_longer"))
    )
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("in_longer IS NULL OR 5 * in_longer < 4 * a")

    def part(k, is_first, phrase):
        return F.struct(k.alias("k"), F.lit(is_first).alias("is_first"), F.struct("lang", phrase.alias("phrase")).alias("part"))

    parts = F.flatten(
        F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.array(part(k, True, within(1, k)), part(k, False, within(k + 1, size - k))))
    )
    wanted = kept.select("lang", "phrase", "a", F.inline(parts))
    known = stored.where(size > 0).select(F.struct("lang", "phrase").alias("part"), "n")
    weight = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    cuts = (
        hot_key_join(wanted, known, "part")
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.sum(F.when(F.col("is_first"), F.col("n"))).alias("l"), F.sum(F.when(~F.col("is_first"), F.col("n"))).alias("r"))
    )
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(weight.alias("score"), "k", "l", "r")).alias("cut"))
    scored = worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = stored.where(size == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language of ``documents``."""
    docs = spread(read_table(spark, tables_dir, "documents").select("lang", "text"))
    return collocations(phrase_counts(docs, "lang", "text"))
