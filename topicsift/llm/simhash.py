"""Near duplicates by SimHash fingerprints, found around anchor points.

Two fingerprints that differ in at most four of 64 bits differ in at most
two bits of their first or of their second 31-bit half (two further bits
take no part in the search).  The anchors of a half are the codewords of
the Hamming code of length 31.  It is a perfect covering code: every
31-bit word lies within its covering radius, 1, of exactly one codeword.
Half-way between two halves that differ in two bits lies a word one step
from each, and the anchor of that word is within radius 1 of it.  So both
fingerprints are found at one common anchor if each is copied to all
anchors within the covering radius plus the one step: at most 16 of the 67
million anchors a half.  Fingerprints are compared in full at each anchor.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.components import connected_components
from topicsift.llm.groups import link_within_groups
from topicsift.session import checkpoint_root
from topicsift.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_HALF = 31
_CHUNK = 1 << 20  # shingles hashed at once

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8, dtype=np.int64) * 256
_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: bit i is 1 if it is set in over half the shingles' hashes.

    Only A-Z are lower-cased, repeated shingles count each time, and a text
    of fewer words is one shingle.  Without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter((b" ".join(words),))
        total = 1
    else:
        total = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i : i + total] for i in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = np.fromiter(hashes, np.uint64, min(_CHUNK, total - start))
        cells = (part.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel()
        counts = np.bincount(cells, minlength=2048).reshape(8, 256)
        votes += (counts @ _BYTE_BITS).ravel()
    return int(_POWERS[votes * 2 > total].sum(dtype=np.uint64))


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint``, the fingerprint as a signed long."""

    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Exclusive or of the positions (1 to 31) of the bits set in each 31-bit word."""
    out = np.zeros(len(words), np.int64)
    for i in range(_HALF):
        out ^= np.where((words >> i) & 1, i + 1, 0)
    return out


def _steps_to_anchors() -> np.ndarray:
    """For each syndrome, the bit patterns of weight 2 or less that lead to a codeword; -1 fills the row."""
    table = np.full((32, 16), -1, np.int64)
    table[0, 0] = 0
    for s in range(1, 32):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
        table[s] = [1 << (s - 1), *pairs]
    return table


_STEPS = _steps_to_anchors()


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``prints`` and anchor of each copy."""
    at, keys = [], []
    for half in (0, 1):
        words = (prints.view(np.uint64) >> np.uint64(half * _HALF)).astype(np.int64) & ((1 << _HALF) - 1)
        steps = _STEPS[_syndromes(words)]
        row, col = np.nonzero(steps >= 0)
        at.append(row)
        keys.append((words[row] ^ steps[row, col]) | (half << _HALF))
    return np.concatenate(at), np.concatenate(keys)


def _copy_to_anchors(batches):
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        at, keys = anchors(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at])], ["key", "item"])


def near(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether fingerprints differ in at most ``MAX_BITS`` bits."""
    return np.bitwise_count(one.view(np.uint64) ^ other.view(np.uint64)) <= MAX_BITS


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``MAX_BITS`` bits of each other.

    ``prints`` has distinct longs in ``fingerprint``.  The links span each
    group of near fingerprints rather than list all its pairs.
    """
    copies = prints.select("fingerprint").mapInArrow(_copy_to_anchors, "key long, item long")
    return link_within_groups(copies, near)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most four
    bits.  Null and empty texts share fingerprint 0.  Equal fingerprints are
    compared once, however many rows have them.  Rows with a null id get a
    component like any other but never name one; a component without any id
    has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    rows = add_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(link_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay, and so do all rows that repeat the kept id.
    """
    groups = near_duplicates(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
