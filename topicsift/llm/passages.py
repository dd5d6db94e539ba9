"""Passages that repeat across documents, whole or slightly changed.

The paragraphs of a text are its lines.  MinHash bands bring alike ones
together, the exact Jaccard similarity of their word shingles decides, and
the connected components of alike paragraphs are the repeats.

Passages are also pasted into the middle of other lines.  The words of a
document therefore choose seeds, short runs of words that begin at each place
whose hash is the lowest within reach, and so at the same places of every
copy.  Equal seeds are repeats too.  Each occurrence is then extended to both
sides for as long as it agrees with the one that stays.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.components import connected_components
from topicsift.llm.groups import link_within_groups
from topicsift.session import checkpoint_root, fresh_folder
from topicsift.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
PARAGRAPH_WORDS = 20  # fewest words of a paragraph or pasted passage
LONG_WORDS = 128  # longer lines are found by their seeds: at a similarity of 0.8, long stretches are unchanged
SEED_WORDS = 12
REACH = 8  # shingles on either side that must not hash lower where a seed begins
AROUND = 32  # words on either side by which an occurrence may be extended


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 2) -> int:
    """Fewest bands of ``rows`` hashes with which alike pairs meet with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


ROWS = 2
BANDS = choose_bands()
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def split_paragraphs(text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of ``text``, the hashes of its shingles, and where its seeds and paragraphs start and end.

    A text of fewer than ``PARAGRAPH_WORDS`` words is one paragraph if it has
    a shingle at all.
    """
    words, ends = [], [0]
    for line in (text or "").lower().encode("utf-8", "surrogatepass").split(b"\n"):
        words += line.split()
        ends.append(len(words))
    none = np.zeros(0, np.int64)
    if len(words) < SHINGLE_WORDS:
        return words, np.zeros(0, np.uint64), none, none
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    shingles = _mixed(sum(hashes[i : count + i] * p for i, p in enumerate(_PLACES)))
    if len(words) < PARAGRAPH_WORDS:
        return words, shingles, np.array([0]), np.array([len(words)])
    seeds = _beginnings(shingles, len(words) - SEED_WORDS)
    ends = np.array(ends)
    size = np.diff(ends)
    lines = np.flatnonzero((size >= PARAGRAPH_WORDS) & (size <= LONG_WORDS))
    return words, shingles, np.r_[seeds, ends[lines]], np.r_[seeds + SEED_WORDS, ends[lines + 1]]


def _beginnings(shingles: np.ndarray, last: int) -> np.ndarray:
    """Places up to ``last`` that no shingle within reach hashes below.

    Lowest places within reach of each other hold the same shingle, as in a
    word said over and over; the first of them stands for all.  The two ends
    of the text get a seed too unless one begins within reach.
    """
    least = np.full(len(shingles) + 2 * REACH, 2**64 - 1, np.uint64)
    least[REACH:-REACH] = shingles
    width = 1
    while width <= 2 * REACH:  # from the lowest of ``width`` places to that of up to twice as many
        step = min(width, 2 * REACH + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    found = np.flatnonzero(shingles == least)
    found = found[np.r_[True, found[1:] - found[:-1] > REACH]]
    found = found[found <= last]
    if not len(found) or found[0] > REACH:
        found = np.r_[0, found]
    return np.r_[found, last] if found[-1] < last - REACH else found


def band_keys(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of band keys per paragraph."""
    shingles = np.r_[shingles, shingles[-1:]]  # the last paragraph may end where the shingles do
    bounds = np.stack([starts, ends - SHINGLE_WORDS + 1], axis=1).ravel()
    least = np.array([np.minimum.reduceat(_mixed(shingles * f), bounds)[::2] for f in _FACTORS])
    least = least.reshape(BANDS, ROWS, -1)
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] + least[:, 0]
    for row in range(1, ROWS):
        keys = _mixed(keys) + least[:, row]
    return _mixed(keys).T


def _paragraphs(words: list[bytes], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [b" ".join(words[s:e]) for s, e in zip(starts.tolist(), ends.tolist())]


def _are_seeds(words: list[bytes], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Only a text that is too short for seeds has paragraphs of fewer than ``PARAGRAPH_WORDS`` words."""
    return (ends - starts < PARAGRAPH_WORDS) & (len(words) >= PARAGRAPH_WORDS)


def _numbers(paragraphs: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, paragraphs), np.uint64, len(paragraphs)).view(np.int64)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, row``; rows with the same id and text have the same ``row``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    return texts.withColumn("row", F.xxhash64("id", "text"))


def list_paragraphs(texts: DataFrame) -> DataFrame:
    """``row, first_word, words, seed, paragraph, bands``; equal texts have equal ``paragraph`` numbers.

    Seeds have no bands.
    """

    def listed(batches):
        for batch in batches:
            none = np.zeros(0, np.int64)
            rows, places, sizes, numbers, keys = [none], [none], [none], [none], [np.zeros((0, BANDS), np.uint64)]
            seeds = [np.zeros(0, bool)]
            for i, text in enumerate(batch.column(1)):
                words, shingles, starts, ends = split_paragraphs(text.as_py())
                if len(starts):
                    rows.append(np.full(len(starts), i))
                    places.append(starts)
                    sizes.append(ends - starts)
                    numbers.append(_numbers(_paragraphs(words, starts, ends)))
                    seeds.append(_are_seeds(words, starts, ends))
                    if not seeds[-1].all():
                        keys.append(band_keys(shingles, starts[~seeds[-1]], ends[~seeds[-1]]))
            rows, places, sizes, seeds, numbers, keys = map(np.concatenate, (rows, places, sizes, seeds, numbers, keys))
            offsets = pa.array(np.r_[0, np.cumsum(~seeds * BANDS)], pa.int32())
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))
            columns = [batch.column(0).take(pa.array(rows)), pa.array(places, pa.int32()), pa.array(sizes, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(seeds), pa.array(numbers), bands],
                ["row", "first_word", "words", "seed", "paragraph", "bands"],
            )

    return texts.select("row", "text").mapInArrow(
        listed, "row long, first_word int, words int, seed boolean, paragraph long, bands array<long>"
    )


def _cut(batches):
    """Cut paragraphs and the words around them out of the texts; ``places`` lists those of each text."""
    names = ["id", "first_word", "words", "seed", "paragraph", "single", "value", "before", "after"]
    for batch in batches:
        rows, out = [], [[] for _ in names[1:]]
        for i, (text, places) in enumerate(zip(batch.column(1), batch.column(2))):
            words = (text.as_py() or "").lower().encode("utf-8", "surrogatepass").split()
            hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words)).astype(np.int16)
            for place in places.as_py():
                start, end = place["first_word"], place["first_word"] + place["words"]
                value = b" ".join(words[start:end])
                if xxhash.xxh64_intdigest(value) != place["paragraph"] % 2**64:
                    continue  # a place of another text whose row number is the same by chance
                rows.append(i)
                before, after = hashes[max(0, start - AROUND) : start][::-1], hashes[end : end + AROUND]
                shown = value if place["shown"] else None
                found = (start, end - start, place["seed"], place["paragraph"], place["single"], shown, before, after)
                for column, x in zip(out, found):
                    column.append(x)
        around = pa.list_(pa.int16())
        kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.bool_(), pa.binary(), around, around]
        columns = [pa.array(x, kind) for x, kind in zip(out, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names)


def _shared(batches):
    """Of rows sorted by key and item, those whose key another item has too, each once."""
    keys = items = np.zeros(0, np.int64)
    company = np.zeros(0, bool)  # whether the row held back shares its key with an earlier one
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, items = np.r_[keys, batch.column("key").to_numpy()], np.r_[items, batch.column("item").to_numpy()]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])]
        keys, items = keys[new], items[new]
        same = keys[1:] == keys[:-1]
        keep = np.r_[company if len(company) else [False], same] | np.r_[same, False]
        yield pa.RecordBatch.from_arrays([pa.array(x[:-1][keep[:-1]]) for x in (keys, items)], ["key", "item"])
        keys, items, company = keys[-1:], items[-1:], keep[-1:]
    if company.any():
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(items)], ["key", "item"])


def shingle_sets(column: pa.Array) -> np.ndarray:
    out = np.empty(len(column), object)
    for i, text in enumerate(column.to_pylist()):
        words = text.split(b" ")
        out[i] = frozenset(zip(*(words[k:] for k in range(SHINGLE_WORDS))))
    return out


def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the Jaccard similarity of each pair of shingle sets is ``SIMILARITY`` or more."""

    def test(a, b):
        if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
            return False
        both = len(a & b)
        return both >= SIMILARITY * (len(a) + len(b) - both)

    return np.fromiter(map(test, one, other), bool, len(one))


def _agreeing(one: str, other: str) -> Column:
    """Number of leading elements in which two arrays agree."""
    same = F.zip_with(one, other, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _candidates(texts: DataFrame, places: DataFrame, groups: DataFrame) -> DataFrame:
    """Places whose paragraph occurs again or shares a band, with what ``_cut`` finds there.

    The text of a paragraph is taken from one row only.
    """
    banded = groups.select(F.col("item").alias("paragraph"), F.lit(True).alias("banded")).distinct()
    counts = places.groupBy("paragraph").agg(F.count(F.lit(1)).alias("count"), F.min("row").alias("shown"))
    wanted = counts.join(banded, "paragraph", "left").where("count > 1 OR banded")
    place = F.struct(
        "first_word",
        "words",
        "seed",
        "paragraph",
        (F.col("count") == 1).alias("single"),
        (F.col("banded").isNotNull() & (F.col("shown") == F.col("row"))).alias("shown"),
    )
    by_row = places.drop("bands").join(wanted, "paragraph").groupBy("row").agg(F.collect_set(place).alias("places"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(by_row, "row").select("id", "text", "places").mapInArrow(
        _cut,
        f"id {kind}, first_word int, words int, seed boolean, paragraph long, single boolean, value binary, "
        "before array<smallint>, after array<smallint>",
    )


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeated passages: ``id, first_word, words, repeat, copies, kept``.

    ``repeat`` names the component of alike paragraphs or the seed, ``copies``
    counts its occurrences, and ``kept`` marks the first one by id and place, which
    stays.  ``first_word`` and ``words`` give it together with the words
    around it, up to ``AROUND`` on either side, that it shares with the
    one that stays; that one spans what any other shares with it.  A long
    passage is several repeats, which overlap and cover it together.  Seeds
    that extend to fewer than ``PARAGRAPH_WORDS`` words don't count.  The words
    around are compared by 16-bit hashes: one end in 65,536 is a word too far.

    What only repeats within one document doesn't count.  Texts of fewer than
    ``SHINGLE_WORDS`` words, null texts and rows with a null id have no
    repeats; texts below ``PARAGRAPH_WORDS`` words are compared whole.  Rows
    that share an id are one document.  A very long text gives more
    paragraphs, not longer ones.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = fresh_folder(spark, "paragraphs")
    texts = _texts(docs, id_col, text_col)
    list_paragraphs(texts).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    bands = places.select(F.explode("bands").alias("key"), F.col("paragraph").alias("item"))
    groups = bands.repartition("key").sortWithinPartitions("key", "item").mapInArrow(_shared, "key long, item long").checkpoint()
    _candidates(texts, places, groups).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    shown = candidates.where("value IS NOT NULL").select(F.col("paragraph").alias("item"), "value").dropDuplicates(["item"])
    links = link_within_groups(groups.join(shown, "item"), alike, shingle_sets)
    parts = connected_components(links).withColumnsRenamed({"node": "paragraph", "component": "repeat"})
    found = (
        candidates.drop("value")
        .join(parts, "paragraph", "left")
        .where("NOT single OR repeat IS NOT NULL")
        .withColumn("repeat", F.coalesce("repeat", "paragraph"))
    )
    place = F.struct("id", "first_word", "words")
    whole = found.groupBy("repeat").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("id", "first_word", "words", "before", "after")).alias("first"),
        F.max("id").alias("last_id"),
    )
    spans = found.join(whole.where("first.id <> last_id"), "repeat").select(
        "id",
        "first_word",
        "words",
        "seed",
        "repeat",
        "copies",
        (place == F.struct("first.id", "first.first_word", "first.words")).alias("kept"),
        _agreeing("before", "first.before").alias("left"),
        _agreeing("after", "first.after").alias("right"),
    )
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    others = spans.where(~F.col("kept") & (~F.col("seed") | (F.col("words") + F.col("left") + F.col("right") >= PARAGRAPH_WORDS)))
    widest = others.groupBy("repeat").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    kept = spans.where("kept").drop("left", "right").join(widest, "repeat")
    return others.unionByName(kept).select(
        F.col("id").alias(id_col),
        (F.col("first_word") - F.col("left")).alias("first_word"),
        (F.col("words") + F.col("left") + F.col("right")).alias("words"),
        "repeat",
        "copies",
        "kept",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of ``documents``."""
    return find_repeats(read_table(spark, tables_dir, "documents"))
