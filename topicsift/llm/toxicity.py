"""Toxicity from the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors, and the nearest ones vote, each with its similarity.  Terms are words
and word beginnings, so that unseen endings still match; they weigh the more the
better they tell the labels apart.  The examples sit in an inverted index of
blocks that keeps each term's largest weight in a block.  Those weights bound the
similarities in a block, and a block that can't hold one of the nearest examples
is skipped, so the search stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.text import held_out
from topicsift.session import checkpoint_root
from topicsift.sources.tables import read_table

MAX_EXAMPLES = 3000  # labelled rows used of each label
OFTEN = 3
NEIGHBOURS = 10
TOGETHER = 256  # texts compared in one go
BLOCK = 32  # examples
FIRST_BLOCKS = 4  # searched before any is skipped
COMMON = 1 / 16  # of the examples; terms of more have a full row of weights

# Each byte in lower case; 0 for those that part words, ASCII characters other than letters.
_LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b * (b >= 128) for b in range(256)], np.uint8)
_WORD, _BEGINNING = 8, 4  # bytes
_OFTEN_MARK = 1 << 56  # a last byte that no word has


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of ``text``, sorted, and their counts.

    A term is the first 8 bytes of a lower-cased word, as a number, or the
    first 4 of a longer one.  A beginning met ``OFTEN`` times or more is a term
    of its own besides: the cosine only sees proportions, and a text that
    insults throughout differs from one that has such a word once.
    """
    raw = (text or "").encode("utf-8", "surrogatepass") + bytes(_WORD)
    letters = _LETTERS[np.frombuffer(raw, np.uint8)]
    inside = letters != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        starts = np.concatenate([[0], starts])
    code, more = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
    for i in range(_WORD):
        if i == _BEGINNING:
            beginning = code.copy()
        byte = letters[starts + i]
        more &= byte != 0
        if i == _BEGINNING:
            longer = more.copy()
        code |= (byte * more).astype(np.int64) << (8 * i)
    terms, counts = np.unique(np.concatenate([code, beginning[longer]]), return_counts=True)
    often = (counts >= OFTEN) & (terms >> (8 * _BEGINNING) == 0)
    terms, counts = np.concatenate([terms, terms[often] | _OFTEN_MARK]), np.concatenate([counts, counts[often]])
    order = np.argsort(terms)
    return terms[order], counts[order]


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted ``terms`` the ``wanted`` ones are, and which of them are there."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    known = terms[at] == wanted
    return at[known], known


@dataclass
class ExampleIndex:
    """Labelled examples, ready to be searched; at most ``2 * MAX_EXAMPLES`` of them."""

    terms: np.ndarray  # sorted
    weights: np.ndarray  # of the terms
    ids: list
    toxic: np.ndarray
    votes: np.ndarray  # rows each example stands for
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]  # term, example, weight; an example has length 1
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        order = np.argsort(self.postings[0], kind="stable")
        kinds = (np.int32, np.min_scalar_type(len(self.ids)), np.float32)
        term, example, weight = self.postings = tuple(x[order].astype(kind) for x, kind in zip(self.postings, kinds))
        self.sizes = np.bincount(term, minlength=len(self.terms))
        self.starts = np.cumsum(self.sizes) - self.sizes
        common = np.flatnonzero(self.sizes > COMMON * len(self.ids))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        full = self.row[term] >= 0
        at = example[full].astype(np.int64)
        self.blocks = np.zeros((-(-len(self.ids) // BLOCK), len(common), BLOCK), np.float32)
        self.blocks[at // BLOCK, self.row[term[full]], at % BLOCK] = weight[full]
        self.largest = self.blocks.max(axis=2).T.copy()  # weight of each common term in each block

    def __reduce__(self):
        """Only the postings travel to the executors, by the number of each term's; the index is laid out there."""
        packed = (self.sizes.astype(np.int32), *self.postings[1:])
        return _unpacked, tuple(packed if f.name == "postings" else getattr(self, f.name) for f in fields(self))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of the known terms of ``text``; length 1, or empty."""
        terms, counts = term_counts(text)
        at, known = _places(self.terms, terms)
        weight = (1 + np.log(counts[known])) * self.weights[at]
        length = math.sqrt(float(weight @ weight))
        return (at, weight / length) if length else (at[:0], weight[:0])

    def nearest(self, text: str | None, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``NEIGHBOURS`` most similar examples, of equal ones the first; none with similarity 0."""
        return next(self.nearest_of_each([text], [but]))

    def nearest_of_each(self, texts: list, but: list | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for each text; ``but`` names an example that each one leaves out."""
        for start in range(0, len(texts), TOGETHER):
            scores = self._similarities([self.vector(text) for text in texts[start : start + TOGETHER]])
            for i, found in enumerate(scores, start):
                yield self._best(found, but[i] if but else None)

    def _similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Similarity of each vector to each example; 0 in the blocks that can't hold a near one."""
        common = np.zeros((len(vectors), len(self.largest)), np.float32)
        rare = np.zeros((len(vectors), len(self.blocks), BLOCK), np.float32)
        for i, (at, weight) in enumerate(vectors):
            row = self.row[at]
            common[i, row[row >= 0]] = weight[row >= 0]
            rare[i] = self._rare(at[row < 0], weight[row < 0]).reshape(-1, BLOCK)
        scores = np.zeros_like(rare)

        def search(wanted):
            for block in np.flatnonzero(wanted.any(axis=0)):
                who = np.flatnonzero(wanted[:, block])
                scores[who, block] = common[who] @ self.blocks[block] + rare[who, block]

        bound = common @ self.largest + rare.max(axis=2)
        first = np.ones(bound.shape, bool)
        if len(self.blocks) > FIRST_BLOCKS:
            first = bound >= np.partition(bound, -FIRST_BLOCKS, axis=1)[:, -FIRST_BLOCKS, None]
        search(first)
        if not first.all():
            # One more than the neighbours, since an example may be left out; the margin covers rounding.
            least = np.partition(scores.reshape(len(vectors), -1), -NEIGHBOURS - 1, axis=1)[:, -NEIGHBOURS - 1]
            search(~first & (bound > 0) & (bound >= least[:, None] - 1e-5))
        return scores.reshape(len(vectors), -1)[:, : len(self.ids)]

    def _rare(self, at: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What terms without a full row add to the similarity of each example."""
        sizes = self.sizes[at]
        _, example, weights = self.postings
        places = np.arange(sizes.sum()) + np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(example[places], np.repeat(weight, sizes) * weights[places], len(self.blocks) * BLOCK)

    def _best(self, scores: np.ndarray, but: int | None) -> tuple[np.ndarray, np.ndarray]:
        scores = np.round(scores, 6)
        if but is not None:
            scores[but] = 0
        least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] if len(scores) > NEIGHBOURS else 0
        near = np.flatnonzero((scores >= least) & (scores > 0))
        near = near[np.lexsort((near, -scores[near]))[:NEIGHBOURS]]
        return near, scores[near]

    def vote(self, near: np.ndarray, similar: np.ndarray) -> float:
        """Share of the neighbours' votes that say toxic; 0 without neighbours."""
        votes = similar * self.votes[near]
        return float(votes @ self.toxic[near] / votes.sum()) if len(near) else 0.0

    def calibrated(self, vote: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * vote + self.offset)))


def _unpacked(terms, weights, ids, toxic, votes, packed, slope, offset) -> ExampleIndex:
    sizes, example, weight = packed
    return ExampleIndex(terms, weights, ids, toxic, votes, (np.repeat(np.arange(len(sizes)), sizes), example, weight), slope, offset)


def _examples(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """At most ``MAX_EXAMPLES`` labelled texts of each label: ``id, text, label, votes``."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), (F.col(label_col) != 0).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for label in (0, 1):
        votes = max(1.0, sizes.get(label, 0) / MAX_EXAMPLES)
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
        part = part.withColumn("votes", F.lit(votes))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id").checkpoint()


def _terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every term of the examples, and how surely it tells their labels apart (likelihood ratio statistic)."""

    def terms(batches):
        for batch in batches:
            found = [term_counts(t.as_py())[0] for t in batch.column(1)]
            label = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))], ["label", "term"])

    total = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    counts = examples.select("label", "text").mapInArrow(terms, "label int, term long").groupBy("term")
    found = counts.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).toArrow().sort_by("term")
    toxic, both = (found.column(c).to_numpy().astype(float) for c in ("toxic", "all"))
    evidence, n = np.zeros(len(both)), sum(total.values())
    for size, have in ((total.get(0, 0), both - toxic), (total.get(1, 0), toxic)):
        for seen, share in ((have, both), (size - have, n - both)):
            some = seen > 0
            evidence[some] += 2 * seen[some] * np.log(seen[some] * n / (share[some] * size))
    return found.column("term").to_numpy(), np.maximum(evidence, 0)


def _document_frequencies(docs: DataFrame, text_col: str, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and for each term the number of documents that have it."""

    def count(batches):
        seen, rows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen[_places(terms, term_counts(text.as_py())[0])[0]] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at.tolist()]), pa.array([rows, *seen[at].tolist()])], ["term", "n"])

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "term long, n long")
    sums = found.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    by_term = np.zeros(len(terms) + 1)
    by_term[sums.column("term").to_numpy()] = sums.column("n").to_numpy()  # the number of documents comes last
    return int(by_term[-1]), by_term[:-1]


def fit_examples(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ExampleIndex:
    """Index the labelled examples of ``docs`` and calibrate their votes.

    At most ``MAX_EXAMPLES`` rows of each label are used, picked by a hash of
    their id; each stands for as many as its label has.  Document frequencies
    cover all of ``docs``.  Labels that are null or without a document are
    ignored; without examples of both labels every score is the share of the
    label there is, or 0.
    """
    checkpoint_root(docs.sparkSession)
    examples = _examples(docs, labels, id_col, text_col, label_col)
    terms, evidence = _terms(examples)
    rows, seen = _document_frequencies(docs, text_col, terms) if len(terms) else (0, np.zeros(0))
    weights = (np.log((1 + rows) / (1 + seen)) + 1) * (1 + np.sqrt(evidence))
    none = np.zeros(0, np.int64)
    blank = ExampleIndex(terms, weights, [], np.zeros(0), np.zeros(0), (none, none, np.zeros(0)))

    def vectors(batches):
        for batch in batches:
            pairs = [blank.vector(t.as_py()) for t in batch.column("text")]
            top = [[*at[np.lexsort((at, -weight))[:2]].tolist(), -1, -1][:2] for at, weight in pairs]
            columns = [
                *(batch.column(c) for c in ("id", "label", "votes")),
                *(pa.array([t[i] for t in top], pa.int64()) for i in (0, 1)),
                pa.array([p[0] for p in pairs], pa.list_(pa.int64())),
                pa.array([p[1] for p in pairs], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "votes", "first", "second", "at", "weight"])

    kind = examples.schema["id"].dataType.simpleString()
    schema = f"id {kind}, label int, votes double, first long, second long, at array<long>, weight array<double>"
    found = examples.mapInArrow(vectors, schema).toArrow()
    # Examples that share their weightiest terms stand together, which keeps the bounds of the blocks low.
    found = found.sort_by([(c, "ascending") for c in ("first", "second", "id", "label")]).combine_chunks()
    sizes = pc.list_value_length(found.column("at")).to_numpy()
    term, weight = (pc.list_flatten(found.column(c)).to_numpy() for c in ("at", "weight"))
    postings = (term, np.repeat(np.arange(len(sizes)), sizes), weight)
    toxic, votes = (found.column(c).to_numpy().astype(float) for c in ("label", "votes"))
    index = ExampleIndex(terms, weights, found.column("id").to_pylist(), toxic, votes, postings)
    index.slope, index.offset = _calibration(examples, index)
    return index


def _calibration(examples: DataFrame, index: ExampleIndex) -> tuple[float, float]:
    """Logistic curve from each example's vote by the others to its label."""
    if not len(index.ids):
        return 0.0, -700.0
    place = {doc: i for i, doc in enumerate(index.ids)}
    shared = examples.sparkSession.sparkContext.broadcast((index, place))

    def votes(batches):
        index, place = shared.value
        for batch in batches:
            own = [place[doc] for doc in batch.column("id").to_pylist()]
            vote = [index.vote(*found) for found in index.nearest_of_each(batch.column("text").to_pylist(), own)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("votes"), pa.array(vote, pa.float64())], ["label", "votes", "vote"])

    rows = examples.mapInArrow(votes, "label int, votes double, vote double").collect()
    shared.destroy()
    y, w, x = (np.array([r[c] for r in rows], float) for c in ("label", "votes", "vote"))
    design = np.stack([x, np.ones_like(x)], axis=1)
    curve = np.zeros(2)
    for _ in range(50):  # Newton's method; the small penalty keeps separable labels finite
        p = 1 / (1 + np.exp(-(design @ curve)))
        gradient = design.T @ (w * (p - y)) + 1e-2 * curve
        curvature = (design * (w * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        curve -= step * min(1.0, 4.0 / max(1e-12, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, neighbours, similarities`` for every row of ``docs``.

    ``score`` is the calibrated probability that the text is toxic.  The
    evidence is the ids of the nearest examples and their similarities,
    nearest first.  A null or empty text has no neighbours and gets the score
    of a vote of 0, as does a text without any term of the examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = docs.schema[id_col].dataType.simpleString()

    def scored(batches):
        index = shared.value
        for batch in batches:
            found = list(index.nearest_of_each(batch.column(1).to_pylist()))
            columns = [
                batch.column(0),
                pa.array([index.calibrated(index.vote(*f)) for f in found], pa.float64()),
                pa.array([[index.ids[i] for i in near] for near, _ in found], pa.list_(batch.column(0).type)),
                pa.array([similar for _, similar in found], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "neighbours", "similarities"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, score double, neighbours array<{kind}>, similarities array<double>"
    return rows.mapInArrow(scored, schema).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more.

    Rows that share an id go together if any of them is toxic; rows without
    an id stay.
    """
    scores = score_toxicity(docs, fit_examples(docs, labels, id_col, text_col), id_col, text_col)
    toxic = scores.where(F.col("score") >= threshold).select(F.col(id_col).alias("_toxic")).distinct()
    return docs.join(toxic, docs[id_col] == toxic["_toxic"], "left_anti")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    index = fit_examples(docs, labels.where(~held_out("doc_id")))
    return score_toxicity(docs, index).withColumns(
        {"held_out": held_out("doc_id"), "predicted": (F.col("score") >= 0.5).cast("int")}
    )
