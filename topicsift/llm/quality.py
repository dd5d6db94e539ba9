"""Text quality learned from good examples and unlabelled text.

Only trusted good documents are labelled; everything else is a mixture of
good and bad.  With the share of good text in the mixture (the class prior)
the risk of a classifier on bad text can still be estimated: its risk on the
mixture less the prior times its risk on the good examples.  Training
minimises that estimate and never lets the part for bad text fall below 0,
where it would only fit noise.

The features are a few shares that tell prose from repetition, shouting,
symbols and tables.  All documents are in the mixture; each training step is
one Spark pass that returns a few hundred sums.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.text import held_out
from topicsift.session import checkpoint_root
from topicsift.sources.tables import read_table

PENALTY = 1e-4  # on squared weights
STEPS = 25
_BINS = 1000
_TINY = 1e-3


def _bytes_in(characters: str) -> np.ndarray:
    return np.array([chr(b) in characters for b in range(256)])


_CLASSES = np.stack(
    [
        _bytes_in("0123456789"),
        _bytes_in("#$%&*|<>{}[]=+~^_@\\/"),
        _bytes_in("!?"),
        _bytes_in(".,;:"),
        _bytes_in("\n"),
        np.arange(256) >= 128,
    ]
).astype(float)


def measures(text: str | None) -> list[float]:
    """Shares between 0 and 1, then sizes on a logarithmic scale; all 0 for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * WIDTH
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = seen[65:91].sum(), seen[97:123].sum()
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = len(words)
    shares = [
        *(_CLASSES @ seen / len(raw)).tolist(),
        upper / max(1, upper + lower),
        max(counts.values()) / n if n > 1 else 0.0,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - math.log(len(counts) + 1) / math.log(n + 1),
        1 - len(set(lines)) / len(lines),
    ]
    return [*shares, *[math.log(s + _TINY) for s in shares], math.log(n), math.log(len(raw) / n)]


_SHARES = len(_CLASSES) + 5
WIDTH = 2 * _SHARES + 2


@dataclass
class QualityModel:
    """A linear model over standardised measures; ``weights`` ends with the offset."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability that each row of measures is good."""
        return _sigmoid(_design(values, self.mean, self.spread) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def _design(values: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.hstack([(values - mean) / spread, np.ones((len(values), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


def _sums(rows: DataFrame, of) -> np.ndarray:
    """Sum over all rows of the vector ``of(values, trusted)`` gives for a batch."""

    def part(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                new = of(_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.select("values", "trusted").mapInArrow(part, "cell long, value double")
    found = {r["cell"]: r["value"] for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect()}
    return np.array([found[i] for i in range(len(found))])


def add_measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, values`` for every row of ``docs``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def measured(batches):
        for batch in batches:
            values = pa.array([measures(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "values"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measured, f"id {kind}, values array<double>")


def _fit(rows: DataFrame, mean: np.ndarray, spread: np.ndarray, prior: float | None, start: np.ndarray) -> np.ndarray:
    """Newton's method on the risk under ``prior``; None tells trusted rows from the mixture instead.

    With the logistic loss the trusted rows enter the slope of the risk as a
    constant, so the risk is convex.  A step that raises it, or that takes
    the estimated risk on bad text below 0, is halved.
    """
    size = WIDTH + 1

    def parts(weights):
        def of(values, trusted):
            x = _design(values, mean, spread)
            z = x @ weights
            p, loss = _sigmoid(z), np.logaddexp(0, z)  # loss of calling a row bad that scores z
            good = x[trusted]
            return np.concatenate(
                [
                    [len(x), loss.sum(), len(good), loss[trusted].sum(), np.logaddexp(0, -z[trusted]).sum()],
                    p @ x,
                    good.sum(axis=0),
                    (x * (p * (1 - p))[:, None]).T.dot(x).ravel(),
                    p[trusted] @ good,
                    (good * (p[trusted] * (1 - p[trusted]))[:, None]).T.dot(good).ravel(),
                ]
            )

        return _sums(rows, of)

    def risk(weights):
        s = parts(weights)
        n, loss, m, good_as_bad, good_loss = s[:5]
        cut = np.cumsum([5, size, size, size * size, size])
        slope, good_x, bend, good_slope, good_bend = np.split(s, cut)[1:]
        ridge = np.r_[np.full(WIDTH, PENALTY), 0]
        if prior is None:
            value = good_loss / m + loss / n
            gradient = (good_slope - good_x) / m + slope / n
            curve = good_bend / m + bend / n
            bad = 0.0
        else:
            bad = loss / n - prior * good_as_bad / m
            value = prior * good_loss / m + bad
            gradient = slope / n - prior * good_x / m
            curve = bend / n
        curve = curve.reshape(size, size) + np.diag(ridge + 1e-9)
        return value + ridge @ weights**2 / 2, gradient + ridge * weights, curve, bad

    weights = start
    value, gradient, curve, _ = risk(weights)
    for _ in range(STEPS):
        step = np.linalg.solve(curve, gradient)
        step *= min(1.0, 10 / max(1e-12, float(np.abs(step).max())))
        while True:
            new = risk(weights - step)
            if new[0] <= value and new[3] >= 0:
                break
            step = step / 2
            if np.abs(step).max() < 1e-3:
                return weights
        gain, weights = value - new[0], weights - step
        value, gradient, curve, _ = new
        if gain < 1e-5:
            break
    return weights


def estimate_prior(rows: DataFrame, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> float:
    """Share of good text in the mixture.

    Above any score the mixture holds at least the prior times the share of
    trusted rows found there.  The prior is therefore at most the ratio of the
    two shares; the smallest ratio is taken, with an allowance for chance.
    """

    def of(values, trusted):
        score = _sigmoid(_design(values, mean, spread) @ weights)
        place = np.minimum((score * _BINS).astype(int), _BINS - 1)
        return np.concatenate([np.bincount(x, minlength=_BINS) for x in (place, place[trusted])]).astype(float)

    mixture, good = _sums(rows, of).reshape(2, _BINS)[:, ::-1].cumsum(axis=1)
    n, m = mixture[-1], good[-1]
    chance = math.sqrt(math.log(40) / (2 * n)) + math.sqrt(math.log(40) / (2 * m))
    enough = good > 0
    ratio = mixture[enough] / n / (good[enough] / m)
    best = int(np.argmin(ratio + chance * m / good[enough]))
    return float(min(0.99, max(0.01, ratio[best])))


def fit_quality(rows: DataFrame, good: DataFrame, id_col: str = "doc_id") -> QualityModel:
    """Learn from ``rows`` (``id, values``, the mixture) and the ids of trusted documents in ``good``.

    Without a trusted document in ``rows`` every score is 0.5.
    """
    ids = good.select(F.col(id_col).alias("id"), F.lit(True).alias("trusted")).where("id IS NOT NULL").distinct()
    rows = rows.join(ids, "id", "left").select("values", F.coalesce("trusted", F.lit(False)).alias("trusted")).checkpoint()
    flat = QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH + 1), 0.5)
    if rows.where("trusted").isEmpty():
        return flat
    totals = _sums(rows, lambda v, _: np.concatenate([[len(v)], v.sum(axis=0), (v * v).sum(axis=0)]))
    mean = totals[1 : WIDTH + 1] / totals[0]
    spread = np.sqrt(np.maximum(totals[WIDTH + 1 :] / totals[0] - mean**2, 0))
    spread[spread < 1e-6] = 1.0
    apart = _fit(rows, mean, spread, None, flat.weights)
    prior = estimate_prior(rows, mean, spread, apart)
    start = np.r_[np.zeros(WIDTH), math.log(prior / (1 - prior))]
    return QualityModel(mean, spread, _fit(rows, mean, spread, prior, start), prior)


def score_quality(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row of ``docs``: the probability that the text is good.

    ``good`` lists ids of trusted documents.  Null and empty texts have all
    measures 0 and are scored like any other; null ids are never trusted.
    """
    checkpoint_root(docs.sparkSession)
    rows = add_measures(docs, id_col, text_col).checkpoint()
    model = fit_quality(rows, good, id_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            scores = pa.array(model.score(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the good ones in four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    good = labels.where((F.col("quality") == 1) & ~held_out("doc_id"))
    return score_quality(docs, good).withColumns(
        {"held_out": held_out("doc_id"), "predicted": (F.col("score") >= 0.3).cast("int")}
    )
