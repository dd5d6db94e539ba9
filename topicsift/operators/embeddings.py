"""Word vectors from a factorised co-occurrence matrix.

Words that stand in the same company get similar vectors.  How often two words
stand close together is a symmetric matrix, kept as a table of its entries.
Divided by the roots of both words' totals, its leading eigenvectors are found
by repeated multiplication, which is a join and a sum, from vectors that each
word's hash gives.  In between the columns are made orthogonal, for which the
driver needs only their products with each other, a matrix as wide as the
vectors.  The vocabulary has no limit and never meets in one place, and the
vectors are the same under any partitioning, but for rounding.

The first eigenvector only tells how frequent a word is, so it is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsift.operators.generate import explode_rows, inline_rows
from topicsift.operators.skew import hot_key_join
from topicsift.session import fresh_folder

WINDOW = 5
ROUNDS = 3
MAX_SIZE = 63  # the start takes one bit of a 64-bit hash for each dimension


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def cooccurrences(docs: DataFrame, tokens_col: str, window: int = WINDOW) -> DataFrame:
    """``(term, other, n)``: how often two terms stand at most ``window`` tokens apart, both ways round."""
    tokens = F.array_compact(tokens_col)
    near = F.transform(
        tokens,
        lambda term, i: F.transform(
            F.slice(tokens, i + 2, F.lit(window)), lambda other: F.struct(F.least(term, other).alias("a"), F.greatest(term, other).alias("b"))
        ),
    )
    pairs = inline_rows(docs, [], F.flatten(near)).groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # A term next to itself is in its own company twice.
    ways = F.array(F.struct(F.col("a").alias("term"), F.col("b").alias("other")), F.struct(F.col("b").alias("term"), F.col("a").alias("other")))
    return pairs.select(F.inline(ways), "n").groupBy("term", "other").agg(F.sum("n").alias("n"))


def _products(vectors: DataFrame, size: int) -> np.ndarray:
    """Products of the vectors' columns with each other, summed over all terms."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += np.einsum("ni,nj->ij", rows, rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "n"])

    sums = vectors.select("vector").mapInArrow(partial, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    products = np.zeros(size * size)
    for r in sums:
        products[r["at"]] = r["n"]
    return products.reshape(size, size)


def _turned(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``vectors`` times a small matrix."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.einsum("ni,ij->nj", batch.column("vector").flatten().to_numpy().reshape(-1, len(matrix)), matrix)
            ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("term"), batch.column("total"), pa.ListArray.from_arrays(ends, rows.ravel())], ["term", "total", "vector"]
            )

    return vectors.select("term", "total", "vector").mapInArrow(turn, "term string, total double, vector array<double>")


def word_vectors(docs: DataFrame, tokens_col: str, size: int = 50, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """``(term, vector)`` of length one for every term that has company; at most 62 dimensions.

    A collection with few terms fills the dimensions it has no use for with zeros.
    """
    width = size + 1
    if width > MAX_SIZE:
        raise ValueError(f"at most {MAX_SIZE - 1} dimensions")
    near = _stored(cooccurrences(docs, tokens_col, window), "cooccurrences")
    start = F.array(*[F.getbit(F.xxhash64("term"), F.lit(i)) * 2.0 - 1.0 for i in range(width)])
    vectors = _stored(near.groupBy("term").agg(F.sum("n").alias("total")).withColumn("vector", start), "word-vectors")
    for _ in range(rounds + 1):
        values, axes = np.linalg.eigh(_products(vectors, width))
        scale = np.where(values > 1e-12 * max(values.max(), 1e-300), 1 / np.sqrt(np.maximum(values, 1e-300)), 0)
        even = _turned(vectors, axes * scale)
        shares = even.select(F.col("term").alias("other"), F.transform("vector", lambda x: x / F.sqrt("total")).alias("v"))
        sums = near.join(shares, "other").groupBy("term").agg(F.array(*[F.sum(F.col("n") * F.col("v")[i]) for i in range(width)]).alias("sums"))
        times = sums.join(vectors.select("term", "total"), "term")
        vectors = _stored(times.select("term", "total", F.transform("sums", lambda x: x / F.sqrt("total")).alias("vector")), "word-vectors")
    # The products of the last multiplication hold the squares of the eigenvalues.
    squares, axes = np.linalg.eigh(_products(vectors, width))
    squares, axes = squares[::-1][1:], axes[:, ::-1][:, 1:]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(size)] < 0, -1, 1)
    useful = squares > 1e-12 * max(squares.max(), 1e-300)
    found = _turned(vectors, axes * np.where(useful, np.maximum(squares, 1e-300) ** -0.25, 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    return found.withColumn("_length", length).select(
        "term", F.transform("vector", lambda x: F.when(F.col("_length") > 0, x / F.col("_length")).otherwise(0.0)).alias("vector")
    )


def average_vectors(docs: DataFrame, id_col: str, tokens_col: str, vectors: DataFrame, size: int = 50) -> DataFrame:
    """``(id, n_tokens, embedding)``: the mean of each row's word vectors; zeros without known words."""
    counted = explode_rows(docs, [id_col], tokens_col, "term").groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("n"))
    sums = (
        hot_key_join(counted, vectors, "term")
        .groupBy(id_col)
        .agg(F.sum("n").alias("_known"), F.array(*[F.sum(F.col("n") * F.col("vector")[i]) for i in range(size)]).alias("_sums"))
    )
    mean = F.transform("_sums", lambda x: x / F.col("_known"))
    zeros = F.array_repeat(F.lit(0.0), size)
    return docs.select(id_col, F.size(tokens_col).alias("n_tokens")).join(sums, id_col, "left").select(
        id_col, "n_tokens", F.coalesce(mean, zeros).alias("embedding")
    )
