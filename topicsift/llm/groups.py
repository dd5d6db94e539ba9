"""Links between alike members of a group, without listing all pairs.

A search for near duplicates ends with groups of candidates: rows that share
a key.  Here each group is compared in full, but only links that connect
something new are kept, so a group of n alike members gives n - 1 links.
Groups are compared in blocks of a bounded size.  A larger group is cut into
several blocks, and every two of them meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsift.session import checkpoint_root

BLOCK = 8192  # members of a group compared in one go
_ROWS = 1 << 17  # rows gathered before their groups are compared together


class _Links:
    """Links found so far in a set of rows, and which rows they connect."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.pairs: list[tuple[int, int]] = []

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return self.root[i] != self.root[j]

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        before = len(self.pairs)
        for x, y in zip(i.tolist(), j.tolist()):
            a, b = self._find(x), self._find(y)
            if a != b:
                self.root[max(a, b)] = min(a, b)
                self.pairs.append((x, y))
        if len(self.pairs) > before:
            while True:
                up = self.root[self.root]
                if np.array_equal(up, self.root):
                    break
                self.root = up


def _within(keys: np.ndarray, values: np.ndarray, near: Callable) -> _Links:
    """Compare all rows of equal key; ``keys`` is sorted."""
    links = _Links(len(keys))
    ends = np.searchsorted(keys, keys, side="right")
    i, step = np.arange(len(keys)), 1
    while len(i := i[i + step < ends[i]]):
        apart = i[links.apart(i, i + step)]
        hit = apart[near(values[apart], values[apart + step])] if len(apart) else apart
        if len(hit):
            links.add(hit, hit + step)
        step += 1
    return links


def _across(values: np.ndarray, cut: int, near: Callable) -> _Links:
    """Compare the rows before ``cut`` with those from it on."""
    links = _Links(len(values))
    others = np.arange(cut, len(values))
    for i in range(cut):
        j = others[links.root[others] != links.root[i]]
        j = j[near(np.repeat(values[i : i + 1], len(j)), values[j])] if len(j) else j
        if len(j):
            links.add(np.full(len(j), i), j)
    return links


def _rows(batch: pa.RecordBatch, prepare: Callable) -> list[np.ndarray]:
    names = ("key", "item", "value" if "value" in batch.schema.names else "item")
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names[:2]] + [prepare(batch.column(names[2]))]


def _found(links: _Links, items: np.ndarray) -> pa.RecordBatch:
    at = np.array(links.pairs, np.int64).reshape(-1, 2)
    none = pa.nulls(len(at), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(items[at[:, 0]]), pa.array(items[at[:, 1]]), none, none], _FOUND)


_FOUND = ["a", "b", "key", "part"]


def _compare(near: Callable, prepare: Callable, block: int) -> Callable:
    """Over rows sorted by key: links inside each group, and the members of cut groups by part."""

    def run(batches):
        held = None
        cut_key, part = None, 0

        def settled(final: bool):
            nonlocal held, cut_key, part
            while n := len(held[0]):
                keys = held[0]
                end = int(np.searchsorted(keys, keys[0], side="right"))
                cut = end > block or keys[0] == cut_key
                if cut:
                    stop = min(end, block)
                    if stop == n and stop < block and not final:
                        return
                else:
                    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                    large = starts[np.diff(np.r_[starts, n]) > block]
                    stop = int(min([n if final else starts[-1], *large[:1]]))
                    if not stop:
                        return
                now, held = [x[:stop] for x in held], [x[stop:] for x in held]
                yield _found(_within(now[0], now[2], near), now[1])
                if cut:
                    part = part + 1 if keys[0] == cut_key else 0
                    cut_key = keys[0]
                    columns = [now[1], now[1], now[0], np.full(stop, part, np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _FOUND)

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(_rows(batch, prepare))
            rows += batch.num_rows
            if rows >= _ROWS:
                held = [np.concatenate(x) for x in zip(*([held] if held else []), *waiting)]
                waiting, rows = [], 0
                yield from settled(final=False)
        if held or waiting:
            held = [np.concatenate(x) for x in zip(*([held] if held else []), *waiting)]
            yield from settled(final=True)

    return run


def _compare_parts(near: Callable, prepare: Callable) -> Callable:
    """Over rows sorted by (key, low, high, part): links between the two parts of each pair."""

    def run(batches):
        pair, waiting = None, []

        def links():
            parts, items, values = [np.concatenate(x) for x in zip(*waiting)]
            return _found(_across(values, int(np.searchsorted(parts, parts[0], side="right")), near), items)

        for batch in batches:
            _, items, values = _rows(batch, prepare)
            ends = [batch.column(n).to_numpy() for n in ("key", "low", "high")]
            parts = batch.column("part").to_numpy()
            new = np.flatnonzero(np.r_[True, np.any([x[1:] != x[:-1] for x in ends], axis=0)])
            for start, stop in zip(new, [*new[1:], len(items)]):
                this = tuple(x[start] for x in ends)
                if waiting and this != pair:
                    yield links()
                    waiting = []
                pair = this
                waiting.append((parts[start:stop], items[start:stop], values[start:stop]))
        if waiting:
            yield links()

    return run


def link_within_groups(rows: DataFrame, near: Callable, prepare: Callable | None = None, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all alike members of each group.

    ``rows`` has ``key`` and ``item``, both long, and optionally ``value``.
    ``near(x, y)`` gets two arrays of values (without ``value``: items) and
    says for each pair whether it is alike; ``prepare`` turns an Arrow column
    of values into such an array.  Rows of a large group pass through one
    task, ``block`` at a time; its parts then meet in pairs across tasks.
    """
    checkpoint_root(rows.sparkSession)
    prepare = prepare or (lambda column: column.to_numpy(zero_copy_only=False))
    found = (
        rows.repartition("key")
        .sortWithinPartitions("key", "item")
        .mapInArrow(_compare(near, prepare, block), "a long, b long, key long, part long")
        .checkpoint()
    )
    links = found.where("part IS NULL").select("a", "b")
    members = found.where("part IS NOT NULL").select("key", "part", F.col("a").alias("item"))
    last = members.groupBy("key").agg(F.max("part").alias("last")).where("last > 0").checkpoint()
    if last.isEmpty():
        return links
    if "value" in rows.columns:
        members = members.join(rows.distinct(), ["key", "item"])
    other = F.explode(F.sequence(F.lit(0), F.col("last").cast("int"))).alias("other")
    pairs = members.join(last, "key").select("*", other).where("other <> part").drop("last")
    pairs = pairs.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    across = (
        pairs.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "part")
        .mapInArrow(_compare_parts(near, prepare), "a long, b long, key long, part long")
    )
    return links.unionByName(across.select("a", "b"))
