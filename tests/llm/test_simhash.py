"""SimHash near duplicates against brute force over all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from topicsift.llm import groups, simhash
from topicsift.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c d", "A b C d e f É é\tg", "x y z w " * 300])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_in_chunks(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_CHUNK", 64)
    assert simhash.fingerprint(text) == whole


def test_fingerprints_within_four_bits_share_an_anchor():
    rng = random.Random(1)
    for _ in range(300):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            other ^= 1 << bit
        at, keys = simhash.anchors(np.array([one, other], np.uint64).view(np.int64))
        assert set(keys[at == 0]) & set(keys[at == 1])


def near_prints(rng, families, size):
    prints = set()
    for _ in range(families):
        now = rng.getrandbits(64)
        for _ in range(size):
            prints.add(now)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                now ^= 1 << bit
    return sorted(prints)


@pytest.mark.parametrize("block", [4, 8192])
def test_links_give_the_components_of_all_pairs(spark, block, monkeypatch):
    prints = near_prints(random.Random(2), 12, 25)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    close = [(a, b) for (a, x), (b, y) in itertools.combinations(zip(signed, prints), 2) if (x ^ y).bit_count() <= 4]
    expected = components(signed, close)
    copies = spark.createDataFrame([(p,) for p in signed], "fingerprint long").mapInArrow(
        simhash._copy_to_anchors, "key long, item long"
    )
    monkeypatch.setattr(groups, "_ROWS", 50)
    links = groups.link_within_groups(copies, simhash.near, block=block).collect()
    assert components(signed, [tuple(r) for r in links]) == expected
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links)).collect()}
    assert found == {n: c for n, c in expected.items() if n in found}
    assert set(found) == {n for pair in close for n in pair}


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base + " end"), (9, None), (7, ""), (8, "other words here now"), (None, base), (5, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 7), (7, 7), (8, 8), (None, 3)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
