"""Phrase counts and collocations against counting in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from topicsift.llm import phrases


def counted(rows):
    """Counts of all phrases of one to four words per language; the empty phrase counts all words."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        of_lang = counts[lang if lang is not None else "und"]
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for n in range(0, 5):
                    if i + n <= len(words):
                        of_lang[tuple(words[i : i + n])] += 1
    return counts


def collocated(counts, min_count, top):
    found = set()
    for lang, of_lang in counts.items():
        candidates = {p: a for p, a in of_lang.items() if len(p) >= 2 and a >= min_count}
        longest = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longest[p[i : i + n]] = max(longest[p[i : i + n]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longest[p] >= 80 * a:
                continue
            score, _, l, r = min(
                (2_000_000 * a // (of_lang[p[:k]] + of_lang[p[k:]]), k, of_lang[p[:k]], of_lang[p[k:]]) for k in range(1, len(p))
            )
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, of_lang[()], -score))
    return found


@pytest.mark.parametrize("range_bytes", [10_000_000, 60_000])
def test_documents_against_brute_force(spark, odd_dir, range_bytes):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("lang", "text")
    counts = counted(tuple(r) for r in docs.collect())
    found = phrases.phrase_counts(docs, "lang", "text", 30, range_bytes).collect()
    expected = {(lang, p, n) for lang, c in counts.items() for p, n in c.items() if n and (n >= 30 or not p)}
    assert len(found) == len(expected)
    assert {(r["lang"], tuple(r["words"]), r["n"]) for r in found} == expected
    if range_bytes > 60_000:
        best = phrases.document_collocations(spark, odd_dir).collect()
        assert len(best) == len({tuple(r) for r in best})
        assert {tuple(r) for r in best} == collocated(counts, 30, 2000)


def test_small_odd_rows(spark, monkeypatch):
    # One word makes up most of the text, and blocks hold few words, so cuts run through its windows.
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    rows = [
        (None, "New York. new york, NEW\tYORK city"), ("und", "new york\nnew york city"), ("de", "É é  É"), ("de", None), ("de", ""),
        ("xx", " ,. \r"), ("en", "a " * 3000), ("en", "a b " * 500), ("en", "x" * 100_000), ("en", "a\x00 日本 a\x00 日本"), ("en", "z"),
    ] * 2
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "text", "1 AS words", "2 AS n").repartition(3)
    counts = counted(rows)
    for range_bytes in (1_000, 10**9):
        table = phrases.phrase_counts(docs, "lang", "text", 3, range_bytes)
        found = table.collect()
        assert {(r["lang"], tuple(r["words"]), r["n"]) for r in found} == {
            (lang, p, n) for lang, c in counts.items() for p, n in c.items() if n >= 3 or not p
        }
    for top in (2, 100):
        assert {tuple(r) for r in phrases.collocations(table, top).collect()} == collocated(counts, 3, top)
    assert phrases.collocations(phrases.phrase_counts(docs.limit(0), "lang", "text")).count() == 0
