"""Repeated passages: planted copies, brute force over paragraphs, odd rows."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa

from topicsift.llm import passages


def prose(rng, words):
    """Invented sentences, made up for the test."""
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(4, 22))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return out


def test_passages_pasted_into_other_text_are_found(spark):
    rng = random.Random(4)
    docs, planted = [], set()
    for n in range(40):
        passage = prose(rng, 55)
        for copy in range(2):
            host = prose(rng, 200)
            at = rng.randint(0, len(host))
            docs.append((2 * n + copy, " ".join(host[:at] + passage + host[at:])))
            planted.add(2 * n + copy)
    docs += [(1000 + n, " ".join(prose(rng, 250))) for n in range(40)]
    found = passages.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    ids = {r["doc_id"] for r in found}
    assert ids <= planted and len(ids) >= 0.95 * len(planted)
    assert all(sum(r["kept"] for r in group) == 1 for group in by_repeat(found).values())


def test_short_sentences_and_repeated_words_are_found_anywhere(spark):
    rng = random.Random(9)
    docs, planted = [], set()
    for n in range(60):
        passage = [f"{w}." if i % 5 == 4 else w for i, w in enumerate(prose(rng, 51)[:51])]
        if n % 10 == 0:
            passage = [f"again{n}", f"more{n}"][: 1 + n % 20 // 10] * 51
        for copy in range(2):
            host = prose(rng, 120)
            at = rng.randint(0, len(host))
            docs.append((2 * n + copy, " ".join(host[:at] + passage + host[at:])))
            planted.add(2 * n + copy)
    docs += [(1000, "alone " * 300), (1001, " ".join(prose(rng, 60) * 3))]
    found = passages.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    ids = {r["doc_id"] for r in found}
    assert ids <= planted and len(ids) >= 0.95 * len(planted)
    assert {2 * n + copy for n in range(0, 60, 10) for copy in (0, 1)} <= ids


def paragraphs(text):
    words, _, starts, ends = passages.split_paragraphs(text)
    return [(s, e - s, b" ".join(words[s:e])) for s, e in zip(starts.tolist(), ends.tolist())]


def test_whole_passages_are_reported(spark):
    rng = random.Random(12)
    docs, spans = [], {}
    for n in range(40):
        passage = prose(rng, 60)
        for copy in range(3):
            host = prose(rng, 150)
            at = rng.randint(0, len(host))
            docs.append((3 * n + copy, " ".join(host[:at] + passage + host[at:])))
            spans[3 * n + copy] = range(at, at + len(passage))
    found = passages.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    covered = {i: set() for i in spans}
    for r in found:
        covered[r["doc_id"]] |= set(range(r["first_word"], r["first_word"] + r["words"]))
    assert sum(covered[i] >= set(spans[i]) for i in spans) >= 0.9 * len(spans)
    assert sum(len(covered[i] - set(spans[i])) for i in spans) <= 0.01 * sum(map(len, spans.values()))


def test_changed_lines_and_short_texts_are_found(spark):
    rng = random.Random(15)
    docs = []
    for n in range(60):
        line = " ".join(prose(rng, 55)).replace(".", "").split()[:55]
        for copy in range(2):
            docs.append((2 * n + copy, "\n".join([" ".join(prose(rng, 70)), " ".join(line), " ".join(prose(rng, 70))])))
            line[27] = "changed"
    docs += [(1000, "A text of six words only"), (1001, "a text of  six words only"), (1002, "Another text of six words only")]
    found = passages.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    ids = {r["doc_id"] for r in found}
    assert len([i for i in ids if i < 1000]) >= 0.95 * 120
    assert {i for i in ids if i >= 1000} == {1000, 1001}


def by_repeat(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["repeat"], []).append(r)
    return groups


def test_changed_paragraphs_are_grouped_as_by_brute_force(spark):
    rng = random.Random(6)
    lines = []
    for _ in range(15):
        base = "".join(f"{w} " for w in prose(rng, 90)).replace(".", "").split()[:90]
        lines.append(base)
        for _ in range(4):
            edited = list(rng.choice(lines[-3:]))
            edited[rng.randrange(len(edited))] = "changed"
            lines.append(edited)
    docs = [(i, " ".join(line)) for i, line in enumerate(lines)]
    texts = {}
    for _, text in docs:
        texts.update((paragraph, None) for _, _, paragraph in paragraphs(text))
    texts = list(texts)
    sets = passages.shingle_sets(pa.array(texts, pa.binary()))
    seeds = [len(t.split()) == passages.SEED_WORDS for t in texts]
    root = list(range(len(sets)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in itertools.combinations(range(len(sets)), 2):
        if not seeds[i] and not seeds[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    group = {text: find(i) for i, text in enumerate(texts)}
    places = {}
    for doc, text in docs:
        for start, size, paragraph in paragraphs(text):
            places.setdefault(group[paragraph], []).append((doc, start, size))
    expected = {frozenset(widened(p, [t.split() for _, t in docs])) for p in places.values() if len({d for d, _, _ in p}) > 1}
    expected.discard(frozenset())
    found = passages.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {frozenset((r["doc_id"], r["first_word"], r["words"], r["kept"]) for r in g) for g in by_repeat(found).values()}
    assert found == expected


def widened(places, texts):
    """Each place with the words around it that it shares with the first one."""

    def agreeing(one, other):
        return sum(1 for _ in itertools.takewhile(lambda x: x[0].lower() == x[1].lower(), zip(one, other)))

    def around(doc, start, size):
        words, reach = texts[doc], passages.AROUND
        return words[max(0, start - reach) : start][::-1], words[start + size : start + size + reach]

    first, *others = sorted(places)
    left, right = around(*first)
    out, most = [], [0, 0]
    for doc, start, size in others:
        before, after = around(doc, start, size)
        more = agreeing(before, left), agreeing(after, right)
        if size + sum(more) >= passages.PARAGRAPH_WORDS:
            out.append((doc, start - more[0], size + sum(more), False))
            most = [max(x) for x in zip(most, more)]
    if not out:
        return []
    return [*out, (first[0], first[1] - most[0], first[2] + sum(most), True)]


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(25))
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, text), (4, "short one"), (5, text.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS repeat")
    found = passages.find_repeats(docs).collect()
    assert {r["doc_id"] for r in found} == {1, 5}
    assert all(r["copies"] == 3 for r in found)
    assert passages.find_repeats(docs.limit(0)).count() == 0
