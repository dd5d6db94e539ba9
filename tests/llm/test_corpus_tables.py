"""Copies, shards, mixing, addresses, archives, benchmarks and quality on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from topicsift.llm import addresses, archives, benchmarks, copies, extendible, mixing, quality, shards


@pytest.fixture
def odd_docs(spark):
    rows = [(1, "a b", "s"), (2, " a\tb ", "s"), (3, None, None), (4, "", "t"), (5, "x " * 9000, "t"), (None, "a b", "s"), (5, "c", "t")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS bucket", "2 AS share")


def test_copies_against_brute_force(spark, odd_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    groups = {}
    for r in docs.select("doc_id", "text").collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r["text"] or ""), []).append((-len(r["text"] or ""), r["doc_id"]))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items()
        for _, i in g
    }
    marked = copies.mark_copies(docs, bucket_entries=100)
    assert {tuple(r) for r in marked.drop("chain").collect()} == expected
    assert marked.where("chain <> 1").isEmpty()
    found = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in copies.mark_copies(odd_docs).collect())
    assert found == [(0, 2, 3), (1, 2, 3), (2, 2, 3), (3, 3, 2), (4, 3, 2), (5, 5, 1), (5, 5, 1)]
    assert copies.mark_copies(odd_docs.limit(0)).count() == 0


def test_texts_with_one_hash_are_chained(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    chained = copies.mark_copies(docs, bucket_entries=20, text_hash=lambda text: F.length(text).cast("long") % 10)
    assert chained.where("chain > 1").count() > 100
    assert sorted(chained.drop("chain").collect()) == sorted(copies.mark_copies(docs).drop("chain").collect())


def test_only_heavy_buckets_split(spark):
    rows = spark.range(2000).select(F.shiftleft("id", 40).alias("h"), F.lit(1).alias("w"))
    tree = extendible.build_directory(rows, "h", "w", 50)
    assert max(tree.values()) <= 50 and sum(tree.values()) == 2000
    assert all(tree.get(n, 0) + tree.get(n ^ 1, 51) > 50 for n in tree if n > 1)
    same = spark.range(100).select(F.lit(7).cast("long").alias("h"), F.lit(1).alias("w"))
    assert max(extendible.build_directory(same, "h", "w", 10).values()) == 100


def test_shards_hold_their_limit(spark, odd_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = shards.assign_shards(docs, max_bytes=100_000)
    sums = rows.groupBy("shard").agg(F.sum("text_bytes").alias("n"), F.first("shard_bytes").alias("m")).collect()
    assert rows.count() == docs.count() and len(sums) > 20
    assert all(r["n"] == r["m"] <= 100_000 for r in sums)
    assert shards.assign_shards(odd_docs, max_bytes=10).where("shard IS NULL").count() == 0
    assert shards.assign_shards(odd_docs.limit(0)).count() == 0


def test_each_shard_is_one_file_with_whole_rows(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs = docs.withColumns({"shard": F.lit("old"), "text_bytes": F.lit(1), "_hash": F.lit(5), "__task": F.lit(6)})
    rows = shards.write_shards(docs, str(tmp_path / "out"), max_bytes=100_000)
    files = rows.select("shard", F.input_file_name().alias("file"), F.octet_length("text").alias("n")).groupBy("shard")
    assert all(r["files"] == 1 and r["n"] <= 100_000 for r in files.agg(F.count_distinct("file").alias("files"), F.sum("n").alias("n")).collect())
    kept = ["doc_id", "text", "lang", "source", "_hash", "__task"]
    assert rows.select(kept).exceptAll(docs.select(kept)).isEmpty() and rows.count() == docs.count()
    named = shards.assign_shards(docs, max_bytes=100_000).select("doc_id", "shard")
    assert named.exceptAll(rows.select("doc_id", "shard")).isEmpty()
    assert shards.write_shards(docs.limit(0), str(tmp_path / "none")).count() == 0
    assert [r["shard"] for r in shards.write_shards(docs.limit(3), str(tmp_path / "few")).collect()] == [""] * 3


def test_sources_come_near_their_targets(spark, odd_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = mixing.mix_sources(docs).collect()
    largest = max(r["size"] for r in rows)
    assert {r["copies"] for r in rows} <= {0, 1, 2, 3}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= largest
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert {tuple(r) for r in mixing.mix_sources(docs.repartition(7)).collect()} == {tuple(r) for r in rows}
    assert mixing.mix_sources(odd_docs).count() == 7
    assert mixing.take_copies(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_blocks_follow_redirects_unless_allowed(spark):
    canonical = '<link href="https://bad.example/x/1" rel="canonical">'
    rows = [
        (1, "http://bad.example/x/1", None),
        (2, "http://alias.example/a?p=1#top", canonical),
        (3, "http://third.example/b", '<META http-equiv="refresh" content="0; url=http://alias.example/a?p=1">'),
        (4, "http://sub.Good.example/ok", canonical),
        (5, "http://other.example/", ""),
        (6, None, None),
        (7, "no address", canonical),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host")
    judge = lambda rules: {
        r["page_id"]: (r["rule"], r["verdict"])
        for r in addresses.judge_addresses(pages, spark.createDataFrame(rules, "rule string, verdict string"), addresses.page_links(pages)).collect()
    }
    block = ("bad.example/x/", "block")
    free = (None, "allow")
    found = judge([block])
    assert [found[i] for i in range(1, 8)] == [block, *[(None, "block")] * 3, free, free, free]
    found = judge([block, ("good.example/", "allow")])
    assert [found[i] for i in range(1, 5)] == [block, free, free, ("good.example/", "allow")]


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://h/{i}", f"page {i % 40} " * 200) for i in range(100)] + [(200, None, None), (None, "http://n\nl", ""), (7, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest")
    names = []
    for run in "ab":
        folder = f"file://{tmp_path}/{run}"
        archives.write_archives(pages, folder, range_bytes=30_000, file_bytes=3_000)
        files = sorted((tmp_path / run).glob("*.gz"))
        names.append([(f.name, hashlib.sha1(f.read_bytes()).hexdigest()) for f in files])
    assert names[0] == names[1] and len(names[0]) > 5
    found = archives.read_archives(spark, folder).collect()
    assert len(found) == len(rows)
    held = {r["id"]: r["payload"] for r in found if r["record_type"] == "response" and r["id"] != 7}
    for r in found:
        if r["record_type"] == "revisit" and r["id"] not in (None, 200):
            assert held[r["refers_to"]].decode() == f"page {r['id'] % 40} " * 200
            assert r["payload_bytes"] == len(held[r["refers_to"]])
    assert {r["refers_to"] for r in found if r["id"] is None} == {200}
    empty = f"file://{tmp_path}/empty"
    archives.write_archives(pages.limit(0), empty)
    assert archives.read_archives(spark, empty).count() == 0


def test_benchmark_items_with_other_names_and_numbers(spark):
    # Questions made up for the test.
    item = "Alice has 12 apples and gives 5 of them to Bob before Alice walks 3 km home with the rest of the apples."
    other = item.replace("Alice", "Carol").replace("Bob", "Dave").replace("12", "40").replace("km", "miles")
    mixed_up = other.replace("before Carol", "before Erika")
    filler = "some ordinary words that say nothing at all about fruit "
    rows = [(1, filler * 3 + item), (2, other), (3, mixed_up), (4, filler * 50), (5, None), (6, ""), (None, item), (7, "A " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS at")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["changed"]) for r in benchmarks.find_items(docs, items).collect()}
    assert found == {(1, 1, False), (2, 1, True)}
    assert benchmarks.drop_contaminated(docs, items).count() == len(rows) - 2
    assert benchmarks.find_items(docs, items.limit(0)).count() == 0


def test_two_numbers_of_an_item_may_become_equal(spark):
    # A question made up for the test.
    item = "Alice has 12 apples and gives 5 of them to Bob before Alice walks home with the rest of the apples."
    docs = spark.createDataFrame([(1, item.replace("12", "4").replace("5", "4"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r["changed"] for r in benchmarks.find_items(docs, items).collect()] == [True]


def test_items_with_words_added_or_dropped(spark):
    # A question made up for the test.
    item = (
        "Every morning Anna takes 12 eggs from the barn and sells most of them at the market, then Anna walks "
        "5 km along the river to the mill where she buys flour for the cakes that her brother likes best."
    )
    variants = [
        item,
        item.replace("Anna", "Anna Maria"),
        item.replace("then Anna walks", "then Carol Ann walks").replace("Anna", "Carol"),
        item.replace("5 km", "5km"),
        item.replace("market, then", "market and then"),
        item.replace("walks", "slowly walks").replace("along the river ", ""),
        item.replace("then Anna", "then Erika"),
    ]
    docs = spark.createDataFrame([(i, f"Some more words. {v} And others.") for i, v in enumerate(variants)], "doc_id long, text string")
    found = benchmarks.find_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["changed"] for r in found} == {0: False, 1: True, 2: True, 3: False, 4: False, 5: False}
    assert {r["first_word"] for r in found} == {3}


def test_items_that_are_short_or_hold_no_ordinary_words(spark):
    # Questions made up for the test.
    texts = ["What is 7 times 8?", "12 + 30 - 4 * 2 / 6 + 9 - 1 + 77 = 5", "NAME ALL RIVERS THAT FLOW THROUGH THE OLD TOWN", "?!", None]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(i, f"Some text before. {t} And some after.") for i, t in enumerate(texts[:3])]
    rows += [(10, texts[0].replace("8", "9")), (11, texts[1].replace("77", "78")), (12, "name all rivers"), (13, None), (14, "")]
    found = benchmarks.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {tuple(r) for r in found} == {(i, i, 1.0, 3, False) for i in range(3)}


def test_quality_of_held_out_documents(spark, small_dir, odd_docs):
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet")).select("doc_id", "quality")
    rows = quality.quality_scores(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.9
    assert quality.score_quality(odd_docs, labels.limit(0)).where("score = 0.5").count() == 7
    assert quality.score_quality(odd_docs, odd_docs.select("doc_id")).where("score BETWEEN 0 AND 1").count() == 7
    assert quality.score_quality(odd_docs.limit(0), labels).count() == 0
