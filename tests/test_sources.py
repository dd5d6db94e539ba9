"""Round trips of the readers and writers on small hand-made files."""

from __future__ import annotations

import json

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql.types import ArrayType

from topicsift.sources import sinks
from topicsift.sources.collection import collection_articles, scan_collection
from topicsift.sources.csv import scan_csv


def test_collection_export_round_trip(spark, tmp_path):
    # Made-up documents for the test, shaped like a document-store export.
    docs = [
        {"_id": {"$oid": "65925000000000000000000a"}, "article_id": 2**33 + 1, "category": "tech",
         "title": 'He said "yes"', "summary": "line one\nline two\r\n ünï ΣΑΣ 🙂"},
        {"_id": {"$oid": "65925000000000000000000b"}, "article_id": 2**33 + 2, "summary": "only summary"},
        {"_id": {"$oid": "65925000000000000000000c"}, "article_id": 2**33 + 3, "category": "", "title": "", "summary": ""},
    ]
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part-0.json").write_text("\n".join(json.dumps(d, ensure_ascii=False) for d in docs) + "\n", encoding="utf-8")
    got = sorted(collection_articles(scan_collection(spark, str(folder))).collect())
    expected = [
        (2**33 + 1, "65925000000000000000000a", "tech", 'He said "yes"', "line one\nline two\r\n ünï ΣΑΣ 🙂"),
        (2**33 + 2, "65925000000000000000000b", None, None, "only summary"),
        (2**33 + 3, "65925000000000000000000c", "", "", ""),
    ]
    assert [tuple(r) for r in got] == expected


def test_latin1_csv_round_trip(spark, tmp_path):
    # Made-up records for the test, with the dirt a spreadsheet export carries.
    content = (
        'category,summary\n'
        '"Tech ","a ""quoted"" word, and a comma"\n'
        ',NA\n'
        '"","N/A"\n'
        'NA,"two\nlines é ß £ ° «»"\n'
        'sport,plain\n'
        'sport,plain\n'
        'null,#N/A\n'
        ' food ,"  spaced  "\n'
    )
    path = tmp_path / "news.csv"
    path.write_bytes(content.encode("iso-8859-1"))
    got = [tuple(r) for r in scan_csv(spark, str(path)).collect()]
    assert sorted(got, key=repr) == sorted([
        ("Tech ", 'a "quoted" word, and a comma'),
        (None, None),
        (None, None),
        (None, "two\nlines é ß £ ° «»"),
        ("sport", "plain"),
        ("sport", "plain"),
        (None, None),
        (" food ", "  spaced  "),
    ], key=repr)


def test_append_keeps_vectors_and_arrays(spark, tmp_path):
    rows = [(1, SparseVector(5, {0: 1.0, 3: 2.0}), ["a", "", "b"]), (2, SparseVector(5, {}), [])]
    df = spark.createDataFrame(rows, ["id", "v", "t"])
    target = str(tmp_path / "table")
    sinks.append_table(df, target)
    sinks.append_table(df, target)
    back = spark.read.parquet(target)
    assert isinstance(back.schema["v"].dataType, VectorUDT)
    assert isinstance(back.schema["t"].dataType, ArrayType)
    assert sorted((r["id"], r["v"], tuple(r["t"])) for r in back.collect()) == sorted(
        [(i, v, tuple(t)) for i, v, t in rows] * 2
    )


def test_json_sink_unwraps_vectors(spark, tmp_path):
    df = spark.createDataFrame([(1, SparseVector(3, {1: 4.0}))], ["id", "v"])
    target = str(tmp_path / "json")
    sinks.append_table(df, target, format="json")
    back = spark.read.json(target).first()
    assert back["v"]["size"] == 3 and back["v"]["indices"] == [1] and back["v"]["values"] == [4.0]
