"""The saved text classifier: save and reload, batch and stream scoring, restarts."""

from __future__ import annotations

from pyspark.sql import functions as F
from topicsift.plans import webroute as W
from topicsift.sources import sinks
from topicsift.streaming import featurize, scoring

# Made-up training texts for the test: three topics with distinct words.
TOPICS = {
    "sport": "goal match team league player score",
    "tech": "chip code software cloud device data",
    "food": "bread recipe cheese soup oven taste",
}


def _training_rows(spark):
    rows = []
    i = 0
    for cat, words in TOPICS.items():
        w = words.split()
        for j in range(12):
            i += 1
            text = " ".join(w[(j + k) % len(w)] for k in range(4))
            rows.append((i, cat, f"RT {text.upper()} http://x.example/{j} [+{j} chars]"))
    return spark.createDataFrame(rows, "article_id long, category string, summary string")


def _model(spark):
    model, vocab = W.fit_text_classifier(_training_rows(spark))
    return model, vocab


MESSAGES = [
    (1, "2024-01-01 00:00:00", "web", "goal match"),
    (2, "2024-01-01 01:00:00", "api", "CHIP CODE"),
    (3, "2024-01-01 02:00:00", "web", None),
    (4, "2024-01-01 03:00:00", "batch", ""),
    (5, "2024-01-01 04:00:00", "mobile", "zzz qqq"),
    (2, "2024-01-01 01:00:00", "api", "CHIP CODE"),
    (6, "2023-12-30 00:00:00", "web", "bread soup\t\n"),
    (7, "2024-01-02 00:00:00", "web", "chip code"),
    (1, "2024-01-01 00:00:00", "web", "goal match"),
]


def _messages(spark, rows=MESSAGES):
    return spark.createDataFrame(rows, "msg_id long, sent_at string, channel string, message string").withColumn(
        "sent_at", F.to_timestamp("sent_at")
    )


def test_scoring_rules(spark):
    model, vocab = _model(spark)
    got = {r["msg_id"]: r["category"] for r in W.score_messages(model, _messages(spark)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    assert got[1] == "sport" and got[2] == "tech" and got[6] == "food"
    assert got[2] == got[7]
    assert got[3] is None
    assert got[4] is not None and got[4] == got[5]
    terms = {r["term"] for r in vocab.collect()}
    assert "http" not in " ".join(terms) and "goal" in terms


def test_save_reload_predicts_the_same(spark, tmp_path):
    model, _ = _model(spark)
    folder = str(tmp_path / "model")
    sinks.save_model(model, folder)
    reloaded = sinks.load_model(folder, spark.newSession())
    msgs = _messages(spark).select("msg_id", F.col("message").alias("summary"))
    a = sorted(W.score_text(model, msgs, ["msg_id"]).collect())
    b = sorted(W.score_text(reloaded, msgs, ["msg_id"]).collect())
    assert a == b


def test_stream_equals_batch_across_a_restart(spark, tmp_path):
    model, _ = _model(spark)
    msgs = _messages(spark)
    source, sink, checkpoint = (str(tmp_path / p) for p in ("in", "out", "ck"))
    msgs.limit(0).write.parquet(source)
    first, second = MESSAGES[:4], MESSAGES[4:]
    _messages(spark, first).write.mode("append").parquet(source)
    stream = scoring.message_stream(spark, source, max_files_per_trigger=1)
    scoring.start_scoring(model, stream, sink, checkpoint).awaitTermination()
    for row in second:
        _messages(spark, [row]).write.mode("append").parquet(source)
    stream = scoring.message_stream(spark, source, max_files_per_trigger=2)
    scoring.start_scoring(model, stream, sink, checkpoint).awaitTermination()
    scoring.start_scoring(model, scoring.message_stream(spark, source), sink, checkpoint).awaitTermination()
    streamed = sorted((r["msg_id"], r["category"]) for r in spark.read.parquet(sink).collect())
    batch = sorted((r["msg_id"], r["category"]) for r in W.score_messages(model, msgs).collect())
    assert streamed == batch


def test_featurize_stream_exactly_once(spark, tmp_path):
    schema = "article_id long, category string, title string, summary string, extra string"
    rows = [
        (1, "Sport", "A title", "Goal  match [x] rt", "e"),
        (2, "news", "t", "s", "e"),
        (3, "tech", "t", "chip", None),
        (4, "tech", "", "", "e"),
        (5, "food", "t", "bread soup oven", "e"),
    ]
    source, sink, checkpoint = (str(tmp_path / p) for p in ("in", "out", "ck"))
    for part in (rows[:2], rows[2:4], rows[4:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(source)
        stream = featurize.article_stream(spark, source, schema, max_files_per_trigger=1)
        featurize.start_featurizing(stream, sink, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("article_id", "category", "summary", "summary_bi").collect())
    assert [r[0] for r in got] == [1, 4, 5]
    assert got[0][1:] == ("sport", ["goal", "", "match", "", "rt"], ["goal ", " match", "match ", " rt"])
    assert got[1][1:] == ("tech", [""], [])


def test_csv_rows_number_in_file_order(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up records for the test, split over two files.
    (folder / "part-00000.csv").write_bytes('category,summary\na,"x\ny"\nb,z\n'.encode("iso-8859-1"))
    (folder / "part-00001.csv").write_bytes("category,summary\nc,w\nd,v\n".encode("iso-8859-1"))
    got = [(r["row"], r["category"]) for r in W.csv_rows(W.scan_csv(spark, str(folder))).orderBy("row").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
