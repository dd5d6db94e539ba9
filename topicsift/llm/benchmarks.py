"""Benchmark questions in training text, also with other names and numbers.

Texts become templates: names of any length and numbers with their units turn
into typed placeholders, other words into lower case without punctuation.  A
document that shares most of an item's template windows, close together, holds
the item or a variant of it, also if words were added or dropped between them.
The slots decide whether it is a real variant: each name or number of the item
must stand for the same one of the document wherever it occurs.  Items that
are too short for this, or hold little but names and numbers, are found where
all their words stand in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsift.session import checkpoint_root
from topicsift.sources.tables import read_table

WINDOW = 8  # words or placeholders
MIN_LITERALS = 4  # words of a window that are no placeholders
MIN_SHARE = 0.5  # of an item's windows
_BROADCAST_WINDOWS = 1_000_000  # 40 bytes each

NUMBER, CONTINUED, NAME = "\u0001", "\u0002", "\u0003"
UNITS = (
    "%|percent|mm|cm|m|km|mg|g|kg|ml|l|ms|s|min|h|seconds?|minutes?|hours?|days?|weeks?|months?|years?|inch(?:es)?|"
    "feet|foot|yards?|miles?|ounces?|pounds?|tons?|grams?|kilograms?|meters?|metres?|kilometers?|kilometres?|"
    "liters?|litres?|cents?|dollars?|euros?|degrees?"
)
_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _tokens(text: Column, dropped: str = _PUNCTUATION) -> Column:
    """Words without ASCII punctuation; a word of nothing else disappears."""
    spaced = F.translate(text, "\t\n\x0b\f\r" + dropped, " " * 5)
    return F.filter(F.split(spaced, " "), lambda t: t != "")


def words(text: Column) -> Column:
    return _tokens(F.lower(text))


def _marked(text: Column) -> Column:
    """``text`` with placeholders.

    A name is a capitalised word or the first word of a sentence, since names
    often stand there.  Further words of a name, and the unit after a number,
    are ``CONTINUED``.
    """
    numbers = F.regexp_replace(text, r"(?<!\S)[^\s\p{L}\p{N}]*\p{N}\S*", NUMBER)
    units = F.regexp_replace(numbers, rf"(?i)(?<={NUMBER}\s)(?:{UNITS})(?=[\s.,;:!?)]|$)", CONTINUED)
    end = r"\S*(?<![.,;:!?])"  # punctuation parts names
    names = F.regexp_replace(
        units, rf"(?<!\S)[^\s\p{{L}}]*\p{{Lu}}{end}|(?:^|(?<=[.!?]\s)|(?<=\n))[^\s\p{{L}}]*\p{{L}}{end}", NAME
    )
    return F.lower(F.regexp_replace(names, rf"{NAME}(?<={NAME}\s{NAME})", CONTINUED))


def template(text: Column) -> Column:
    """The words of ``text``, with one placeholder for each name and each number."""
    return _tokens(_marked(text), _PUNCTUATION + CONTINUED)


def _parts(text: Column) -> Column:
    """For each token of ``template(text)``: ``token``, the place ``word`` of its first word, and its ``words``.

    A number and its unit count as one word, however they are spaced.
    """

    def listed(both: Column) -> Column:
        marks, own = both["marks"], both["own"]
        ends = F.filter(F.sequence(F.lit(0), F.size(marks)), lambda i: ~F.coalesce(F.get(marks, i) == CONTINUED, F.lit(False)))

        def part(start: Column, end: Column) -> Column:
            held = F.slice(own, start + 1, end - start)
            token = F.get(marks, start)
            held = F.when(token == NUMBER, F.array(F.array_join(held, ""))).otherwise(held)
            return F.struct(token.alias("token"), start.alias("word"), held.alias("words"))

        return _bound(ends, lambda at: F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at)), part))

    return _bound(F.struct(_tokens(_marked(text)).alias("marks"), words(text).alias("own")), listed)


def _windows(tokens: Column, size: int = WINDOW) -> Column:
    """Hash of every window of ``size`` of the ``tokens``, in order."""

    def listed(hashes: Column) -> Column:
        last = F.size(hashes) - size
        starts = F.when(last >= 0, F.sequence(F.lit(0), last))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i + 1, size)))

    return _bound(F.transform(tokens, lambda t: F.xxhash64(t)), listed)


def item_windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item, parts, at, window, windows`` for the windows of each item that say enough."""
    text = F.col(text_col).cast("string")
    tokens = items.select(F.col(item_col).alias("item"), _parts(text).alias("parts")).where(F.size("parts") >= WINDOW)
    listed = tokens.select("item", "parts", F.posexplode(_windows(F.col("parts.token"))).alias("at", "window"))
    literal = F.size(F.filter(F.slice("parts", F.col("at") + 1, WINDOW), lambda p: ~p["token"].isin(NUMBER, NAME)))
    told = listed.where(literal >= MIN_LITERALS)
    sizes = told.groupBy("item", "parts").agg(F.count(F.lit(1)).alias("windows"))
    return told.join(sizes, ["item", "parts"])


def _occurrences(found: DataFrame) -> DataFrame:
    """``id, item, taken, share``: windows of an item that lie close together in a document.

    ``found`` has ``id, item, shift, at, windows, tokens``: windows ``at`` that
    lie ``shift`` further on in the document than in the item.  Added and
    dropped words change the shift, by less than half an item; more means
    another occurrence.  ``taken`` lists ``at`` and ``place`` of each window
    once, those of the most common shift first.
    """
    order = Window.partitionBy("id", "item").orderBy("shift")
    far = F.coalesce(F.col("shift") - F.lag("shift").over(order) > F.col("tokens") / 2, F.lit(False))
    part = F.struct((-F.size("at")).alias("fewer"), "shift", "at")
    parts = (
        found.withColumn("far", far.cast("int"))
        .withColumn("occurrence", F.sum("far").over(order))
        .groupBy("id", "item", "occurrence")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"), F.first("windows").alias("windows"), F.sum(F.size("at")).alias("most"))
        .where(F.col("most") >= MIN_SHARE * F.col("windows"))
    )

    def add(taken: Column, part: Column) -> Column:
        more = F.transform(part["at"], lambda a: F.struct(a.alias("at"), (a + part["shift"]).alias("place")))
        free = lambda w: ~F.exists(taken, lambda t: (t["at"] == w["at"]) | (t["place"] == w["place"]))
        return F.concat(taken, F.filter(more, free))

    taken = F.aggregate("parts", F.expr("CAST(array() AS array<struct<at: int, place: int>>)"), add)
    return (
        parts.select("id", "item", taken.alias("taken"), "windows")
        .withColumn("share", F.size("taken") / F.col("windows"))
        .where(F.col("share") >= MIN_SHARE)
        .drop("windows")
    )


def _pairs(parts: Column, own: Column, taken: Column) -> Column:
    """``item, doc, same`` for the names and numbers in the windows found.

    Names of as many words are compared word by word.  Text around the item may
    lengthen its first and last name, which changes nothing.
    """

    def of(part: Column, at: Column) -> Column:
        window = F.get(F.filter(taken, lambda w: (w["at"] <= at) & (at < w["at"] + WINDOW)), F.lit(0))

        def both(doc: Column) -> Column:
            item, whole = F.array_join(part["words"], ""), F.array_join(doc, "")
            same = (item == whole) | ((at == 0) & whole.endswith(item)) | ((at == F.size(parts) - 1) & whole.startswith(item))
            each = F.zip_with(part["words"], doc, lambda i, d: F.struct(i.alias("item"), F.array(d).alias("doc"), (i == d).alias("same")))
            one = F.array(F.struct(item.alias("item"), doc.alias("doc"), same.alias("same")))
            return F.when(F.size(part["words"]) == F.size(doc), each).otherwise(one)

        found = _bound(F.get(own, window["place"] + at - window["at"])["words"], both)
        return F.when(part["token"].isin(NUMBER, NAME) & window.isNotNull(), found).otherwise(F.array())

    return F.flatten(F.transform(parts, of))


def _consistent(pairs: Column) -> Column:
    """Whether all that stands for one value of the item has a word in common."""

    def shared(value: Column) -> Column:
        docs = F.transform(F.filter(pairs, lambda p: p["item"] == value), lambda p: p["doc"])
        return F.size(F.aggregate(docs, F.get(docs, F.lit(0)), F.array_intersect)) > 0

    return F.forall(F.array_distinct(F.transform(pairs, lambda p: p["item"])), shared)


def _verbatim(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """``id, item, first_word`` wherever all ``words`` of an item stand in a row; None without items.

    The first words of an item, ``WINDOW`` at most, are looked up by their
    hash, and those of longer items are then compared in full.
    """
    items = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW))).where("size > 0").checkpoint()
    out = None
    for size in sorted(r["size"] for r in items.select("size").distinct().collect()):
        start = F.get(_windows(F.slice("words", 1, size), size), F.lit(0))
        wanted = items.where(F.col("size") == size).select("item", "words", start.alias("window"))
        places = texts.select("id", F.posexplode_outer(_windows(words(F.col("text")), size)).alias("first_word", "window"))
        found = places.join(wanted, "window")
        if size == WINDOW:
            here = F.slice(words(F.col("text")), F.col("first_word") + 1, F.size("words"))
            found = found.join(texts, "id").where(here == F.col("words"))
        found = found.groupBy("id", "item").agg(F.min("first_word").alias("first_word"))
        out = found if out is None else out.unionByName(found)
    return out


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Items that occur in documents: ``id, item, share, first_word, changed``.

    ``share`` is the part of the item's windows found, ``first_word`` where
    the item starts in the document (counted in words, negative if its start
    is missing) and ``changed`` whether any name, number or unit differs.  An
    item that occurs several times is listed once, with its best occurrence.
    Null texts hold nothing, and rows with a null id are not searched.  Items
    without a window that says enough are found word for word only.
    Rows that share an id are searched as if they were one document each.
    """
    checkpoint_root(docs.sparkSession)
    known = item_windows(items, item_col, item_text_col).checkpoint()
    wanted = known.select("item", "at", "window", "windows", F.size("parts").alias("tokens"))
    if wanted.count() <= _BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    found = (
        texts.select("id", F.posexplode_outer(_windows(template(F.col("text")))).alias("place", "window"))
        .join(wanted, "window")
        .groupBy("id", "item", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("at"), F.first("windows").alias("windows"), F.first("tokens").alias("tokens"))
    )
    found = _occurrences(found).checkpoint()

    def compared(own: Column) -> Column:
        """Place of the item's first word, and its names and numbers beside those of the document."""
        first = F.array_min("taken")
        start = first["place"] - first["at"]
        lead = F.size(F.get("parts", F.lit(0))["words"])
        met = F.get(own, start)
        word = F.when(start < 0, start).otherwise(met["word"] + F.greatest(F.size(met["words"]) - lead, F.lit(0)))
        return F.struct(word.alias("first_word"), _pairs(F.col("parts"), own, F.col("taken")).alias("pairs"))

    held = (
        texts.join(found, "id")
        .join(known.select("item", "parts").distinct(), "item")
        .select("id", "item", "share", _bound(_parts(F.col("text")), compared).alias("met"))
        .select("id", "item", "share", "met.*")
        .where(_bound(F.col("pairs"), _consistent))
        .withColumn("changed", F.exists("pairs", lambda p: ~p["same"]))
    )
    own = F.col(item_text_col).cast("string")
    listed = items.select(F.col(item_col).alias("item"), words(own).alias("words"), _parts(own).alias("parts"))
    plain = listed.where("item IS NOT NULL").join(known.select("item", "parts").distinct(), ["item", "parts"], "left_anti")
    whole = _verbatim(texts, plain.select("item", "words"))
    held = held.select("id", "item", "share", "first_word", "changed")
    if whole is not None:
        held = held.unionByName(whole.withColumns({"share": F.lit(1.0), "changed": F.lit(False)}))
    best = F.max(F.struct("share", (~F.col("changed")).alias("same"), (-F.col("first_word")).alias("before")))
    return (
        held.groupBy("id", "item")
        .agg(best.alias("best"))
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_col),
            "best.share",
            (-F.col("best.before")).alias("first_word"),
            (~F.col("best.same")).alias("changed"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = find_items(docs, items, id_col, text_col).select(F.col(id_col).alias("_held")).distinct()
    return docs.join(held, docs[id_col] == held["_held"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` in ``documents``."""
    return find_items(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
