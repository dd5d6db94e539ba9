"""Mixing sources to target weights by pivotal rounding.

A source that should give a share ``p`` of its words gives every document
the expected number of copies ``p``.  The whole part is certain; the
fractions are rounded by the pivotal method: two documents meet, and mass
moves from one to the other in a random direction until one of the two is
integral.  Words are conserved in each meeting, so a source's total stays
at its target until a single document is left over.

The meetings form a reduction tree.  Documents meet within blocks of a
bounded size, each block hands its one undecided document to the next
level, and so on until one is left per source.  A source with a third of
all rows is many blocks, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsift.llm.text import word_count
from topicsift.session import checkpoint_root
from topicsift.sources.tables import read_table

MAX_REPEATS = 3
BLOCK = 256
_EPS = 1e-9


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: ``source, source_size, units, target``.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating.  They
    share the total by weight, but none gets more than ``max_repeats`` times
    its size.  Take the sources in the order in which they reach that limit:
    the words left per unit of weight rise while the sources before are
    limited and fall once one is not, so their maximum is the level at which
    all others share.  One row per source goes through the windows.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("units"))
        .withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))
        .withColumn("ratio", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("weights"))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "units", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _meet(state: Column, new: Column, seed: Column) -> Column:
    """Fold one document into ``state`` (open: the undecided one; done: the decided)."""
    a, b = state["open"], new
    up = F.least((1 - a["share"]) * a["size"], b["share"] * b["size"])
    down = F.least(a["share"] * a["size"], (1 - b["share"]) * b["size"])
    gain = F.when(_uniform(seed, a["unit"], b["unit"]) * (up + down) < down, up).otherwise(-down)

    def moved(doc: Column, by: Column) -> Column:
        share = doc["share"] + by / doc["size"]
        share = F.when(share < _EPS, 0.0).when(share > 1 - _EPS, 1.0).otherwise(share)
        return F.struct(doc["unit"].alias("unit"), doc["size"].alias("size"), share.alias("share"))

    met = F.struct(moved(a, gain).alias("a"), moved(b, -gain).alias("b"))
    integral = lambda doc: (doc["share"] == 0.0) | (doc["share"] == 1.0)
    nobody = F.lit(None)

    def settled(pair: Column) -> Column:
        x, y = pair["a"], pair["b"]
        both = integral(x) & integral(y)
        return F.struct(
            F.when(both, nobody).when(integral(x), y).otherwise(x).alias("open"),
            F.concat(state["done"], F.when(both, F.array(x, y)).when(integral(x), F.array(x)).otherwise(F.array(y))).alias("done"),
        )

    first = F.struct(moved(b, F.lit(0.0)).alias("open"), state["done"].alias("done"))
    return F.when(a.isNull(), first).otherwise(F.transform(F.array(met), settled)[0])


def round_copies(units: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Round each unit's ``share`` to 0 or 1: ``source, unit, up``.

    ``units`` has source, unit (unique within its source), size (above 0),
    share (between 0 and 1, both excluded) and units, the number of rows of
    its source.  The last document of a source goes to the nearer side.
    """
    checkpoint_root(units.sparkSession)
    kind = "struct<unit:{0},size:double,share:double>".format(units.schema["unit"].dataType.simpleString())
    state = f"struct<open:{kind},done:array<{kind}>>"
    most = units.agg(F.max("units")).first()[0] or 0
    decided, level = [], 0
    while True:
        blocks = F.greatest(F.ceil(F.col("units") / block), F.lit(1))
        last = most <= block
        number = F.lit(0).cast("long") if last else F.pmod(F.xxhash64(F.lit(level), "unit"), blocks)
        doc = F.struct((-F.col("size")).alias("order"), F.col("unit"), F.col("size").cast("double").alias("size"), F.col("share"))
        start = F.struct(F.lit(None).alias("open"), F.array().alias("done")).cast(state)
        mark = F.lit(seed * 64 + level)
        met = (
            units.groupBy("source", number.alias("block"), blocks.alias("units"))
            .agg(F.sort_array(F.collect_list(doc)).alias("docs"))
            .select(
                "source",
                "units",
                F.aggregate("docs", start, lambda s, d: _meet(s, d, mark).cast(state)).alias("met"),
            )
            .checkpoint()
        )
        decided.append(met.select("source", F.inline("met.done")))
        units = met.where("met.open IS NOT NULL").select("source", "units", "met.open.*")
        if last:
            decided.append(units.drop("units"))
            break
        most, level = -(-most // block), level + 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select("source", "unit", (F.col("share") >= 0.5).cast("long").alias("up"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns id, ``size`` (words, null text: 0), ``source``, ``source_size``,
    ``target`` (words the source should give) and ``copies``, 0 to
    ``max_repeats``, for every row.  The same rows and seed give the same
    copies.  Rows of a source that share an id are taken or left together.
    Documents without words fill no target; they get the whole copies of
    their source and at least one.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("unit"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).checkpoint()
    units = rows.where("size > 0").groupBy("source", "unit").agg(F.sum("size").alias("size"))
    targets = source_targets(rows, max_repeats)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(expected + _EPS)
    part = expected - whole
    targets = targets.withColumn("whole", whole).withColumn("part", F.when(part > _EPS, part).otherwise(0.0)).checkpoint()
    shares = targets.where("part > 0").select(F.col("source").alias("s"), "units", F.col("part").alias("share"))
    open_units = units.join(shares, units["source"].eqNullSafe(shares["s"])).drop("s")
    rounded = round_copies(open_units, seed).select(F.col("source").alias("s"), F.col("unit").alias("u"), "up")
    t = targets.withColumnRenamed("source", "s2")
    out = (
        rows.join(t, rows["source"].eqNullSafe(t["s2"]))
        .join(rounded, rows["unit"].eqNullSafe(rounded["u"]) & rows["source"].eqNullSafe(rounded["s"]), "left")
    )
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("up", F.lit(0))).otherwise(F.greatest("whole", F.lit(1)))
    return out.select(F.col("unit").alias(id_col), "size", "source", "source_size", "target", copies.cast("long").alias("copies"))


def take_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with every row as often as the mix takes it."""
    copies = mix_sources(docs, id_col, source_col, text_col, seed=seed)
    copies = copies.groupBy(F.col(id_col).alias("_unit"), F.col("source").alias("_from")).agg(F.max("copies").alias("_copies"))
    same = docs[id_col].eqNullSafe(copies["_unit"]) & docs[source_col].eqNullSafe(copies["_from"])
    taken = docs.join(copies.where("_copies > 0"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
