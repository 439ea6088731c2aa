"""Mixing sources to target weights by entropy balancing.

Each document gets the rate nearest to 1, in relative entropy and between 0 and
a largest rate, with which its source reaches its target number of words. These
rates are exponential tilts of the document's size with one multiplier per
source, the solution of a convex dual problem. Newton steps find all
multipliers at once, each step one aggregation over the distinct sizes. The
rates are then rounded into whole copies without drifting from the targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are ranked within so many parts, none of which a task must share.
PARTS = 1024
#: Newton steps end when every source is this close to its target, or after so many.
CLOSE, MOST_STEPS = 1e-6, 40


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source (number, source, source_size), a table with one row per source.

    The sources in order of their names weigh `weights`, repeating. They share
    `share` times all words. None gets over `most` times its own words; what is
    beyond goes to the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    cap = F.lit(float(most)) * F.col("source_size")
    by_cap = Window.orderBy("fill", "number")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumns({"weight": weight, "cap": cap})
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumns({"full": F.coalesce(F.sum("cap").over(before), F.lit(0.0)), "heavy": F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)), "total": F.sum("source_size").over(everything)})
        .withColumn("level", (share * F.col("total") - F.col("full")) / F.col("heavy"))
        .withColumn("level", F.min_by("level", F.when(F.col("fill") > F.col("level"), F.col("fill"))).over(everything))
        .select("number", "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def _rate(multiplier: Column, most: float) -> Column:
    """Between 0 and `most`, and 1 for a multiplier of 0."""
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-multiplier * F.col("x")))


def _multipliers(cells: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """The multiplier of each source, by Newton steps that fall back to halving a known range."""
    state = keep(targets.where(F.col("source_size") > 0).select(
        "number", "target", F.col("source_size").alias("gross"), F.lit(0.0).alias("at"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("off")))
    for _ in range(MOST_STEPS):
        words = F.col("n") * F.col("size") * _rate(F.col("at"), most)
        summed = cells.select("number", "size", "n", "x").join(state, "number").groupBy("number").agg(
            F.sum(words).alias("got"), F.sum(words * F.col("x") * (1 - _rate(F.col("at"), most) / most)).alias("slope"),
            *(F.first(x).alias(x) for x in ("target", "gross", "at", "low", "high")))
        short = F.col("got") < F.col("target")
        step = F.col("at") - (F.col("got") - F.col("target")) / F.col("slope")
        inside = F.coalesce(step > F.col("low"), F.lit(True)) & F.coalesce(step < F.col("high"), F.lit(True)) & (F.abs(step - F.col("at")) <= 8)
        beyond = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("at") + F.when(short, 4).otherwise(-4))
        off = F.abs(F.col("got") - F.col("target")) / F.greatest("target", F.lit(1.0))
        state = keep(
            summed.withColumns({"low": F.when(short, F.col("at")).otherwise(F.col("low")), "high": F.when(short, F.col("high")).otherwise(F.col("at")), "off": off})
            .select("number", "target", "gross", F.when((off < CLOSE) | (F.col("slope") <= 0), F.col("at")).when(inside, step).otherwise(beyond).alias("at"), "low", "high", "off"))
        if not state.where((F.col("off") >= CLOSE) & (F.col("target") < most * F.col("gross") * (1 - CLOSE))).limit(1).count():
            break
    return state.select("number", F.col("at").alias("multiplier"))


def _one_more_or_less(cells: DataFrame, most: float) -> DataFrame:
    """Give or take, in each source, the one copy that brings it closest to its target."""
    missing = cells.groupBy("number").agg((F.first("target") - F.sum(F.col("wanted") * F.col("size"))).alias("missing"))
    change = F.signum("missing")
    allowed = F.when((F.col("wanted") + change).between(0, F.col("n") * F.lit(float(most))), F.abs(F.col("missing") - change * F.col("size")))
    helps = F.struct(allowed.alias("left"), "size", change.alias("change"))
    best = cells.join(missing, "number").where(allowed < F.abs("missing")).groupBy("number").agg(F.min(helps).alias("best")).select("number", "best.size", "best.change")
    return cells.join(best, ["number", "size"], "left").select("number", "size", "n", "rate", (F.col("wanted") + F.coalesce("change", F.lit(0.0))).alias("wanted"))


def mix_sources(
    documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, carried: tuple[str, ...] = (),
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns the key, source, size (words), source_size, target, rate, copies
    and the columns `carried`, which also tell rows with one key apart. A null source is a source, the last in order. Documents without
    words are never taken and cost nothing. Every input row gives one row; rows
    that repeat each other count each. An empty table gives an empty one. Other
    columns are ignored. The result doesn't depend on the order of the rows.
    """
    sized = keep(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *carried))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = keep(source_targets(sources, weights, share, most))

    named = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    numbers = targets.select(named.alias("name"), "number", "source_size", "target")
    cells = sized.where("size > 0").groupBy(named.alias("name"), "size").agg(F.count("*").alias("n")).join(numbers, "name")
    cells = keep(cells.select("number", "size", "n", "source_size", "target", (F.col("size") * F.col("n")).alias("words")))
    mean = cells.groupBy("number").agg((F.sum("words") / F.sum("n")).alias("mean"))
    cells = keep(cells.join(mean, "number").withColumn("x", F.col("size") / F.col("mean")))
    full = F.col("target") >= most * F.col("source_size") * (1 - CLOSE)
    cells = cells.join(_multipliers(cells, targets, most), "number").withColumn("rate", F.when(full, F.lit(float(most))).otherwise(_rate(F.col("multiplier"), most)))

    # Copies of all documents of one source and size: the rounding of each size makes up for that of smaller ones.
    order = Window.partitionBy("number").orderBy("size")
    cells = cells.withColumn("until", F.round(F.sum(F.col("n") * F.col("rate")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    cells = cells.withColumn("wanted", F.col("until") - F.coalesce(F.lag("until").over(order), F.lit(0.0)))
    cells = _one_more_or_less(keep(cells.select("number", "size", "n", "rate", "wanted", "target")), most)

    # Which of them get the odd copies: the first by a hash of the key, ranked in parts.
    placed = sized.withColumns({"name": named, "hash": F.xxhash64("key")}).withColumn("part", F.pmod("hash", F.lit(PARTS)))
    counted = placed.where("size > 0").groupBy("name", "size", "part").agg(F.count("*").alias("here")).join(numbers.select("name", "number"), "name")
    by_part = Window.partitionBy("number", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("before", F.coalesce(F.sum("here").over(by_part), F.lit(0))).join(cells, ["number", "size"]).drop("number")
    rank = F.row_number().over(Window.partitionBy("name", "size", "part").orderBy("hash", "key", *carried))
    ranked = placed.withColumn("rank", rank).join(counted, ["name", "size", "part"], "left").join(numbers.drop("number"), "name")
    copies = F.floor(F.col("wanted") / F.col("n")) + (F.col("before") + F.col("rank") <= F.col("wanted") % F.col("n")).cast("long")
    return ranked.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"), F.coalesce(copies, F.lit(0)).alias("copies"), *carried)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes from each document so that sources meet their weights."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")
