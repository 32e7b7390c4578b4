"""Mix sources to target weights that change over the course of training.

Each source has a schedule, its weight at equally spaced times from the start
to the end of training. The area under it is the source's share of all words,
and the part of that area up to a time is the share of its words that training
has asked for by then. Inverting this curve gives each document the time at
which its words are due. Documents sorted by that time, over all sources,
follow the schedule at every point of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.llm.common import number_rows, read, store

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target``, the words to take, to sources with ``size`` and ``weight``.

    Targets share the size of all sources by weight, but none is above
    ``most_repeats`` times its source; what that cuts off is shared again
    among the others until none is above.
    """
    limit, weight = F.col("size") * most_repeats, F.col("weight").cast("decimal(28,9)")
    total = sources.agg(F.sum("size")).first()[0] or 0
    share, before = 0.0, None
    while True:
        full = limit <= F.col("weight") * share
        capped, count, weights = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.count_if(full), F.sum(F.when(~full, weight))
        ).first()
        if count == before or not weights:
            return sources.withColumn("target", F.when(full, limit.cast("double")).otherwise(F.col("weight") * share))
        share, before = (total - capped) / float(weights), count if share else None


def area(schedule: Column) -> Column:
    """The mean weight of a schedule, which runs straight from each of its values to the next."""
    parts = F.zip_with(schedule, F.slice(schedule, 2, F.size(schedule)), lambda a, b: (a + b) / 2)
    return F.aggregate(parts, F.lit(0.0), lambda x, y: x + F.coalesce(y, F.lit(0.0))) / (F.size(schedule) - 1)


def demand_curve(schedule: Column) -> Column:
    """Per stretch of a schedule: weights at both ends (a, b), and the area before and after it (low, high)."""
    n = F.size(schedule) - 1
    stretch = lambda i: F.struct(
        schedule[i].alias("a"), schedule[i + 1].alias("b"), i.alias("i"),
        F.aggregate(F.sequence(F.lit(0), i), F.lit(0.0), lambda x, k: x + F.when(k < i, schedule[k] + schedule[k + 1]).otherwise(0.0) / 2).alias("low"),
    )
    return F.transform(F.sequence(F.lit(0), n - 1), stretch)


def due_time(curve: Column, share: Column) -> Column:
    """The time (0 to 1) by which training has asked for ``share`` (0 to 1) of a source's words."""
    n, last = F.size(curve), F.element_at(curve, -1)
    asked = share * (last["low"] + (last["a"] + last["b"]) / 2)
    on = F.element_at(F.filter(curve, lambda s: (s["low"] <= asked)), -1)
    rest = asked - on["low"]
    # Solves a*t + (b - a)*t*t/2 = rest for the part t of the stretch.
    root = F.sqrt(F.greatest(F.lit(0.0), on["a"] * on["a"] + 2 * (on["b"] - on["a"]) * rest))
    part = F.when(rest > 0, 2 * rest / (on["a"] + root)).otherwise(0.0)
    return F.least(F.lit(1.0), (on["i"] + part) / n)


def mix_sources(
    docs: DataFrame, schedules: DataFrame, most_repeats: int = 3, blocks: int = 64,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Per row, sorted by first use: id, source, size (words), source_size, target, taken and uses.

    ``schedules`` has source and schedule, at least two weights of which one is
    above 0, for every source of ``docs``, null included. A source's documents
    are used in random order, the same on every run, as often as its target
    needs; the last one is cut where the target ends. ``uses`` holds the time
    (0 to 1) and the words of each use; ``taken`` is their sum. Documents that
    the mix leaves out, those without words among them, have no uses and come last.
    """
    sized = store(docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    ))
    totals = sized.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("size"))
    weighted = totals.join(schedules, totals["of"].eqNullSafe(schedules["source"])).select(
        "of", "size", area(F.col("schedule")).alias("weight"), demand_curve(F.col("schedule")).alias("curve")
    )
    sources = store(source_targets(store(weighted), most_repeats)).withColumnRenamed("size", "source_size")

    # Running totals within ranges of a hash, shifted by the ranges before, so that no task holds a source.
    order = F.xxhash64(F.lit("mix"), "id")
    blocked = sized.withColumn("block", F.shiftright((F.shiftright(order, 33) + F.lit(1 << 30)) * F.lit(blocks), 31))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("source", "block").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source", "block").orderBy(order, "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocked.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, placed["source"].eqNullSafe(starts["_source"]) & (placed["block"] == starts["_block"]))
    placed = placed.join(sources, placed["source"].eqNullSafe(sources["of"]))

    budget = F.round("target").cast("long")
    def use(again: Column) -> Column:
        begin = again * F.col("source_size") + F.col("start") + F.col("before")
        words = F.greatest(F.lit(0), F.least(F.col("size"), budget - begin))
        return F.struct(due_time(F.col("curve"), (begin + words / 2) / F.greatest(budget, F.lit(1))).alias("time"), words.alias("words"))
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), use), lambda u: u["words"] > 0)
    return placed.withColumn("uses", uses).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]).alias("taken"), "uses",
    ).orderBy(F.get("uses", F.lit(0))["time"].asc_nulls_last(), id_col)


def training_order(mix: DataFrame) -> DataFrame:
    """One row for each use of a document, in the order of training; ``mix`` comes from ``mix_sources``."""
    return mix.select("*", F.explode("uses").alias("use")).select(
        *(c for c in mix.columns if c not in ("uses", "taken")), F.col("use.words").alias("words"), F.col("use.time").alias("time")
    ).orderBy("time")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in a mix whose sources, by name and null last, weigh 1, 2, 3, 1, 2, 3 and so on.

    Sources that weigh 1 fade out over training, those that weigh 3 grow.
    """
    docs = read(spark, folder, "documents")
    names = docs.select("source").distinct().select("source", F.col("source").isNull().alias("unnamed"), F.lit(0).alias("all"))
    weight = (F.col("position") % 3 + 1).cast("double")
    schedules = number_rows(names, "all", ["unnamed", "source"]).select("source", F.transform(
        F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda t: weight * (1 + t * (weight - 2) / 2)
    ).alias("schedule"))
    return mix_sources(docs, schedules).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("uses", F.lit(0))["time"].alias("first_used")
    )
