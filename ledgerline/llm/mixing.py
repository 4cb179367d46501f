"""Mixing sources to target weights, with a ceiling on how often a source repeats.

Targets come from water filling: every source is offered words in proportion
to its weight; a source that would repeat more than ``max_epochs`` times stops
at that ceiling, and what it leaves is offered to the others, until none is
above its own.  A source then takes every document a whole number of times and
a seeded sample of them once more, chosen so that its words meet the target to
within about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.exact_duplicates import unused_name
from ledgerline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are dealt into this many cells by a seeded hash of their id.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, place, target`` from ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn.  The
    targets add up to ``share`` of all words unless every source is at its ceiling.
    """
    part = F.spark_partition_id()
    ordered = materialize(
        sources.repartitionByRange(F.col("source").isNull(), F.col("source")).withColumn("part", part), "sources"
    )
    before = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")
    )  # one row per partition
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").isNull(), "source"))
    placed = ordered.withColumn("within", within).join(before, "part").withColumn("place", F.col("before") + F.col("within") - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights)).cast("int") + 1)
    placed = materialize(
        placed.select("source", "source_size", "place", weight.alias("weight"), (F.col("source_size") * max_epochs).alias("ceiling")),
        "weighted-sources",
    )
    level, full = 0.0, None
    while True:  # each pass can only add sources that are at their ceiling
        at_ceiling = F.col("ceiling") <= F.col("weight") * level
        held, open_, n_full, total = placed.agg(
            F.sum(F.when(at_ceiling, F.col("ceiling")).otherwise(0.0)),
            F.sum(F.when(~at_ceiling, F.col("weight")).otherwise(0.0)),
            F.sum(at_ceiling.cast("long")),
            F.sum("source_size") * share,
        ).first()
        if n_full == full or not open_:
            break
        level, full = max(level, (total - held) / open_), n_full
    return placed.select("source", "source_size", "place", F.least("ceiling", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often each document enters a mix of the sources by weight.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id, size`` (words; a
    null text has none), ``source_size, target`` (both of its source),
    ``repeats`` and ``taken`` (``size * repeats``).  ``repeats`` never exceeds
    ``max_epochs`` rounded up.

    A null source is a source of its own.  Rows that repeat an id are chosen
    together.  The same seed and rows give the same mix, however they are stored.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sources, weights, share, max_epochs), "source-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    whole = F.floor(ratio + 1e-12)
    rows = (
        sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "place", "target", whole.alias("whole"), chance.alias("chance"))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("cell", F.pmod("chance", F.lit(CELLS)))
    )
    cells = rows.groupBy("place", "cell").agg(F.sum("size").alias("cell_size"), F.max("rest").alias("rest"))
    upto = F.sum("cell_size").over(Window.partitionBy("place").orderBy("cell"))  # at most CELLS rows a source
    edges = cells.select("place", "cell", (upto - F.col("cell_size")).alias("before"), upto.alias("upto"))
    decided = rows.join(edges, ["place", "cell"])
    # only the cell in which a source's target falls is ordered row by row
    inside = decided.where("upto <= rest").withColumn("extra", F.lit(1))
    outside = decided.where("upto > rest AND before >= rest").withColumn("extra", F.lit(0))
    running = F.sum("size").over(Window.partitionBy("place").orderBy("chance", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    border = decided.where("upto > rest AND before < rest").withColumn(
        "extra", (F.col("before") + running - F.col("size") / 2 <= F.col("rest")).cast("int")
    )
    repeats = (F.col("whole") + F.col("extra")).cast("int")
    return inside.unionByName(outside).unionByName(border).select(
        "doc_id", "size", "source_size", "target", repeats.alias("repeats"), (F.col("size") * repeats).alias("taken")
    )


def repeat_documents(docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` says; all columns stay.

    Rows without an id are mixed by the sample of the empty id.
    """
    times, name, time = (unused_name(docs, c) for c in ("times", "name", "time"))
    mix = mix_sources(docs, weights, share, max_epochs, seed).groupBy(F.col("doc_id").alias(name)).agg(F.max("repeats").alias(times))
    rows = docs.join(mix, F.col("doc_id").eqNullSafe(F.col(name))).where(F.col(times) > 0)
    return rows.withColumn(time, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)
