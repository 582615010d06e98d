"""Mix sources to target weights along a curriculum that changes over training.

Each source gets a weight, and the weights share out the size of the whole corpus. A
source gives at most ``most_repeats`` times its own size; what it can't give is shared
among the others by weight. Over the training run a source's weight may rise or fall
(its ramp) around that mean. The integral of this schedule is the source's cumulative
demand; inverting it at the place where a document starts gives the document's training
position, a number from 0 (first) to 1 (last). Documents are sorted by it across the
cluster.

Within a source documents stand in the order of a hash. A source that must give 2.3 times
its size gives every document twice, and the first documents in that order, up to 0.3 of
its size, a third time; two more documents are chosen to fill what is left. The order is summed
up in two levels (1,024 ranges of the hash, then documents inside one), so that a source
with a large part of the corpus is never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def source_targets(sources: DataFrame, weights: Sequence[float], ramps: Sequence[float],
                   most_repeats: float) -> DataFrame:
    """Add ``target`` and ``ramp`` to ``sources`` (source, name, source_size), one row for each source.

    Weights and ramps go to the sources by code point, a null source last, and repeat.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), (turn % len(values) + 1).cast("int"))
    # The level that fills the corpus: sources whose limit lies below it give their limit,
    # the others their weight times the level.
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    limited = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sources.withColumns({"weight": pick(weights), "ramp": pick(ramps)})
            .withColumn("level", (F.sum("source_size").over(everything) - limited) / others)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .select("name", "source_size", "ramp", "target"))


def mix_sources(documents: DataFrame, source: Column, size: Column, order: Column,
                weights: Sequence[float] = (1, 2, 3), ramps: Sequence[float] = (-0.5, 0, 0.5),
                most_repeats: float = 3.0) -> DataFrame:
    """Decide how often and when training reads each document.

    Returns ``document`` (the given row), ``size``, ``source_size``, ``target`` (of its
    source), ``copies``, ``taken`` (size times copies) and ``positions`` (one for each copy),
    sorted by first position, documents that are not taken last. ``order`` is a hash that
    shuffles the documents of a source; equal rows may stand in for each other. A document of
    size 0 counts as taken along with its neighbours. An empty table gives an empty result.
    """
    part, name = F.shiftrightunsigned(order, 54), F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    keys = [name.alias("name"), part.alias("part"), order.alias("order"), size.alias("size")]
    parts = (documents.select(source.alias("source"), name.alias("name"), part.alias("part"), size.alias("size"))
             .groupBy("source", "name", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source", "name").agg(F.sum("part_size").alias("source_size")),
                             weights, ramps, most_repeats)
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.drop("source").withColumn("earlier", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
                   .join(targets, "name"), "mix-parts")

    # The last round takes documents in order while they fit, then two more that best fill the gap they leave.
    places = stored(_placed(documents.select(*keys), parts).select("name", "part", "size", "start", "last_round"), "mix-places")
    full = places.where(F.col("start") + F.col("size") <= F.col("last_round")).groupBy("name").agg(
        F.max(F.col("start") + F.col("size")).alias("filled"))
    parts = (parts.join(full, "name", "left").fillna(0, ["filled"])
             .withColumns({"border": F.col("filled"), "fillers": F.array().cast("array<bigint>")}))
    gap = F.col("last_round") - F.col("filled")
    for fits in (F.col("size") <= gap, F.abs(gap - F.col("size")) < gap):
        filler = (places.where(F.col("size") > 0)
                  .join(parts.select("name", "part", "filled", "border", "fillers"), ["name", "part"])
                  .where((F.col("start") >= F.col("border")) & ~F.array_contains("fillers", F.col("start")) & fits)
                  .groupBy("name").agg(F.min(F.struct(F.abs(gap - F.col("size")), "start", "size")).alias("next")))
        parts = stored(parts.join(filler, "name", "left").withColumns({
            "filled": F.col("filled") + F.coalesce("next.size", F.lit(0)),
            "fillers": F.concat("fillers", F.array_compact(F.array("next.start")))}).drop("next"), "mix-parts")

    extra = (F.col("start") + F.col("size") <= F.col("last_round")) | (
        (F.col("size") > 0) & F.array_contains("fillers", F.col("start")))
    demand = lambda copy: F.least(F.lit(1.0), F.greatest(F.lit(0.0),
        (copy * F.col("source_size") + F.col("start")) / F.greatest(F.col("target"), F.lit(1.0))))
    flat = 1 - F.col("ramp")
    # The schedule w * (1 + ramp * (2t - 1)) has the integral w * (ramp * t^2 + (1 - ramp) * t).
    when = lambda copy: 2 * demand(copy) / (flat + F.sqrt(flat * flat + 4 * F.col("ramp") * demand(copy)))
    return (_placed(documents.select(F.struct("*").alias("document"), *keys), parts)
            .withColumn("copies", (F.col("whole_rounds") + extra.cast("int")).cast("int"))
            .withColumn("positions", F.when(F.col("copies") > 0, F.transform(
                F.sequence(F.lit(0), F.col("copies") - 1), when)).otherwise(F.array().cast("array<double>")))
            .withColumn("position", F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)))
            .repartitionByRange("position", "order").sortWithinPartitions("position", "order")
            .select("document", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), "positions"))


def _placed(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the size of the documents before each one in its source (``start``), the number of times that the
    mix reads the whole source, and the size that it takes in one more, partial round."""
    inside = Window.partitionBy("name", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return rows.join(parts, ["name", "part"]).withColumns({
        "start": F.col("earlier") + F.coalesce(F.sum("size").over(inside), F.lit(0)),
        "whole_rounds": F.floor(ratio + 1e-12),
    }).withColumn("last_round", F.greatest(F.lit(0.0), F.col("target") - F.col("whole_rounds") * F.col("source_size")))
