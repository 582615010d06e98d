"""Segments of similar rows: k-means over scaled measures, in which every row is with its nearest mean.

Rows are reduced to their different points with counts first. Spark ML finds the
first means; then points move to the nearest mean until (almost) none would move
again. Only the means, a few numbers for each segment, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import shared_dir


def _nearest(point: Column, means: list[list[float]]) -> Column:
    """(squared distance, segment) of the nearest mean; the lowest segment wins a tie."""
    def distance(mean: list[float]) -> Column:
        return sum((point[i] - F.lit(x)) * (point[i] - F.lit(x)) for i, x in enumerate(mean))

    return F.array_min(F.array(*(F.struct(distance(m).alias("distance"), F.lit(i).alias("segment"))
                                 for i, m in enumerate(means))))


def segment_rows(rows: DataFrame, measures: Sequence[str], k: int = 4, misplaced: float = 0.001, seed: int = 1) -> DataFrame:
    """Add ``segment``, an integer from 0 to ``k - 1``.

    Each measure is scaled to mean 0 and standard deviation 1 over all rows; a constant one
    counts as 0 and a null as 0 before scaling. At most the share ``misplaced`` of the rows is
    nearer to the mean of another segment. Equal rows share a segment, and no segment is empty
    while there are ``k`` different rows. ``rows`` is read twice.
    """
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in measures]
    points = rows.groupBy(F.array(*values).alias("raw")).agg(F.count("*").alias("rows"))
    shared_dir(rows.sparkSession)
    points = points.checkpoint()
    total = F.sum("rows")
    axes = range(len(measures))
    mean = points.agg(total, *(F.sum(F.col("raw")[i] * F.col("rows")) / total for i in axes)).first()
    if not mean[0]:
        return rows.withColumn("segment", F.lit(0))
    centre = mean[1:]
    spread = points.agg(*(F.sqrt(F.sum(F.pow(F.col("raw")[i] - F.lit(centre[i]), 2) * F.col("rows")) / total) for i in axes),
                        *(F.min(F.col("raw")[i]) == F.max(F.col("raw")[i]) for i in axes)).first()

    if all(spread[len(measures) :]):
        return rows.withColumn("segment", F.lit(0))

    def scaled(raw: Sequence[Column] | Column) -> Column:
        return F.array(*(F.lit(0.0) if spread[len(measures) + i] else (raw[i] - F.lit(centre[i])) / F.lit(spread[i]) for i in axes))

    points = points.select(scaled(F.col("raw")).alias("point"), "rows")
    model = KMeans(k=k, seed=seed, weightCol="rows").fit(points.select(array_to_vector("point").alias("features"), "rows"))
    means = [[float(x) for x in c] for c in model.clusterCenters()]
    while True:
        placed = points.withColumn("nearest", _nearest(F.col("point"), means))
        found = placed.groupBy("nearest.segment").agg(
            *(F.sum(F.col("point")[i] * F.col("rows")) / total for i in axes),
            F.max(F.struct("nearest.distance", "point")).alias("farthest")).orderBy("segment").collect()
        moved = [list(r[1 : len(measures) + 1]) for r in found]
        farthest = max(r["farthest"] for r in found)
        if len(moved) == k:  # the places stand if the means that they give would leave them alone
            changes = _nearest(F.col("point"), moved)["segment"] != F.col("nearest.segment")
            done = placed.agg(F.sum(F.when(changes, F.col("rows")).otherwise(0))).first()[0] <= misplaced * mean[0]
        else:  # a segment is free: the row farthest from its mean opens it, unless each row is on its mean
            done = farthest["distance"] < 1e-18
            moved.append(list(farthest["point"]))
        if done:
            return rows.withColumn("segment", _nearest(scaled(values), means)["segment"])
        means = moved
