"""What both vector searches share: valid vectors, cells of bounded size, and the best per query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_vectors(table: DataFrame, vector: str, zero: bool) -> DataFrame:
    """One row (vec_id, vector, width) for each id; components are doubles.

    Vectors that are null, empty or hold a null or non-finite component are left out, and
    without ``zero`` those of zeros only. If an id repeats, its smallest vector in element order counts.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = finite & (F.size(values) > 0) & F.col("vec_id").isNotNull()
    if not zero:
        kept &= F.exists(values, lambda x: x != 0)
    return (table.where(kept).select(F.col("vec_id").cast("long"), values.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")))


def spread(count: Column) -> Callable[[Column], Column]:
    """Deals ids evenly into ``count`` blocks."""
    return lambda vec_id: F.pmod(F.xxhash64(vec_id), count).cast("int")


def each(count: Column) -> Column:
    """One row for each of ``count`` blocks."""
    return F.explode(F.sequence(F.lit(0), count.cast("int") - 1))


def search_cells(queries: DataFrame, candidates: DataFrame, keys: list[str], score: str,
                 best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple]]) -> DataFrame:
    """Run ``best(query ids, queries, candidate ids, candidates)`` in each cell that ``keys`` name.

    It returns (query_id, vec_id, score) rows; candidates come in ascending id order.
    """
    def cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            found = best(left["vec_id"].to_numpy(), np.stack(left["vector"]), right["vec_id"].to_numpy(), np.stack(right["vector"]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        cell, f"query_id long, vec_id long, score {score}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
