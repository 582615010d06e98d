"""The analytical store: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "activity_log", "members", "roster", "progression",
    "progression_history", "curriculum", "manifest",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder,
    partitioned or not). Filters and projections on the result reach the scan."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=TABLE_NAMES) -> None:
    """Make the tables under ``root`` readable by name in SQL."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Several tables at once, keyed by name."""
    return {n: read_table(spark, root, n) for n in (names or TABLE_NAMES)}
