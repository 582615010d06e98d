"""Small helpers that the operators share: stored intermediate tables and free column names."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs the rereading of a file, not
    the work above it. It stays there for whoever reads the result later.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_written_order(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``df`` and ``place``, the number of each row in the order in which the table was written.

    Rows are numbered from 0 by the names of their Parquet files, which Spark numbers, and their place in
    the file. A table that does not come straight from Parquet files is stored first.
    """
    try:
        origin = df.metadataColumn("_metadata")
        rows = df.select(*columns, origin["file_path"].alias("file"), origin["row_index"].alias("row"))
    except AnalysisException:
        return in_written_order(stored(df.select(*columns), "rows"), *columns)
    # A higher file number can be longer, never shorter.
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg((F.max("row") + 1).alias("rows"))
             .select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier")))
    # One row for each file: no more than the list of files that the driver holds to plan the scan.
    return rows.join(F.broadcast(files), "file").select(*columns, (F.col("earlier") + F.col("row")).alias("place"))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Each of ``names``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out
