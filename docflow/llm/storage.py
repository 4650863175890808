"""Tables that a job writes on its way, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.session import run_dir

#: Rows of one or two numbers that fit every executor's memory with ease (tens of MB).
SMALL_ROWS = 1_000_000


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet under `spark.checkpoint.dir` and read it back.

    What follows starts from the files, so a lost executor costs only its own tasks.
    """
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def if_small(table: DataFrame) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it is small; otherwise both sides of its join shuffle."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table
