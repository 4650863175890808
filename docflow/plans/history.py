"""Every version of each rating document, so that the collection can be read as it stood at any moment.

The history is a collection of its own. It holds the first documents and every edit, each with
the time ``changed_at`` at which it took effect (null for the first documents). New edits are only
appended. Version numbers and periods of validity follow from the times when the history is read,
so edits may arrive late, in any order, and more than once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.operators import collection as coll
from docflow.operators.transforms import sized_broadcast
from docflow.plans.ratings import CONTENT, RATING_FIELDS
from docflow.session import run_dir
from docflow.tables import RATING_CHANGES, RATINGS, read_table

FIRST_LOAD = "first"
VERSION_COLUMNS = ["_id", "version", *CONTENT, "valid_from", "valid_to"]

RATING_VERSION_HISTORY_SQL = """
WITH edits AS (
  SELECT _id, userId, movieId, rating, timestamp, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY _id, changed_at ORDER BY rating DESC NULLS LAST,
                                 timestamp DESC, userId DESC, movieId DESC) AS place
    FROM rating_changes) WHERE place = 1),
everything AS (
  SELECT _id, userId, movieId, rating, timestamp, NULL::TIMESTAMP AS changed_at FROM ratings
  UNION ALL SELECT * FROM edits)
SELECT _id, CAST(row_number() OVER w AS INTEGER) AS version, userId, movieId, rating, timestamp,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM everything WINDOW w AS (PARTITION BY _id ORDER BY changed_at NULLS FIRST)
"""


def start_history(ratings: DataFrame, path: str) -> None:
    """Store the documents as they are now. Doing so again replaces them and keeps all edits."""
    first = ratings.select(*RATING_FIELDS, F.lit(None).cast("timestamp").alias("changed_at"))
    coll.append_documents(first, path, load_id=FIRST_LOAD, replace=False)


def add_changes(changes: DataFrame, path: str, load_id: str | None = None) -> str:
    """Add edits to a stored history and return their load id. Only the edits are written.

    Edits need a ``changed_at``: one without can't be placed in time, and fails the load.
    """
    placed = F.when(F.col("changed_at").isNull(), F.raise_error(F.lit("an edit has no changed_at")).cast("timestamp")).otherwise(F.col("changed_at"))
    return coll.append_documents(changes.select(*RATING_FIELDS, placed.alias("changed_at")), path, load_id=load_id, replace=False)


def _content() -> Column:
    """A document's content. Of several the greatest counts: by rating, timestamp, user and movie."""
    return F.struct("rating", "timestamp", "userId", "movieId")


def versions(history: DataFrame) -> DataFrame:
    """One row for each version of a document, with the period in which it was valid.

    Of edits to one document at the same time, the one with the greatest rating counts (null is
    lowest), then the greatest timestamp, userId and movieId. Most documents are never edited.
    They pass through as they are; only the edited ones are sorted by time.
    """
    edited = sized_broadcast(history.where(F.col("changed_at").isNotNull()).select("_id").distinct())
    first = history.where(F.col("changed_at").isNull())
    only = first.join(edited, "_id", "left_anti").select(
        "_id", F.lit(1).alias("version"), *CONTENT, F.col("changed_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    several = first.join(edited, "_id", "left_semi").unionByName(history.where(F.col("changed_at").isNotNull()))
    by_time = Window.partitionBy("_id").orderBy(F.asc_nulls_first("valid_from"))
    dated = several.groupBy("_id", F.col("changed_at").alias("valid_from")).agg(F.max(_content()).alias("c"))
    numbered = dated.select(
        "_id", F.row_number().over(by_time).alias("version"), *[F.col(f"c.{c}").alias(c) for c in CONTENT], "valid_from", F.lead("valid_from").over(by_time).alias("valid_to")
    )
    return only.unionByName(numbered)


def as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The collection as it stood at ``moment``; edits made at that very time are in it."""
    known = history.where(F.col("changed_at").isNull() | (F.col("changed_at") <= F.lit(moment)))
    latest = known.groupBy("_id").agg(F.max(F.struct("changed_at", _content().alias("c"))).alias("l"))
    return latest.select("_id", *[F.col(f"l.c.{c}").alias(c) for c in CONTENT])


def rating_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the ratings and their edits as a history and return all versions."""
    path = f"{run_dir(spark, 'rating-history')}/versions"
    start_history(read_table(spark, root, RATINGS), path)
    add_changes(read_table(spark, root, RATING_CHANGES), path)
    return versions(coll.read_collection(spark, path)).select(*VERSION_COLUMNS)
