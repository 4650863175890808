"""Incremental recommender import: only the interactions that rating edits added or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.plans.ratings import winning_changes
from docflow.plans.recommender import INTERACTION_COLUMNS, interactions
from docflow.session import run_dir
from docflow.sinks.files import publish_single_file
from docflow.tables import RATING_CHANGES, RATINGS, read_table


def changed_interactions(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """The interactions that differ once the edits are merged: ``_id``, the new values, ``change``.

    ``change`` is ``new`` for a document that ``ratings`` lacks, else ``changed``. Edits
    that leave the interaction as it was (a rating of 4 becoming 5) give no row. Only the
    edited documents of ``ratings`` are compared.
    """
    after = interactions(winning_changes(changes).drop("changed_at"), keep=("_id",))
    edited = ratings.join(changes.select("_id").distinct(), "_id", "left_semi")
    before = interactions(edited, keep=("_id",)).select("_id", F.struct(*INTERACTION_COLUMNS).alias("old"))
    return (
        after.join(before, "_id", "left")
        .where(~F.struct(*INTERACTION_COLUMNS).eqNullSafe(F.col("old")))
        .select("_id", *INTERACTION_COLUMNS, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"))
    )


def publish_changed_interactions(ratings: DataFrame, changes: DataFrame, target_dir: str, file_name: str) -> DataFrame:
    """Publish the changed interactions as one CSV file and return them with their ids.

    Without new edits the file holds only its header.
    """
    spark = ratings.sparkSession
    table = run_dir(spark, "changed-interactions")
    changed_interactions(ratings, changes).write.parquet(table)
    changed = spark.read.parquet(table)
    publish_single_file(changed.select(*INTERACTION_COLUMNS), target_dir, file_name)
    return changed


def publish_changed_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish what the stored rating edits change in the interactions."""
    target = run_dir(spark, "changed-interactions-csv")
    return publish_changed_interactions(
        read_table(spark, root, RATINGS), read_table(spark, root, RATING_CHANGES), target, "interactions.csv"
    )


CHANGED_INTERACTIONS_SQL = """
WITH w AS (
  SELECT _id, userId, movieId, rating, timestamp FROM rating_changes
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC, rating DESC NULLS LAST,
                             timestamp DESC, userId DESC, movieId DESC) = 1),
labelled AS (
  SELECT s, _id, movieId AS ITEM_ID, timestamp AS TIMESTAMP, userId AS USER_ID,
         CASE WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN NULL
              WHEN rating < 3 THEN 'click' ELSE 'watch' END AS EVENT_TYPE
  FROM (SELECT 'after' AS s, * FROM w
        UNION ALL SELECT 'before', _id, userId, movieId, rating, timestamp FROM ratings))
SELECT a._id, a.ITEM_ID, a.TIMESTAMP, a.USER_ID, a.EVENT_TYPE,
       CASE WHEN b._id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM (FROM labelled WHERE s = 'after') a LEFT JOIN (FROM labelled WHERE s = 'before') b ON a._id = b._id
WHERE b._id IS NULL OR a.ITEM_ID IS DISTINCT FROM b.ITEM_ID OR a.TIMESTAMP IS DISTINCT FROM b.TIMESTAMP
   OR a.USER_ID IS DISTINCT FROM b.USER_ID OR a.EVENT_TYPE IS DISTINCT FROM b.EVENT_TYPE
"""
