"""Publish the recommender's three datasets together, so that an importer never mixes two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.plans.ratings import UPSERT_RATING_CHANGES_SQL, merge_rating_changes
from docflow.plans.recommender import INTERACTIONS_SQL, ITEMS_SQL, USERS_DATASET_SQL, interactions, items, users_dataset
from docflow.session import run_dir
from docflow.sinks.releases import current_release, make_current, publish_release, release_path, releases
from docflow.sources.csv_files import read_csv_text
from docflow.tables import MOVIES, RATING_CHANGES, RATINGS, TAGS, USERS, read_table

FILES = ("interactions", "items", "users")


def publish_recommender_datasets(ratings: DataFrame, tags: DataFrame, movies: DataFrame, users: DataFrame, root: str) -> int:
    """Publish interactions, items and users as one new release below ``root``; return its number."""
    tables = (interactions(ratings), items(tags, movies), users_dataset(users))
    return publish_release(ratings.sparkSession, root, {f"{name}.csv": table for name, table in zip(FILES, tables)})


def release_report(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct records of every published file, and whether readers now get it."""
    current, parts = current_release(spark, root), []
    for release in releases(spark, root):
        for name in FILES:
            rows = read_csv_text(spark, f"{release_path(root, release)}/{name}.csv").na.fill("")
            # Equal records are counted where they are read, so a frequent one is no burden.
            counted = rows.groupBy(*rows.columns).count().agg(F.coalesce(F.sum("count"), F.lit(0)).alias("records"), F.count("*").alias("distinct_records"))
            parts.append(counted.select(F.lit(release).alias("release"), F.lit(name).alias("file"), "records", "distinct_records", F.lit(release == current).alias("is_current")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def publish_recommender_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release, another with the rating edits merged in, then go back to the first."""
    ratings, changes, tags, movies, users = (read_table(spark, root, t) for t in (RATINGS, RATING_CHANGES, TAGS, MOVIES, USERS))
    out = run_dir(spark, "recommender-releases")
    first = publish_recommender_datasets(ratings, tags, movies, users, out)
    publish_recommender_datasets(merge_rating_changes(ratings, changes), tags, movies, users, out)
    make_current(spark, out, first)
    return release_report(spark, out)


def _counted(release: int, file: str, dataset: str) -> str:
    fields = "count(*) AS records, count(DISTINCT CAST(d AS VARCHAR)) AS distinct_records"
    return f"SELECT CAST({release} AS INTEGER) AS release, '{file}' AS file, {fields}, {release == 1} AS is_current FROM ({dataset}) d"


_EDITED_INTERACTIONS_SQL = INTERACTIONS_SQL.replace("FROM ratings", f"FROM ({UPSERT_RATING_CHANGES_SQL}) ratings")
RECOMMENDER_RELEASE_SQL = "\nUNION ALL\n".join(
    _counted(release, file, dataset)
    for release, rated in ((1, INTERACTIONS_SQL), (2, _EDITED_INTERACTIONS_SQL))
    for file, dataset in zip(FILES, (rated, ITEMS_SQL, USERS_DATASET_SQL))
)
