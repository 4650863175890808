"""Access to the movie-rating service's stored tables.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers select columns lazily, so Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
TAGS = "tags"
MOVIES = "movies"
LINKS = "links"
USERS = "users"
RATING_CHANGES = "rating_changes"
AIRPORTS = "airports"
AIRPORT_LINES = "airport_lines"

# Declared shapes of the stored tables (DDL), used by readers that must not infer.
SCHEMAS = {
    RATINGS: "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT",
    TAGS: "_id STRING, userId BIGINT, movieId BIGINT, tag STRING, timestamp BIGINT",
    MOVIES: "_id STRING, movieId BIGINT, title STRING, genres STRING",
    LINKS: "movieId BIGINT, imdbId STRING, tmdbId BIGINT",
    USERS: "USER_ID BIGINT, SUBSCRIPTION_MODEL STRING",
    RATING_CHANGES: (
        "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, "
        "timestamp BIGINT, changed_at TIMESTAMP"
    ),
    AIRPORTS: (
        "ident STRING, type STRING, name STRING, "
        "geometry STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"
    ),
    AIRPORT_LINES: "file_name STRING, line_no BIGINT, value STRING, arrived_at TIMESTAMP",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from a data folder."""
    return spark.read.parquet(table_path(root, name))
