"""The recommender's training datasets: interactions, items and users.

* interactions: one row per rating, ``ITEM_ID, TIMESTAMP, USER_ID,
  EVENT_TYPE``, where the event type is ``click`` for ratings below 3 and
  ``watch`` otherwise. A single projection over the ratings scan: no shuffle
  and no Python worker.
* items: one row per tag and matching movie document, ``ITEM_ID, GENRES,
  CREATION_TIMESTAMP``. Items come from tags only, so untagged movies are
  absent and tags of unknown movies have null genres.
* users: ``USER_ID, SUBSCRIPTION_MODEL`` with canonical tier names.

``publish_recommender_csvs`` writes interactions and items as two named CSV
files, staging both before publishing either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.ratings import event_label, is_finite
from docflow.functions.text import strip_space
from docflow.operators.collection import reconcile
from docflow.operators.transforms import (
    add_field,
    drop_fields,
    join_left,
    rename_columns,
    rename_fields,
    select_fields,
)
from docflow.session import run_dir
from docflow.sinks.files import CSV_READ_OPTIONS, publish_files, publish_single_file
from docflow.tables import MOVIES, RATINGS, TAGS, USERS, read_table

INTERACTION_COLUMNS = ["ITEM_ID", "TIMESTAMP", "USER_ID", "EVENT_TYPE"]
ITEM_COLUMNS = ["ITEM_ID", "GENRES", "CREATION_TIMESTAMP"]
USER_COLUMNS = ["USER_ID", "SUBSCRIPTION_MODEL"]
INTERACTIONS_DDL = "ITEM_ID BIGINT, TIMESTAMP BIGINT, USER_ID BIGINT, EVENT_TYPE STRING"
ITEMS_DDL = "ITEM_ID BIGINT, GENRES STRING, CREATION_TIMESTAMP BIGINT"
USERS_DDL = "USER_ID BIGINT, SUBSCRIPTION_MODEL STRING"

# Canonical subscription tiers, keyed by their lower-case spelling.
TIERS = {"premium": "Premium", "basic": "Basic", "free": "Free"}

INTERACTIONS_SQL = """
SELECT movieId AS ITEM_ID, timestamp AS TIMESTAMP, userId AS USER_ID,
       CASE WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN NULL
            WHEN rating < 3 THEN 'click' ELSE 'watch' END AS EVENT_TYPE
FROM ratings
"""

ITEMS_SQL = """
SELECT t.movieId AS ITEM_ID, m.genres AS GENRES, t.timestamp AS CREATION_TIMESTAMP
FROM tags t LEFT JOIN movies m ON t.movieId = m.movieId
"""

USERS_DATASET_SQL = """
SELECT USER_ID,
       CASE lower(trim(SUBSCRIPTION_MODEL, ' ' || chr(9) || chr(10) || chr(13)))
            WHEN 'premium' THEN 'Premium' WHEN 'basic' THEN 'Basic'
            WHEN 'free' THEN 'Free' END AS SUBSCRIPTION_MODEL
FROM users
"""


DATASET_REPORT_SQL = """
WITH i AS (
  SELECT movieId AS ITEM_ID, timestamp AS T, userId AS USER_ID,
         CASE WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN NULL
              WHEN rating < 3 THEN 'click' ELSE 'watch' END AS E
  FROM ratings),
it AS (SELECT t.movieId AS ITEM_ID, m.genres AS GENRES, t.timestamp AS C
       FROM tags t LEFT JOIN movies m ON t.movieId = m.movieId),
u AS (SELECT USER_ID,
             CASE lower(trim(SUBSCRIPTION_MODEL, ' ' || chr(9) || chr(10) || chr(13)))
                  WHEN 'premium' THEN 'Premium' WHEN 'basic' THEN 'Basic' WHEN 'free' THEN 'Free' END AS S
      FROM users)
SELECT 'interactions' AS dataset, count(*) AS rows, count(DISTINCT USER_ID) AS users,
       count(DISTINCT ITEM_ID) AS items,
       count(*) FILTER (WHERE ITEM_ID IS NULL OR T IS NULL OR USER_ID IS NULL OR E IS NULL) AS rows_with_nulls
FROM i
UNION ALL
SELECT 'items', count(*), NULL, count(DISTINCT ITEM_ID),
       count(*) FILTER (WHERE GENRES IS NULL OR ITEM_ID IS NULL OR C IS NULL) FROM it
UNION ALL
SELECT 'users', count(*), count(DISTINCT USER_ID), NULL, count(*) FILTER (WHERE S IS NULL) FROM u
"""


# Source field -> interactions column, in output order.
INTERACTION_FIELDS = (("movieId", "ITEM_ID"), ("timestamp", "TIMESTAMP"), ("userId", "USER_ID"))


def interactions(
    ratings: DataFrame,
    strict: bool = False,
    keep: tuple[str, ...] = (),
    fields: tuple[tuple[str, str], ...] = INTERACTION_FIELDS,
    rating_col: str = "rating",
    click_max: int = 2,
    labels: tuple[str, str] = ("click", "watch"),
) -> DataFrame:
    """Label every rating as a click or a watch and shape it for the recommender.

    The steps follow the recommender job: rename the three fields, add
    ``EVENT_TYPE`` from the rating, drop the document id and the rating, and
    fix the column order. Catalyst folds them into one projection.
    ``keep`` names input columns to carry in front (such as ``_id``);
    ``fields``, ``rating_col``, ``click_max`` and ``labels`` default to the
    recommender's layout and rule.
    """
    df = rename_fields(ratings, list(fields))
    df = add_field(df, "EVENT_TYPE", event_label(rating_col, strict=strict, click_max=click_max, labels=labels))
    df = drop_fields(df, [c for c in ("_id", rating_col) if c not in keep])
    return select_fields(df, [*keep, *[new for _, new in fields], "EVENT_TYPE"])


def count_invalid_ratings(ratings: DataFrame) -> int:
    """Number of ratings that have no label (null, NaN or infinite)."""
    return ratings.where(~is_finite("rating")).count()


def items(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Join tags to movies and keep one item row per tag and movie document.

    The movie catalogue is the small side; it is broadcast when its checked
    size allows, otherwise both sides shuffle on ``movieId`` and adaptive
    execution splits the hot movie's partition.
    """
    joined = join_left(
        tags.select("movieId", "timestamp"),
        movies.select("movieId", "genres"),
        on=["movieId"],
    )
    projected = select_fields(joined, ["movieId", "genres", "timestamp"])
    return rename_columns(
        projected,
        {"movieId": "ITEM_ID", "genres": "GENRES", "timestamp": "CREATION_TIMESTAMP"},
    )


def canonical_tier(c: str = "SUBSCRIPTION_MODEL"):
    """Canonical tier name; unknown, empty or null tiers give null."""
    key = F.lower(strip_space(F.col(c)))
    expr = None
    for low, name in TIERS.items():
        expr = (F.when(key == low, F.lit(name)) if expr is None else expr.when(key == low, F.lit(name)))
    return expr


def users_dataset(users: DataFrame, id_col: str = "USER_ID", tier_col: str = "SUBSCRIPTION_MODEL") -> DataFrame:
    """``USER_ID, SUBSCRIPTION_MODEL`` with tiers in canonical spelling."""
    return users.select(F.col(id_col).alias("USER_ID"), canonical_tier(tier_col).alias("SUBSCRIPTION_MODEL"))


def publish_users_dataset(users: DataFrame, target_dir: str, file_name: str = "users.csv") -> dict:
    """Publish the users dataset as one named CSV file; report null tiers."""
    shaped = users_dataset(users)
    path = publish_single_file(shaped, target_dir, file_name, fmt="csv")
    null_tiers = shaped.where(F.col("SUBSCRIPTION_MODEL").isNull()).count()
    return {"path": path, "null_tiers": null_tiers}


def publish_recommender_csvs(
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    target_dir: str,
    interactions_name: str = "interactions.csv",
    items_name: str = "items.csv",
) -> dict[str, str]:
    """Publish interactions and items as two named CSV files, one header each.

    Both files are fully staged before either is renamed into place.
    """
    paths = publish_files(
        [
            (interactions(ratings), target_dir, interactions_name, "csv"),
            (items(tags, movies), target_dir, items_name, "csv"),
        ]
    )
    return {"interactions": paths[0], "items": paths[1]}


def read_published_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a published CSV file back with its declared schema."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", True)
        .option("mode", "FAILFAST")
        .schema(ddl)
        .csv(path)
    )


def dataset_report(ratings: DataFrame, tags: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """A check of the three recommender datasets before they are published.

    One row per dataset: rows, distinct users and items (null where the
    dataset has no such column) and rows with an empty field (a null value
    the recommender would receive as an empty CSV field).
    """
    i = interactions(ratings)
    it = items(tags, movies)
    u = users_dataset(users)
    nulls_i = sum(F.col(c).isNull().cast("int") for c in INTERACTION_COLUMNS) > 0
    parts = [
        i.agg(
            F.lit("interactions").alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("USER_ID").alias("users"),
            F.count_distinct("ITEM_ID").alias("items"),
            F.count(F.when(nulls_i, F.lit(1))).alias("rows_with_nulls"),
        ),
        it.agg(
            F.lit("items").alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(None).cast("bigint").alias("users"),
            F.count_distinct("ITEM_ID").alias("items"),
            F.count(F.when(F.col("GENRES").isNull() | F.col("ITEM_ID").isNull() | F.col("CREATION_TIMESTAMP").isNull(), F.lit(1))).alias("rows_with_nulls"),
        ),
        u.agg(
            F.lit("users").alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("USER_ID").alias("users"),
            F.lit(None).cast("bigint").alias("items"),
            F.count(F.when(F.col("SUBSCRIPTION_MODEL").isNull(), F.lit(1))).alias("rows_with_nulls"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over a data folder -------------------------------------------------


def build_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    return interactions(read_table(spark, root, RATINGS))


def build_items_job(spark: SparkSession, root: str) -> DataFrame:
    return items(read_table(spark, root, TAGS), read_table(spark, root, MOVIES))


def export_users_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the users dataset and return the published file read back."""
    out = run_dir(spark, "users-dataset")
    report = publish_users_dataset(read_table(spark, root, USERS), out, "users.csv")
    return read_published_csv(spark, report["path"], USERS_DDL)


def recommender_dataset_report_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_report(
        read_table(spark, root, RATINGS),
        read_table(spark, root, TAGS),
        read_table(spark, root, MOVIES),
        read_table(spark, root, USERS),
    )


def publish_recommender_csvs_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish both datasets, then describe each published file."""
    ratings = read_table(spark, root, RATINGS)
    tags = read_table(spark, root, TAGS)
    movies = read_table(spark, root, MOVIES)
    out = run_dir(spark, "recommender-csv")
    paths = publish_recommender_csvs(ratings, tags, movies, out)
    rows = []
    for name, ddl, expected in (
        ("interactions", INTERACTIONS_DDL, interactions(ratings)),
        ("items", ITEMS_DDL, items(tags, movies)),
    ):
        path = paths[name]
        header = spark.read.text(path).first()[0]
        published = read_published_csv(spark, path, ddl)
        diff = reconcile(expected, published, expected.columns)
        same = diff["missing_rows"] == 0 and diff["extra_rows"] == 0
        rows.append((name, header, diff["target_rows"], same))
    return spark.createDataFrame(
        rows, "file STRING, header STRING, data_rows BIGINT, matches BOOLEAN"
    )
