"""Interactions, items and users datasets: labels, join grain, plans and publishing."""

from __future__ import annotations

import csv
import math

import pytest

from docflow.plans import recommender as rec


def _ratings(spark, values):
    rows = [(f"r{i}", 1, 10, v, 100 + i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")


def test_rating_boundary_is_below_three(spark):
    df = rec.interactions(_ratings(spark, [-0.5, 0.5, 2.0, 2.5, 2.999, 3.0, 5.0]))
    labels = [r.EVENT_TYPE for r in df.orderBy("TIMESTAMP").collect()]
    assert labels == ["click"] * 5 + ["watch"] * 2
    assert df.columns == ["ITEM_ID", "TIMESTAMP", "USER_ID", "EVENT_TYPE"]


def test_invalid_ratings_never_watch(spark):
    bad = _ratings(spark, [None, math.nan, math.inf, -math.inf, 4.0])
    lenient = [r.EVENT_TYPE for r in rec.interactions(bad).orderBy("TIMESTAMP").collect()]
    assert lenient == [None, None, None, None, "watch"]
    assert rec.count_invalid_ratings(bad) == 4
    with pytest.raises(Exception, match="invalid rating"):
        rec.interactions(bad, strict=True).collect()


def test_interactions_plan_has_no_shuffle_and_no_python(spark, small_dir):
    from docflow.tables import read_table

    plan = rec.interactions(read_table(spark, small_dir, "ratings"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_items_join_grain(spark):
    tags = spark.createDataFrame(
        [("t1", 1, 1, "a", 10), ("t2", 1, 1, "b", 11), ("t3", 1, 9, "c", 12), ("t4", 1, None, "d", 13)],
        "_id STRING, userId BIGINT, movieId BIGINT, tag STRING, timestamp BIGINT",
    )
    movies = spark.createDataFrame(
        [("m1", 1, "A", "Drama"), ("m2", 2, "B", "Comedy"), ("m3", None, "C", "Horror")],
        "_id STRING, movieId BIGINT, title STRING, genres STRING",
    )
    got = sorted(rec.items(tags, movies).collect(), key=lambda r: r.CREATION_TIMESTAMP)
    assert [(r.ITEM_ID, r.GENRES) for r in got] == [(1, "Drama"), (1, "Drama"), (9, None), (None, None)]


def test_items_duplicate_movie_documents_multiply(spark):
    tags = spark.createDataFrame([("t1", 1, 1, "a", 10), ("t2", 2, 1, "b", 11)], "_id STRING, userId BIGINT, movieId BIGINT, tag STRING, timestamp BIGINT")
    movies = spark.createDataFrame([("m1", 1, "A", "Drama"), ("m2", 1, "A", "Drama|War")], "_id STRING, movieId BIGINT, title STRING, genres STRING")
    assert rec.items(tags, movies).count() == 4


def test_items_reads_only_needed_columns(spark, small_dir):
    from docflow.tables import read_table

    df = rec.items(read_table(spark, small_dir, "tags"), read_table(spark, small_dir, "movies"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "tag:" not in plan and "title" not in plan


def test_users_dataset_canonical_tiers(spark):
    users = spark.createDataFrame(
        [(1, "premium"), (2, " BASIC"), (3, "Free "), (4, "Trial"), (5, None), (6, ""), (7, "\tPremium ")],
        "USER_ID BIGINT, SUBSCRIPTION_MODEL STRING",
    )
    got = {r.USER_ID: r.SUBSCRIPTION_MODEL for r in rec.users_dataset(users).collect()}
    assert got == {1: "Premium", 2: "Basic", 3: "Free", 4: None, 5: None, 6: None, 7: "Premium"}


def test_publish_recommender_csvs(spark, small_dir, tmp_dir):
    from docflow.tables import read_table

    ratings = read_table(spark, small_dir, "ratings")
    tags = read_table(spark, small_dir, "tags")
    movies = read_table(spark, small_dir, "movies")
    paths = rec.publish_recommender_csvs(ratings, tags, movies, tmp_dir)
    with open(paths["interactions"].replace("file:", ""), newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == rec.INTERACTION_COLUMNS
    assert len(rows) - 1 == ratings.count()
    assert sum(1 for r in rows if r == rec.INTERACTION_COLUMNS) == 1
    with open(paths["items"].replace("file:", ""), newline="") as f:
        items_rows = list(csv.reader(f))
    assert items_rows[0] == rec.ITEM_COLUMNS and len(items_rows) - 1 == rec.items(tags, movies).count()
    back = rec.read_published_csv(spark, paths["items"], rec.ITEMS_DDL)
    assert back.exceptAll(rec.items(tags, movies)).isEmpty()


def test_partitioned_interactions_prune_by_year(spark, small_dir, tmp_dir):
    from pyspark.sql import functions as F

    from docflow.plans.ratings import export_interactions_partitioned
    from docflow.tables import read_table

    ratings = read_table(spark, small_dir, "ratings")
    back = export_interactions_partitioned(ratings, f"{tmp_dir}/by_year")
    year = back.where(F.col("year").isNotNull()).select("year").first().year
    one = spark.read.parquet(f"{tmp_dir}/by_year").where(F.col("year") == year)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert one.count() == back.where(F.col("year") == year).count() > 0
    assert back.count() == ratings.count()


def test_label_rule_and_names_are_parameters(spark):
    df = rec.interactions(_ratings(spark, [1.5, 3.0, 4.2]), click_max=3, labels=("low", "high"))
    assert [r.EVENT_TYPE for r in df.orderBy("TIMESTAMP").collect()] == ["low", "low", "high"]
    users = spark.createDataFrame([(9, "free")], "uid BIGINT, plan STRING")
    assert rec.users_dataset(users, id_col="uid", tier_col="plan").first() == (9, "Free")
