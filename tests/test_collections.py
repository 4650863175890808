"""Collections: load ids, retries, type checks, ids, bulk inserts, upserts, reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docflow.operators import collection as coll
from docflow.plans.catalog import load_report
from docflow.plans.ratings import merge_rating_changes

AIRPORT = "ident STRING, type STRING, name STRING"


def _docs(spark, rows):
    return spark.createDataFrame(rows, AIRPORT)


def test_retry_replaces_only_its_own_load(spark, tmp_dir):
    path = f"{tmp_dir}/db/airports"
    docs = _docs(spark, [("00A", "heliport", "X"), ("00A", "heliport", "X"), ("00B", "closed", None)])
    for load in ("a", "a", "b"):
        coll.append_documents(docs, path, load_id=load)
    stored = coll.read_collection(spark, path)
    assert stored.count() == 6
    assert {r.load_id: r["count"] for r in stored.groupBy("load_id").count().collect()} == {"a": 3, "b": 3}
    assert stored.select("_id").distinct().count() == 6


def test_conflicting_field_type_is_rejected(spark, tmp_dir):
    path = f"{tmp_dir}/db/t"
    coll.append_documents(spark.createDataFrame([(1,)], "v BIGINT"), path)
    with pytest.raises(TypeError):
        coll.append_documents(spark.createDataFrame([(1.5,)], "v DOUBLE"), path)
    coll.append_documents(spark.createDataFrame([(2, "x")], "v BIGINT, extra STRING"), path)
    widened = coll.read_collection(spark, path)
    assert set(widened.columns) >= {"v", "extra", "_id"} and widened.count() == 2


def test_identical_documents_get_distinct_ids_that_stay(spark, tmp_dir):
    path = f"{tmp_dir}/db/a"
    load = coll.append_documents(_docs(spark, [("1", "t", "n")] * 5), path)
    first = sorted(r._id for r in coll.read_load(spark, path, load).collect())
    again = sorted(r._id for r in coll.read_load(spark, path, load).collect())
    assert len(set(first)) == 5 and first == again


def test_bulk_insert_clash_commits_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/db/r"
    coll.bulk_insert(spark.createDataFrame([(1,), (2,)], "v BIGINT"), path)
    stored = coll.read_collection(spark, path).select("_id", "v")
    with pytest.raises(ValueError):
        coll.bulk_insert(stored.union(spark.createDataFrame([("new", 3)], "_id STRING, v BIGINT")), path)
    assert coll.read_collection(spark, path).count() == 2
    with pytest.raises(ValueError):
        coll.bulk_insert(spark.createDataFrame([("x", 1), ("x", 2)], "_id STRING, v BIGINT"), path)


def test_upsert_latest_change_wins(spark):
    ratings = spark.createDataFrame(
        [("a", 1, 1, 3.0, 10), ("b", 1, 2, 4.0, 11)], "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
    )
    changes = spark.createDataFrame(
        [
            ("a", 1, 1, 1.0, 20, "2025-01-02 00:00:00"),
            ("a", 1, 1, 5.0, 21, "2025-01-03 00:00:00"),
            ("a", 1, 1, 5.0, 21, "2025-01-03 00:00:00"),
            ("c", 2, 3, None, 30, "2025-01-05 00:00:00"),
            ("c", 2, 3, 2.0, 30, "2025-01-05 00:00:00"),
        ],
        "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT, changed_at STRING",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    got = {r._id: (r.rating, r.timestamp) for r in merge_rating_changes(ratings, changes).collect()}
    assert got == {"a": (5.0, 21), "b": (4.0, 11), "c": (2.0, 30)}


def test_reconcile_counts_multisets(spark):
    src = _docs(spark, [("1", "a", None), ("1", "a", None), ("2", "b", "x")])
    tgt = _docs(spark, [("1", "a", None), ("3", "c", "y")])
    assert coll.reconcile(src, tgt, ["ident", "type", "name"]) == {
        "source_rows": 3,
        "target_rows": 2,
        "missing_rows": 2,
        "extra_rows": 1,
    }
    assert coll.same_multiset(src, src) and not coll.same_multiset(src, tgt)


def test_reconcile_sees_where_nulls_and_nested_values_stand(spark):
    schema = "a STRING, b STRING, c STRUCT<x: INT, y: INT>, d DOUBLE"
    rows = [(None, "v", (None, 1), 0.0), ("v", None, (1, None), float("nan")), ("v", "v", None, None)]
    source = spark.createDataFrame(rows, schema)
    assert coll.same_multiset(source, spark.createDataFrame(rows[::-1], schema))
    assert coll.same_multiset(source, spark.createDataFrame([(None, "v", (None, 1), -0.0), *rows[1:]], schema))
    moved = spark.createDataFrame([("v", None, (None, 1), 0.0), (None, "v", (1, None), float("nan")), ("v", "v", None, None)], schema)
    assert coll.reconcile(source, moved, source.columns) == {"source_rows": 3, "target_rows": 3, "missing_rows": 2, "extra_rows": 2}
    assert coll.reconcile(source, source.unionAll(source), source.columns)["extra_rows"] == 3
    assert coll.reconcile(source.limit(0), source.limit(0), source.columns)["source_rows"] == 0


def test_keyed_reload_fails_as_insert_and_is_idempotent_as_upsert(spark, tmp_dir):
    path = f"{tmp_dir}/db/k"
    coll.bulk_insert(_docs(spark, [("1", "a", "x"), ("2", "b", "y")]), path)
    exported = coll.read_collection(spark, path).drop("load_id")
    with pytest.raises(ValueError):
        coll.bulk_insert(exported, path)
    merged = coll.upsert(exported, exported, key="_id")
    assert merged.count() == 2 and coll.same_multiset(merged, exported)


def test_a_task_compares_a_bounded_number_of_ids(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(coll, "TASK_IDS", 100)
    docs = spark.range(1000).select(F.col("id").cast("string").alias("_id"), "id")
    tasks = coll.dealt_by_id(docs).withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    assert len(tasks) > 5 and max(r["count"] for r in tasks) < 200
    coll.bulk_insert(docs, f"{tmp_dir}/db/many")
    with pytest.raises(ValueError, match="already stores"):
        coll.bulk_insert(docs.where("id = 500"), f"{tmp_dir}/db/many")
    with pytest.raises(ValueError, match="more than once"):
        coll.bulk_insert(docs.union(docs.where("id = 500")), f"{tmp_dir}/db/other")


def test_load_report_deals_documents_out_by_id(spark, tmp_dir, monkeypatch):
    dealt, deal = [], coll.dealt_by_id
    monkeypatch.setattr(coll, "dealt_by_id", lambda documents: dealt.append(documents.columns) or deal(documents))
    source = _docs(spark, [("1", "a", "x"), ("1", "a", "x"), ("2", "b", None)])
    coll.append_documents(source, f"{tmp_dir}/db/fields")
    report = load_report(spark, {"fields": source}, {"fields": f"{tmp_dir}/db/fields"})
    assert [tuple(r) for r in report.collect()] == [("fields", 3, 3, True)] and dealt == [["_id"]]
