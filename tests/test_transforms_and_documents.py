"""Record operators, document operators and tag normalization."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from docflow.functions.ratings import event_label
from docflow.functions.text import normalize_tag_text
from docflow.operators.transforms import apply_mapping, join_left, map_records, one_per_key, rename_columns, rename_fields, sized_broadcast
from docflow.plans.ratings import label_event_record


def test_rename_chain_and_case_only(spark):
    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    assert rename_fields(df.select("a"), [("a", "b"), ("b", "c")]).columns == ["c"]
    assert rename_columns(df, {"a": "b", "b": "c"}).columns == ["b", "c"]
    ts = spark.createDataFrame([(1,)], "timestamp BIGINT")
    assert rename_fields(ts, [("timestamp", "TIMESTAMP")]).columns == ["TIMESTAMP"]
    with pytest.raises(ValueError):
        rename_fields(df, [("a", "b")])


def test_drop_absent_is_noop_and_select_absent_fails(spark):
    df = spark.createDataFrame([(1,)], "a INT")
    assert df.drop("zzz").columns == ["a"]
    with pytest.raises(Exception):
        df.select("zzz").collect()


def test_join_left_suffixes_clashing_columns(spark):
    left = spark.createDataFrame([("t1", 1)], "_id STRING, movieId BIGINT")
    right = spark.createDataFrame([("m1", 1, "Drama")], "_id STRING, movieId BIGINT, genres STRING")
    out = join_left(left, right, ["movieId"])
    assert out.columns == ["movieId", "_id", "_id_right", "genres"]
    assert out.select("_id", "_id_right").first() == ("t1", "m1")


def test_user_function_agrees_with_column_label(spark):
    values = [None, math.nan, math.inf, -1.0, 0.0, 2.5, 2.999, 3.0, 4.25, 10.0]
    df = spark.createDataFrame([(f"r{i}", 1, 2, v, None) for i, v in enumerate(values)],
                               "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")
    mapped = map_records(df, label_event_record, "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT, EVENT_TYPE STRING")
    expr = df.select("_id", event_label("rating").alias("e"))
    joined = mapped.join(expr, "_id").collect()
    assert all(r.EVENT_TYPE == r.e for r in joined) and len(joined) == len(values)
    assert dict(mapped.dtypes)["timestamp"] == "bigint"


def test_apply_mapping_rounds_and_nulls(spark):
    df = spark.createDataFrame([(1, 2.25, 0), (2, math.nan, None), (3, 1000.0, 86400)], "userId BIGINT, rating DOUBLE, ts BIGINT")
    out = apply_mapping(df, [("userId", "USER_ID", "string"), ("rating", "RATING", "decimal(3,1)"), ("ts", "T", "timestamp_seconds")])
    rows = sorted(out.collect(), key=lambda r: r.USER_ID)
    assert [str(r.RATING) if r.RATING is not None else None for r in rows] == ["2.3", None, None]
    assert rows[1].T is None and dict(out.dtypes)["T"] == "timestamp"


def test_one_per_key_keeps_first(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, None), (1, 7, "a"), (2, 1, None)], "k INT, t INT, g STRING")
    out = one_per_key(df, ["k"], [F.col("t"), F.col("g").isNull(), F.col("g")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5, "b"), (2, 1, None)]


def test_tag_normalization_laws():
    assert normalize_tag_text("  Sci-Fi\t\tClassic ") == "sci-fi classic"
    assert normalize_tag_text("ＳＣＩＦＩ") == "scifi"
    assert normalize_tag_text("café") == normalize_tag_text("café")
    assert normalize_tag_text("Straße") == "straße"
    assert normalize_tag_text("   ") is None and normalize_tag_text(None) is None


def test_cli_runs_a_job(spark, small_dir, tmp_dir):
    from docflow.cli import jobs, main

    assert {"build_interactions", "build_items", "sessionize_user_activity"} <= set(jobs())
    assert main(["build_interactions", "--data", small_dir, "--out", f"{tmp_dir}/out"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/out").count() == spark.read.parquet(f"{small_dir}/ratings.parquet").count()


def test_broadcast_depends_on_rows_and_bytes(spark):
    def broadcasts(table, **bounds):
        marked = sized_broadcast(table, **bounds)
        return "broadcast" in marked._jdf.queryExecution().analyzed().toString()

    # A few long texts weigh more than many numbers.
    texts = spark.range(20).select("id", F.repeat(F.lit("é"), 1000).alias("text"), F.array(F.lit("x" * 500)).alias("list"))
    assert broadcasts(texts) and broadcasts(texts, max_bytes=60_000)
    assert not broadcasts(texts, max_bytes=49_000) and not broadcasts(texts, max_rows=19)
    assert broadcasts(spark.range(1000), max_bytes=49_000) and broadcasts(texts.limit(0), max_bytes=0)
