"""File sinks and sources: single named files, CSV dialect, JSON lines, text lines, JDBC."""

from __future__ import annotations

import csv
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from docflow.sinks.files import CSV_READ_OPTIONS, publish_files, publish_single_file, write_csv
from docflow.sources.csv_files import read_csv_typed


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_single_csv_from_many_parts_some_empty(spark, tmp_dir):
    df = spark.range(0, 100).repartition(16, F.col("id") % 3).withColumn("text", F.concat(F.lit("v"), F.col("id")))
    assert df.rdd.getNumPartitions() == 16
    path = publish_single_file(df, tmp_dir, "out.csv")
    with open(_local(path), newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["id", "text"]
    assert sorted(int(r[0]) for r in rows[1:]) == list(range(100))
    assert [os.path.basename(p) for p in os.listdir(tmp_dir) if not p.startswith(".")] == ["out.csv"]


def test_empty_input_gives_header_only_csv_and_empty_json(spark, tmp_dir):
    empty = spark.createDataFrame([], "a BIGINT, b STRING")
    with open(_local(publish_single_file(empty, tmp_dir, "e.csv")), newline="") as f:
        assert f.read() == "a,b\n"
    assert os.path.getsize(_local(publish_single_file(empty, tmp_dir, "e.json", fmt="json"))) == 0


def test_failed_publish_leaves_previous_target(spark, tmp_dir):
    publish_single_file(spark.createDataFrame([(1,)], "a INT"), tmp_dir, "t.csv")
    failing = spark.range(3).select(F.raise_error(F.lit("boom")).alias("a"))
    with pytest.raises(Exception):
        publish_files([(spark.range(2).toDF("a"), tmp_dir, "other.csv", "csv"), (failing, tmp_dir, "t.csv", "csv")])
    with open(f"{tmp_dir}/t.csv") as f:
        assert f.read() == "a\n1\n"
    assert not os.path.exists(f"{tmp_dir}/other.csv")


def test_csv_quoting_round_trip(spark, tmp_dir):
    # Made-up values that exercise the CSV dialect.
    values = ['a,b', 'say "hi"', '  outer  ', "", None, "tab\there", "ünïcødé 🎬"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    write_csv(df.coalesce(1), f"{tmp_dir}/parts")
    back = spark.read.options(**CSV_READ_OPTIONS).option("header", True).schema("i INT, v STRING").csv(f"{tmp_dir}/parts")
    assert {r.i: r.v for r in back.collect()} == dict(enumerate(values))
    part = [p for p in os.listdir(f"{tmp_dir}/parts") if p.startswith("part-")][0]
    with open(f"{tmp_dir}/parts/{part}", newline="") as f:
        parsed = list(csv.reader(f))[1:]
    assert [r[1] for r in parsed] == [v if v is not None else "" for v in values]


def test_csv_inference_follows_loader(spark, tmp_dir):
    path = f"{tmp_dir}/t.csv"
    with open(path, "w") as f:
        f.write('code,n,na,day,x\n0012345,1,NA,2020-01-01,1.5\n7,,x,2020-01-02,NaN\n')
    df = read_csv_typed(spark, path)
    assert dict(df.dtypes) == {"code": "bigint", "n": "bigint", "na": "string", "day": "string", "x": "double"}
    rows = sorted(df.collect(), key=lambda r: r.code)
    assert rows[0].code == 7 and rows[0].n is None and rows[1].code == 12345 and rows[1].na == "NA"


def test_truncated_line_fails_strict_import_and_is_quarantined_otherwise(spark, tmp_dir):
    from docflow.plans.airports import import_airport_files

    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.jsonl", "w") as f:
        f.write('{"ident":"0A","type":"heliport"}\n{"ident":"0B","ty\n')
    with pytest.raises(ValueError, match="a.jsonl:2"):
        import_airport_files(spark, landing, f"{tmp_dir}/strict", strict=True)
    docs = import_airport_files(spark, landing, f"{tmp_dir}/db", quarantine=f"{tmp_dir}/q")
    assert [(r.file_name, r.line_no, r.ident) for r in docs.collect()] == [("a.jsonl", 1, "0A")]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{tmp_dir}/q").collect()] == [(2, "malformed")]
