"""CSV fields with line breaks, in files that are split among many tasks."""

from __future__ import annotations

import csv
import random

import pytest

from docflow.operators import collection as coll
from docflow.plans.catalog import csv_round_trip, load_csv_records, movie_release_year
from docflow.sources.csv_files import read_csv_typed
from docflow.sources.csv_records import read_records


@pytest.fixture()
def small_splits(spark):
    """Splits of 64 bytes, so that records cross them."""
    names = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, size in names.items():
        spark.conf.set(name, size)
    yield
    for name, size in before.items():
        spark.conf.set(name, size)


def test_records_that_cross_splits_come_out_whole(spark, tmp_dir, small_splits):
    rng = random.Random(4)
    parts = ["a", "\n", '"', ",", "\r", " ", "é", "\n\n", "x" * 90, "\t"]
    # Made-up texts of line breaks, quotes and commas; some are longer than several splits.
    rows = [[str(i), "".join(rng.choices(parts, k=rng.randrange(7))), str(i * i)] for i in range(120)]
    with open(f"{tmp_dir}/a.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerows([["id", "text", "square"], *rows])
    assert read_records(spark, f"{tmp_dir}/a.csv").rdd.getNumPartitions() > 10
    found = read_csv_typed(spark, f"{tmp_dir}/a.csv")
    assert [t for _, t in found.dtypes] == ["bigint", "string", "bigint"]
    assert sorted(map(tuple, found.collect())) == [(int(i), text or None, int(n)) for i, text, n in sorted(rows, key=lambda r: int(r[0]))]


def test_malformed_records_are_set_aside(spark, tmp_dir):
    with open(f"{tmp_dir}/a.csv", "w", encoding="utf-8") as file:
        file.write('id,text\n1,"two\nlines"\n2,"too",many\n3\n\n4,"a""b"\n')
    counts = load_csv_records(spark, f"{tmp_dir}/a.csv", f"{tmp_dir}/db", f"{tmp_dir}/bad")
    assert counts == {"loaded": 3, "quarantined": 1}
    assert sorted((r.id, r.text) for r in coll.read_collection(spark, f"{tmp_dir}/db").collect()) == [(1, "two\nlines"), (3, None), (4, 'a"b')]
    assert [(r.text, r.reason) for r in spark.read.parquet(f"{tmp_dir}/bad").collect()] == [('2,"too",many', "too_many_fields")]
    with pytest.raises(Exception, match="malformed CSV record"):
        load_csv_records(spark, f"{tmp_dir}/a.csv", f"{tmp_dir}/strict", f"{tmp_dir}/bad", strict=True)


def test_titles_with_line_breaks_survive(spark, tmp_dir):
    rows = [("a", 1, 'Two\nLines, "quoted" (1999)', ""), ("b", 2, " plain", None)]
    movies = spark.createDataFrame(rows, "_id STRING, movieId BIGINT, title STRING, genres STRING")
    assert sorted(map(tuple, csv_round_trip(movies, f"{tmp_dir}/movies").collect())) == rows
    assert [(r.clean_title, r.year) for r in movie_release_year(movies).orderBy("_id").collect()] == [('Two\nLines, "quoted"', 1999), ("plain", None)]
