"""Movie detail documents, incremental interactions, airport versions, and undone publishing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from docflow.plans.airport_sync import sync_airports, synced_airports
from docflow.plans.changed_interactions import publish_changed_interactions
from docflow.sinks import files
from docflow.tables import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_only_changed_interactions_are_published(spark, tmp_dir):
    ratings = table(spark, "ratings", [("a", 1, 1, 4.0, 5), ("b", 1, 2, 4.0, 5), ("c", 1, 3, None, None)])
    day = datetime(2025, 1, 2)
    edits = [("a", 1, 1, 5.0, 5, day), ("b", 1, 2, 1.0, 5, day), ("c", 1, 3, None, None, day), ("d", None, None, None, None, day), ("b", 1, 2, 2.0, 5, day)]
    changes = table(spark, "rating_changes", edits)
    rows = publish_changed_interactions(ratings, changes, tmp_dir, "new.csv").orderBy("_id").collect()
    assert [tuple(r) for r in rows] == [("b", 2, 5, 1, "click", "changed"), ("d", None, None, None, None, "new")]
    publish_changed_interactions(ratings, changes.limit(0), tmp_dir, "new.csv")
    with open(f"{tmp_dir}/new.csv") as f:
        assert f.read() == "ITEM_ID,TIMESTAMP,USER_ID,EVENT_TYPE\n"


def test_latest_airport_version_wins_in_any_order(spark, tmp_dir):
    first, second = datetime(2024, 1, 1), datetime(2024, 2, 1)
    # Made-up deliveries, some lines broken on purpose.
    old = [("a", 1, '{"ident":"007","name":"Old","type":"heliport"}', first), ("a", 2, '{"ident":12,"name":"N"}', first), ("a", 3, "{oops", first), ("a", 4, '{"ident":" "}', first)]
    new = [("b", 1, '{"ident":"007","name":"New"}', second), ("b", 2, '{"ident":true}', second), ("b", 3, '{"ident":1.5}', second), ("b", 4, '{"ident":"true"}', second), ("b", 5, '{"name":"x"}', second)]
    ddl = "file_name STRING, line_no BIGINT, value STRING, arrived_at TIMESTAMP"
    results = []
    for name, loads in {"forward": [old, new, new], "backward": [new, old]}.items():
        counts = [sync_airports(spark.createDataFrame(rows, ddl), f"{tmp_dir}/{name}", f"{tmp_dir}/{name}-bad") for rows in loads]
        results.append((counts, sorted(map(tuple, synced_airports(spark, f"{tmp_dir}/{name}").collect()))))
        bad = spark.read.parquet(f"{tmp_dir}/{name}-bad").select("file_name", "line_no").distinct().collect()
        assert sorted(map(tuple, bad)) == [("a", 3), ("a", 4), ("b", 2), ("b", 3), ("b", 5)]
    assert results[0][1] == results[1][1] == [
        ("007", None, "New", None, "b", 1), ("12", None, "N", None, "a", 2), ("true", None, None, None, "b", 4)
    ]
    assert results[0][0] == [{"inserted": 2, "replaced": 0}, {"inserted": 1, "replaced": 1}, {"inserted": 0, "replaced": 0}]
    assert results[1][0] == [{"inserted": 2, "replaced": 0}, {"inserted": 1, "replaced": 0}]


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_failed_publishing_leaves_old_files(spark, tmp_dir, monkeypatch, failing):
    frame = lambda n: spark.range(n).coalesce(1)
    files.publish_files([(frame(1), tmp_dir, "a.csv", "csv"), (frame(1), tmp_dir, "b.csv", "csv")])
    before = {n: open(f"{tmp_dir}/{n}").read() for n in ("a.csv", "b.csv")}
    rename, calls = files.rename_over, []

    def flaky(*args):
        calls.append(args)
        if len(calls) == failing:
            raise OSError("made up for the test")
        rename(*args)

    monkeypatch.setattr(files, "rename_over", flaky)
    with pytest.raises(OSError):
        files.publish_files([(frame(2), tmp_dir, "a.csv", "csv"), (frame(2), tmp_dir, "b.csv", "csv")])
    assert {n: open(f"{tmp_dir}/{n}").read() for n in ("a.csv", "b.csv")} == before
    assert not [n for n in os.listdir(tmp_dir) if n.startswith("_staging")]
