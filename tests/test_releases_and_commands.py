"""Releases of several files, and the pipelines run as commands."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docflow.cli import main
from docflow.operators import collection as coll
from docflow.plans.releases import RECOMMENDER_RELEASE_SQL, publish_recommender_release_job
from docflow.sinks.releases import current_release, make_current, publish_release, release_path, releases
from sqlcheck import assert_matches_sql


def _names(folder: str) -> list[str]:
    return sorted(n for n in os.listdir(folder) if not n.endswith(".crc"))


def test_readers_switch_between_whole_releases(spark, tmp_dir):
    root, table = f"{tmp_dir}/published", spark.range(3)
    assert current_release(spark, root) is None and releases(spark, root) == []
    assert publish_release(spark, root, {"a.csv": table, "b.csv": table}) == 1
    assert publish_release(spark, root, {"a.csv": table.limit(0)}) == 2
    assert current_release(spark, root) == 2 and _names(release_path(root, 1)) == ["a.csv", "b.csv"]
    with open(f"{release_path(root, 2)}/a.csv") as file:
        assert file.read() == "id\n"
    make_current(spark, root, 1)
    broken = table.select(F.raise_error(F.lit("made up for the test")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made up"):
        publish_release(spark, root, {"a.csv": table, "b.csv": broken})
    with pytest.raises(ValueError):
        make_current(spark, root, 3)
    assert current_release(spark, root) == 1 and _names(root) == ["CURRENT", "release-1", "release-2"]


def test_recommender_release_matches_sql(spark, odd_dir):
    assert_matches_sql(publish_recommender_release_job(spark, odd_dir), odd_dir, RECOMMENDER_RELEASE_SQL)


def test_commands_use_the_given_names_only(spark, tmp_dir):
    own = ["--folder", tmp_dir]
    os.makedirs(f"{tmp_dir}/in/day")
    # Made-up files.
    files = {
        "in/day/a.jsonl": '{"ident":"A","extra":[1]}\n{"cut\n', "films.csv": 'movieId,title,genres\n7,"Two\nLines",Drama\n',
        "scores.csv": "userId,movieId,rating,timestamp\n1,7,2.5,10\n1,8,4.0,11\n", "labels.csv": "userId,movieId,tag,timestamp\n1,7,x,12\n",
    }
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write(text)
    main(["import", "in", "travel.fields", "--quarantine", "bad", *own])
    main(["load", "films.all=films.csv", "films.scores=scores.csv", "films.labels=labels.csv", "--load-id", "x", *own])
    # The same load once more replaces itself.
    main(["load", "films.all=films.csv", "--load-id", "x", *own])
    main(["export", "travel.fields", "out/fields.json", *own])
    main(["export", "films.all", "out/films.json", *own])
    publish = ["publish", "--ratings", "films.scores", "--tags", "films.labels", "--movies", "films.all", "--interactions", "reco/events.csv", *own]
    main([*publish, "--items", "reco/goods.csv"])
    read = lambda name: open(f"{tmp_dir}/{name}").read()
    assert read("reco/events.csv") == "ITEM_ID,TIMESTAMP,USER_ID,EVENT_TYPE\n7,10,1,click\n8,11,1,watch\n"
    assert read("reco/goods.csv") == "ITEM_ID,GENRES,CREATION_TIMESTAMP\n7,Drama,12\n"
    assert '"extra":[1]' in read("out/fields.json") and read("out/films.json").count("\n") == 1
    assert coll.read_collection(spark, f"{tmp_dir}/films/all").count() == 1
    for wrong in (["export", "films.none", "out/films.json"], ["import", "none", "travel.fields"], ["load", "films.all=films.csv", "films.b=none.csv"], ["export", "films.all", "../x.json"]):
        with pytest.raises((FileNotFoundError, ValueError)):
            main([*wrong, *own])
    with pytest.raises(SystemExit):
        main(publish)
    assert coll.read_collection(spark, f"{tmp_dir}/films/all").count() == 1 and read("out/films.json").count("\n") == 1
    assert _names(tmp_dir) == ["bad", "films", "films.csv", "in", "labels.csv", "out", "reco", "scores.csv", "travel"]
