"""Version history, the point-in-time training table, erased accounts and compared recommenders."""

from __future__ import annotations

import datetime
import glob
import shutil

import pytest
from pyspark.sql import functions as F
from sqlcheck import rows_multiset

from docflow.operators import collection as coll
from docflow.plans import history
from docflow.plans.erasure import erase_accounts
from docflow.plans.ratings import RATING_FIELDS, merge_rating_changes
from docflow.sinks.files import publish_single_file
from docflow.tables import RATING_CHANGES, RATINGS, read_table


def test_edits_may_come_in_any_order_and_twice(spark, odd_dir, tmp_dir):
    ratings, changes = read_table(spark, odd_dir, RATINGS), read_table(spark, odd_dir, RATING_CHANGES)
    early = F.col("changed_at") < F.lit(datetime.datetime(2025, 1, 20))
    found = []
    for name, parts in {"once": [changes], "late": [changes.where(~early), changes.where(early), changes.where(early)]}.items():
        path = f"{tmp_dir}/{name}"
        for part in parts[:1]:
            history.add_changes(part, path)
        history.start_history(ratings, path)
        history.start_history(ratings, path)
        for part in parts[1:]:
            history.add_changes(part, path)
        found.append(coll.read_collection(spark, path))
    once, late = (history.versions(stored) for stored in found)
    assert rows_multiset(once.collect()) == rows_multiset(late.collect())

    merged = rows_multiset(merge_rating_changes(ratings, changes).collect())
    assert rows_multiset(late.where("valid_to IS NULL").select(*RATING_FIELDS).collect()) == merged
    assert rows_multiset(history.as_of(found[1], datetime.datetime(2030, 1, 1)).collect()) == merged
    untouched = history.as_of(found[1], datetime.datetime(2000, 1, 1)).select(*RATING_FIELDS)
    assert rows_multiset(untouched.collect()) == rows_multiset(ratings.select(*RATING_FIELDS).collect())


def test_edit_without_a_time_fails(spark, tmp_dir):
    edit = spark.createDataFrame([("a", 1, 1, 2.0, 5, None)], "_id string, userId long, movieId long, rating double, timestamp long, changed_at timestamp")
    with pytest.raises(Exception, match="changed_at"):
        history.add_changes(edit, f"{tmp_dir}/history")


def _stored(spark, folder):
    """A collection of three loads and a published file; accounts 1 and 2 will be closed."""
    docs = "_id string, userId long, text string"
    loads = {"a": [("1", 1, "x"), ("2", 3, "y"), ("3", None, "z")], "b": [("4", 2, "x")], "c": [("5", 3, "x"), ("6", 3, "x")]}
    for load, rows in loads.items():
        coll.append_documents(spark.createDataFrame(rows, docs), f"{folder}/notes", load_id=load, replace=False)
    rows = spark.createDataFrame([(1, 'say "a"'), (3, 'b, "c"'), (3, ""), (None, None), (11, " d ")], "USER_ID long, NOTE string")
    return f"{folder}/notes", publish_single_file(rows, folder, "notes.csv")


def test_erased_accounts_are_gone_everywhere(spark, tmp_dir):
    notes, published = _stored(spark, tmp_dir)
    untouched = glob.glob(f"{notes}/load_id=c/*.parquet")
    accounts = spark.createDataFrame([(1,), (2,), (2,), (99,)], "id long")
    report = erase_accounts(accounts, {notes: "userId"}, {published: "USER_ID"})
    assert sorted(map(tuple, report.collect())) == [("notes", 4, 2, 1), ("notes.csv", 4, 1, 2)]
    assert sorted(r["_id"] for r in coll.read_collection(spark, notes).collect()) == ["2", "3", "5", "6"]
    assert glob.glob(f"{notes}/load_id=c/*.parquet") == untouched
    with open(published) as lines:
        assert sorted(lines.read().splitlines()) == sorted(["USER_ID,NOTE", '3,"b, ""c"""', '3,""', ",", "11, d "])
    # Nothing is left beside them, and nothing more to erase.
    assert not glob.glob(f"{notes}/_rewrite*") and not glob.glob(f"{tmp_dir}/_staging*")
    again = erase_accounts(accounts, {notes: "userId"}, {published: "USER_ID"})
    assert [r["erased"] for r in again.collect()] == [0, 0]


def test_interrupted_erasure_is_finished(spark, tmp_dir):
    notes, _ = _stored(spark, tmp_dir)
    # As if the job had been lost after it removed the old load and before the new one took its place.
    kept = coll.read_collection(spark, notes).where("load_id = 'a' AND userId = 3")
    kept.write.partitionBy("load_id").parquet(f"{notes}/_rewrite/loads")
    shutil.move(f"{notes}/load_id=a", f"{tmp_dir}/lost")
    erase_accounts(spark.createDataFrame([(1,), (2,)], "id long"), {notes: "userId"}, {})
    assert sorted(r["_id"] for r in coll.read_collection(spark, notes).collect()) == ["2", "5", "6"]
    assert not glob.glob(f"{notes}/_rewrite*")
