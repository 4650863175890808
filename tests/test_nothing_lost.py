"""Loads, merges and graph jobs that once could lose or mix up data."""

from __future__ import annotations

import datetime
import decimal
import json
import pathlib

import pytest

from docflow.operators.transforms import apply_mapping, map_records, rename_fields


def test_map_records_keeps_declared_types(spark):
    row = (1, 0.5, datetime.date(2024, 1, 2), datetime.datetime(2024, 1, 2, 3), decimal.Decimal("1.5"))
    df = spark.createDataFrame([row], "a int, f float, d date, t timestamp, n decimal(3,1)")
    assert [tuple(r) for r in map_records(df, lambda r: r, df.schema).collect()] == [row]


def test_text_that_is_no_number_maps_to_null(spark):
    df = spark.createDataFrame([("abc",), ("1.5",)], "a string")
    assert [r.b for r in apply_mapping(df, [("a", "b", "decimal(3,1)")]).collect()] == [None, decimal.Decimal("1.5")]


def test_rename_onto_a_name_in_other_case_is_refused(spark):
    with pytest.raises(ValueError):
        rename_fields(spark.createDataFrame([(1, 2)], "a int, b int"), [("a", "B")])
