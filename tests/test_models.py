"""Recommendations, the tier model and the sketches."""

from __future__ import annotations

import duckdb
import numpy as np

from docflow.functions.ratings import at_most, event_label, truncate_to_long
from docflow.plans import ratings


def test_ratings_are_truncated_before_they_are_compared(spark):
    values = [2.999, 3.0, -0.5, -2.5, 1e300, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, r DOUBLE").orderBy("i")
    rows = df.select(truncate_to_long("r").alias("t"), at_most("r", 3).alias("low"), event_label("r").alias("label")).collect()
    assert [r.t for r in rows] == [2, 3, 0, -2, 2**62, None, None, None]
    assert [r.low for r in rows][:5] == [True, True, True, True, False] and rows[-1].low is None
    assert [r.label for r in rows] == ["click", "watch", "click", "click", "watch", None, None, None]
