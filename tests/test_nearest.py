"""The nearest large airport equals that of a search through all of them."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd

from docflow.plans import nearest
from docflow.plans.nearest import nearest_large_airport

SCHEMA = "ident STRING, type STRING, name STRING, geometry STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"


def _km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_nearest_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 8)
    rng = random.Random(11)
    spots = [(rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for _ in range(400)]
    # Made-up places at the poles, on both sides of the 180th meridian, and a crowd around one town.
    spots += [(0.0, 90.0), (77.0, 90.0), (10.0, -90.0), (180.0, 5.0), (-180.0, 5.0), (179.9, 5.1), (-179.9, 4.9)] + [(7 + rng.random() / 50, 50.0) for _ in range(200)]
    rows = [(f"A{i:04}", "large_airport" if i % 5 == 0 else "heliport", None, ("Point", list(s))) for i, s in enumerate(spots)]
    rows += [rows[0], ("A0000", "heliport", "again", rows[0][3]), ("Z", "large_airport", None, rows[0][3])]
    odd = [("x", "closed", None, None), ("y", "closed", None, ("Point", None)), ("z", "closed", None, ("Point", [1.0, None])), ("w", "closed", None, ("Point", [1.0, 91.0])), ("v", "closed", None, ("Point", [1.0, 2.0, 3.0]))]
    airports = spark.createDataFrame(rows + odd, SCHEMA)
    found = {(r.ident, r.longitude, r.latitude): (r.large_ident, r.distance_km) for r in nearest_large_airport(airports).collect()}
    assert found.keys() == {(r[0], *r[3][1]) for r in rows}
    large = sorted((r[0], tuple(r[3][1])) for r in rows if r[1] == "large_airport")
    for (ident, *place), (other, distance) in found.items():
        best = min(_km(tuple(place), p) for _, p in large)
        assert abs(distance - best) < 1e-4 and other in {i for i, p in large if _km(tuple(place), p) < best + 1e-4}
    assert found["A0000", *rows[0][3][1]] == ("A0000", 0.0)
    none = nearest_large_airport(airports.where("type = 'heliport'")).collect()
    assert none and all(r.large_ident is None and r.distance_km is None for r in none)


def test_work_units_are_full(monkeypatch):
    monkeypatch.setattr(nearest, "UNIT", 100)
    rng = np.random.default_rng(3)
    fields = pd.DataFrame({"ident": [f"F{i}" for i in range(3000)], "longitude": rng.uniform(-180, 180, 3000), "latitude": rng.uniform(-80, 80, 3000)})
    centres = nearest.on_sphere(np.arange(-180.0, 180.0, 18), np.zeros(20))
    units = pd.concat(nearest._candidates(np.arange(20), centres, np.full(20, 0.1))(iter([fields])))
    part_full = units[units["ident"].str.len() < 100]
    assert units["ident"].str.len().max() == 100 and part_full["block"].is_unique
