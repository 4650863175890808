"""Graph jobs, sessions and popularity lists against brute-force Python versions."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from docflow.plans.ratings import sessionize

RATINGS = "_id STRING, userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"


def _random_ratings(seed=1, users=12, movies=30, heavy=25):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        n = heavy if u == 0 else rnd.randint(0, 8)
        for m in rnd.sample(range(movies), n):
            rating = rnd.choice([0.5, 3.0, 4.5, None, float("nan"), 7.0])
            rows.append((f"{u}-{m}-{len(rows)}", u, m, rating, rnd.randint(0, 10**6)))
        if u == 1:
            rows.append((f"dup{len(rows)}", u, 3, 4.0, 5))
            rows.append((f"dup{len(rows)}", u, 3, 4.0, 5))
    return rows


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for u in range(4):
        t = 86400 * 5 - 4000
        for i in range(60):
            t += rnd.choice([0, 10, 1799, 1800, 1801, 5000, 90000])
            rows.append((f"{u}-{i}", u, rnd.randint(1, 5), 3.0, t))
    rows.append(("late", 0, 9, 3.0, 86400 * 5 - 3000))
    rows.append(("nullts", 0, 9, 3.0, None))
    df = spark.createDataFrame(rows, RATINGS)
    expected = set()
    for u in range(4):
        ev = sorted((t, m) for _, uu, m, _, t in rows if uu == u and t is not None)
        start = prev = None
        movies: set = set()
        count = 0
        for t, m in ev + [(None, None)]:
            if t is None or (prev is not None and t - prev > 1800):
                if start is not None:
                    expected.add((u, start, prev, count, len(movies)))
                start, movies, count = t, set(), 0
            if t is None:
                break
            if start is None:
                start = t
            movies.add(m)
            count += 1
            prev = t
    for bucket in (86400, 3600, 600):
        for most in (0, 60, 10**6):
            got = {tuple(r) for r in sessionize(df, bucket_seconds=bucket, most_events=most).collect()}
            assert got == expected


def test_sessions_shuffle_events_once(spark):
    df = spark.createDataFrame([("a", 1, 2, 3.0, 100), ("b", 1, 3, 3.0, 200)], RATINGS)
    assert sessionize(df)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
