"""Find the nearest large airport of every airfield.

Positions are points on a unit sphere, so neither the 180th meridian nor the poles are special.
Large airports are cut into blocks of neighbours. One short row per block, its centre and radius,
tells each airfield which few blocks can hold its nearest one. Only those are searched, in work
units of bounded size, so no airfield meets every large airport.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators.transforms import sized_broadcast
from docflow.session import run_dir
from docflow.tables import AIRPORTS, read_table

EARTH_RADIUS_KM = 6371.0088
#: Large airports in a block at least, and those that one task sorts into blocks.
BLOCK, SORTED = 64, 200_000
#: Airfields in a work unit, and those that one task searches for.
UNIT, SEARCHED = 1024, 50_000


def on_sphere(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    """Unit vectors. Each place has one vector, however its longitude is written."""
    turn = np.radians(np.where(longitude == -180, 180.0, longitude))
    up = np.radians(latitude)
    level = np.where(np.abs(latitude) == 90, 0.0, np.cos(up))
    return np.column_stack([level * np.cos(turn), level * np.sin(turn), np.sin(up)])


def located(airports: DataFrame) -> DataFrame:
    """ident, type, longitude and latitude of the documents with a valid position."""
    at = F.col("geometry.coordinates")
    place = airports.where(F.size(at) == 2).select("ident", "type", at[0].alias("longitude"), at[1].alias("latitude"))
    return place.where("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90")


def _blocks(most: int):
    """Pack neighbours into blocks, each sorted by ident so that the first of equals is the smallest."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame(columns=["ident", "longitude", "latitude"])]).sort_values("ident")
        idents, places = rows["ident"].to_numpy(), on_sphere(rows["longitude"].to_numpy(float), rows["latitude"].to_numpy(float))
        waiting = [np.arange(len(rows))] if len(rows) else []
        while waiting:
            own = waiting.pop()
            vectors = places[own]
            if len(own) > most:
                # Halved where it is widest, which keeps blocks compact.
                order = np.argsort(vectors[:, np.ptp(vectors, axis=0).argmax()], kind="stable")
                waiting += [np.sort(own[half]) for half in np.array_split(order, 2)]
                continue
            centre = vectors.mean(axis=0)
            radius = np.linalg.norm(vectors - centre, axis=1).max()
            yield pd.DataFrame({"idents": [idents[own].tolist()], "vectors": [vectors.ravel()], "centre": [centre], "radius": [radius]})

    return run


def _candidates(ids: np.ndarray, centres: np.ndarray, radii: np.ndarray):
    """Pack airfields by the blocks that can hold their nearest large airport."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            most = max(1, 4_000_000 // len(ids))
            for start in range(0, len(frame), most):
                part = frame.iloc[start : start + most]
                vectors = on_sphere(part["longitude"].to_numpy(float), part["latitude"].to_numpy(float))
                away = np.sqrt(np.maximum((vectors**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * vectors @ centres.T, 0))
                # Some large airport is no further than this; blocks that begin beyond it are out.
                surely = (away + radii).min(axis=1)
                block, row = np.nonzero((away - radii <= surely[:, None] + 1e-7).T)
                # Counted within each block, so that a unit is full before the next one begins.
                found = part.iloc[row].assign(block=ids[block], unit=(np.arange(len(row)) - np.searchsorted(block, block)) // UNIT)
                yield found.groupby(["block", "unit"], as_index=False).agg(list)[["block", "ident", "longitude", "latitude"]]

    return run


def _search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples():
            vectors, large = on_sphere(np.array(r.longitude), np.array(r.latitude)), np.array(r.vectors).reshape(-1, 3)
            # The product finds the nearest but for rounding; only what comes so close is measured.
            near = vectors @ large.T
            row, best = np.nonzero(near >= near.max(axis=1)[:, None] - 1e-14)
            away = np.sqrt(((vectors[row] - large[best]) ** 2).sum(axis=1))
            order = np.lexsort((best, away, row))
            first = order[np.searchsorted(row, np.arange(len(vectors)))]
            yield pd.DataFrame({
                "ident": r.ident, "longitude": r.longitude, "latitude": r.latitude,
                "away": away[first], "large_ident": np.array(r.idents, object)[best[first]],
            })


def nearest_large_airport(airports: DataFrame) -> DataFrame:
    """Per distinct (ident, longitude, latitude) the nearest large airport and its distance in km.

    Equal distances go to the smallest ident. Documents without a valid position are left out.
    Without any large airport both columns are null.
    """
    spark, places = airports.sparkSession, located(airports)
    fields = places.select("ident", "longitude", "latitude").distinct()
    # Of several at one place only the smallest ident can win.
    large = places.where("type = 'large_airport'").groupBy("longitude", "latitude").agg(F.min("ident").alias("ident"))
    band = F.floor(F.col("latitude") / 5)
    count = large.count()
    ordered = large.repartitionByRange(-(-count // SORTED) or 1, band, "longitude")
    # About as many blocks as airports in each, so that neither grows as fast as their product.
    packed = ordered.select("ident", "longitude", "latitude").mapInPandas(_blocks(max(BLOCK, isqrt(count))), "idents array<string>, vectors array<double>, centre array<double>, radius double")
    path = run_dir(spark, "airport-blocks")
    packed.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    blocks = spark.read.parquet(path)
    # One row a block: no more than about twice the square root of the number of large airports, if there are many.
    bounds = blocks.select("block", "centre", "radius").toPandas()
    if bounds.empty:
        return fields.select("*", F.lit(None).cast("string").alias("large_ident"), F.lit(None).cast("double").alias("distance_km"))
    find = _candidates(bounds["block"].to_numpy(), np.stack(bounds["centre"].to_numpy()), bounds["radius"].to_numpy())
    # Neighbours are looked up together, since they need the same few blocks.
    together = fields.repartitionByRange(places.count() // SEARCHED + 1, band, "longitude").sortWithinPartitions(band, "longitude")
    units = together.mapInPandas(find, "block long, ident array<string>, longitude array<double>, latitude array<double>").join(sized_broadcast(blocks.select("block", "idents", "vectors")), "block")
    found = units.select("ident", "longitude", "latitude", "idents", "vectors").mapInPandas(_search, "ident string, longitude double, latitude double, away double, large_ident string")
    best = found.groupBy("ident", "longitude", "latitude").agg(F.min(F.struct(F.round("away", 14).alias("away"), "large_ident")).alias("best"))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("best.away") / 2, F.lit(1.0)))
    return best.select("ident", "longitude", "latitude", F.col("best.large_ident").alias("large_ident"), distance.alias("distance_km"))


def nearest_large_airport_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_large_airport(read_table(spark, root, AIRPORTS))
