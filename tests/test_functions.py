"""Column functions against plain Python: number formatting of the station
files and the map projections (round trips through the forward mapping)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from basingrid.functions.projection import lonlat_to_utm_north, to_lonlat


def _values() -> list[float]:
    rng = random.Random(7)
    edge = [0.0, -0.0, 0.5, -0.5, 0.05, 0.0005, -0.0005, 0.00049999, 1.0005, 2.5, 1234567.125,
            -1234567.875, 1e-12, 0.125, 0.375, 999.9995, 1e15]
    rand = [rng.uniform(-1e4, 1e4) for _ in range(3000)] + [rng.uniform(-1, 1) for _ in range(3000)]
    rand += [round(rng.uniform(-50, 50), 4) for _ in range(2000)]
    return edge + rand


def test_utm_inverse_round_trips(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        zone = rng.randint(1, 60)
        lon0 = zone * 6.0 - 183.0
        rows.append((i, 32600 + zone, zone, lon0 + rng.uniform(-3.0, 3.0), rng.uniform(0.0, 84.0)))
    df = spark.createDataFrame(rows, "i long, epsg int, zone int, lon double, lat double")
    x, y = lonlat_to_utm_north(F.col("lon"), F.col("lat"), F.col("zone"))
    fwd = df.select("i", "epsg", "lon", "lat", x.alias("x"), y.alias("y"))
    back_lon, back_lat = to_lonlat("x", "y", "epsg")
    out = fwd.select("lon", "lat", back_lon.alias("lon2"), back_lat.alias("lat2")).collect()
    worst = max(max(abs(r["lon"] - r["lon2"]), abs(r["lat"] - r["lat2"])) for r in out)
    assert worst < 1e-8


def test_web_mercator_inverse(spark):
    radius = 6378137.0
    rows = [(lon, lat) for lon in (-179.5, -20.0, 0.0, 45.25, 179.9) for lat in (-80.0, -1.5, 0.0, 33.3, 84.9)]
    df = spark.createDataFrame(
        [(lon, lat, math.radians(lon) * radius, radius * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))
         for lon, lat in rows], "lon double, lat double, x double, y double")
    lon2, lat2 = to_lonlat("x", "y", F.lit(3857))
    for r in df.select("lon", "lat", lon2.alias("lon2"), lat2.alias("lat2")).collect():
        assert abs(r["lon"] - r["lon2"]) < 1e-9 and abs(r["lat"] - r["lat2"]) < 1e-9


def test_unknown_code_gives_null(spark):
    df = spark.createDataFrame([(500000.0, 0.0, 32701), (1.0, 2.0, 4326)], "x double, y double, epsg int")
    lon, lat = to_lonlat("x", "y", "epsg")
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [(None, None), (1.0, 2.0)]


def test_small_tables_broadcast_only_under_bounds(spark):
    from basingrid.operators import sizing

    df = spark.range(1000).selectExpr("id", "repeat('x', 100) AS pad")
    hinted = sizing.small(df)
    too_many = sizing.small(df, max_rows=10)
    too_big = sizing.small(df, max_bytes=1000)
    plan = lambda d: d.join(spark.range(5), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(hinted).lower()
    assert "broadcast" not in plan(too_many).lower()
    assert "broadcast" not in plan(too_big).lower()
    assert sizing.stored_bytes(hinted) > 1000
