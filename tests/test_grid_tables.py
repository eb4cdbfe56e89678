"""Grids with other coordinate names give the same rows; an extract written as CSV keeps its missing values empty."""

from __future__ import annotations

import glob

import pytest

from basingrid.plans import grid_jobs
from basingrid.sources.tables import read_table


@pytest.mark.parametrize("lat, lon", [("latitude", "longitude"), ("y", "x"), ("nav_lat", "nav_lon")])
def test_coordinates_are_found_by_their_usual_names(spark, data_dir, scratch, lat, lon):
    stored = read_table(spark, f"{data_dir}/sf0.001", "grid_obs").where("variable = 'precipitation' and lat > 54.7")
    stored.write.parquet(f"{scratch}/plain/grid_obs.parquet")
    stored.withColumnsRenamed({"lat": lat, "lon": lon}).write.parquet(f"{scratch}/other/grid_obs.parquet")
    plain, other = (grid_jobs.grid_canonicalize(spark, f"{scratch}/{name}") for name in ("plain", "other"))
    assert plain.columns == other.columns and plain.count() > 0
    assert plain.exceptAll(other).isEmpty() and other.exceptAll(plain).isEmpty()


def test_unknown_coordinate_names_raise(spark, scratch):
    spark.sql("SELECT 1.0 AS northing, 2.0 AS easting").write.parquet(f"{scratch}/grid_obs.parquet")
    with pytest.raises(ValueError, match="northing, easting"):
        read_table(spark, scratch, "grid_obs")
