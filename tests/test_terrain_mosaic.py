"""The merged raster serves elevation lookups, and sheets that cannot be placed are reported."""

from __future__ import annotations
from basingrid.plans import terrain_jobs


def test_unsupported_sheets_are_reported(spark, data_dir, scratch):
    terrain_jobs.terrain_mosaic(spark, f"{data_dir}/sf0.001", scratch)
    assert [r["epsg"] for r in spark.read.parquet(f"{scratch}/unsupported_sheets").collect()] == [3035]
