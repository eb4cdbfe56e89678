"""Read the archive's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basingrid.sources.netcdf import coordinate_names

TABLES = (
    "grid_obs", "hourly_slabs", "watersheds", "dem_tiles", "dem_meta",
    "query_points", "archive_files", "download_plans", "fetch_log",
)


def named_coordinates(grid: DataFrame) -> DataFrame:
    """``grid`` with its coordinates called lat and lon, whichever of their usual names they had."""
    lat, lon = coordinate_names(grid.columns)
    if lat is None or lon is None:
        raise ValueError(f"no latitude and longitude among the columns {', '.join(grid.columns)}")
    return grid.withColumnsRenamed({lat: "lat", lon: "lon"})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<folder>/<name>.parquet``."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return named_coordinates(table) if name == "grid_obs" else table
