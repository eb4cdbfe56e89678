"""Station jobs: the daily product's cells as numbered precipitation stations,
their ordered series, catalog and the text files hydrological models read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.text import station_file_name
from basingrid.operators import elevation, grid, sizing, stations
from basingrid.session import run_dir
from basingrid.sources import files
from basingrid.sources.tables import read_table

STATION_VARIABLE = "precipitation"
CATALOG_FILE = "stations.cli"


def _steps(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(distinct steps, numbered stations) of the daily product."""
    g = read_table(spark, folder, "grid_obs")
    steps = grid.unique_steps(g, STATION_VARIABLE)
    cells = grid.cells(grid.of_variable(g, STATION_VARIABLE))
    # Stations are one row per cell; broadcast under a checked bound so steps are not shuffled by cell.
    return steps, sizing.small(stations.number_cells(cells), name="stations")


def _ordered(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    steps, numbered = _steps(spark, folder)
    return stations.time_order(steps, numbered), numbered


def station_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's steps numbered in time order, with the start date."""
    ordered, _ = _ordered(spark, folder)
    return ordered


def station_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station: start date and the values in time order."""
    ordered, numbered = _ordered(spark, folder)
    return stations.series_arrays(ordered, numbered)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    g = read_table(spark, folder, "grid_obs")
    numbered = stations.number_cells(grid.cells(grid.of_variable(g, STATION_VARIABLE)))
    gt = elevation.geotransform(read_table(spark, folder, "dem_meta"))
    return stations.catalog(numbered, read_table(spark, folder, "dem_tiles"), gt)


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows: id, name, coordinates, elevation (-99.0 unknown) and file name."""
    return _catalog(spark, folder).select("id", "name", "lat", "lon", "elev", "pcp")


def station_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Names, file names, date line and 4/3/1-decimal numbers of every station step."""
    ordered, numbered = _ordered(spark, folder)
    return stations.text_fields(ordered, numbered)


def station_series_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``station<id>_pcp.txt`` for every station; return the lines read back."""
    ordered, _ = _ordered(spark, folder)
    lines = stations.series_lines(ordered).withColumn("file", station_file_name("id"))
    out = out_dir or run_dir(spark, "station_series_export")
    files.write_named_files(lines, out)
    back = files.read_named_files(spark, out, "station*_pcp.txt")
    station_id = F.regexp_extract("file", r"^station([0-9]+)_pcp\.txt$", 1).cast("int")
    return back.select(station_id.alias("id"), "seq", "line")


def station_catalog_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the tab-separated ``stations.cli``; return its lines read back."""
    lines = stations.catalog_lines(_catalog(spark, folder)).withColumn("file", F.lit(CATALOG_FILE))
    out = out_dir or run_dir(spark, "station_catalog_export")
    files.write_named_files(lines, out)
    return files.read_named_files(spark, out, CATALOG_FILE).select("seq", "line")
