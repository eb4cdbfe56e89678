"""Jobs over the archive's long table ``grid_obs``: conventions, selections,
unit conversions, per-cell climate and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.cells import is_missing, nan_to_null, wrap_longitude
from basingrid.functions.units import kelvin_to_celsius as k_to_c
from basingrid.functions.units import metres_to_mm as m_to_mm
from basingrid.operators import climate, grid, quality, rainfall
from basingrid.sources.tables import read_table

SENTINEL = -99.0


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_obs")


def grid_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive file: coordinate ranges, longitude convention, axis counts and steps."""
    return grid.profile(_grid(spark, folder))


def grid_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Archive-wide latitude (north first) and longitude (west first) axes with indices."""
    return grid.axes(_grid(spark, folder))


def grid_canonicalize(spark: SparkSession, folder: str, cell_size: float = 0.1) -> DataFrame:
    """Stored rows with wrapped longitude, NaN as NULL and archive lattice indices."""
    g = _grid(spark, folder)
    north, west = grid.grid_origin(g)
    return grid.canonicalize(g, north, west, cell_size)


def select_variable(spark: SparkSession, folder: str, variable: str = "tp") -> DataFrame:
    """Distinct (time, cell, value) of one variable; an unknown name raises KeyError."""
    return grid.select_variable(_grid(spark, folder), variable)


def select_spatial_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Variables varying over both latitude and longitude."""
    return grid.spatial_variables(_grid(spark, folder))


def select_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Series of 'precipitation', or of the first variable when it is absent."""
    g = _grid(spark, folder)
    source = grid.precipitation_source(g)
    return grid.unique_steps(g, source).select("time", "lat", "lon", "value",
                                               F.lit(source).alias("source"))


def merge_variables(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per (time, cell) with t2m, tp and precipitation; conflicts fail."""
    return grid.merge_variables(_grid(spark, folder))


def concat_by_coords(spark: SparkSession, folder: str, variable: str = "t2m") -> DataFrame:
    """All rows of one variable from every file, stacked, longitude wrapped, NaN as NULL."""
    g = grid.of_variable(_grid(spark, folder), variable)
    return g.select("file_name", "time", F.col("lat").cast("double").alias("lat"),
                    wrap_longitude("lon").alias("lon"), nan_to_null("value").alias("value"))


def wrap_longitude_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored (file, lon) with the longitude brought to -180..180."""
    g = _grid(spark, folder).select("file_name", F.col("lon").cast("double").alias("lon")).distinct()
    return g.withColumn("lon_wrapped", wrap_longitude("lon"))


def kelvin_to_celsius(spark: SparkSession, folder: str) -> DataFrame:
    """2 m temperature rows in degrees C."""
    g = grid.of_variable(_grid(spark, folder), "t2m")
    return g.select("time", F.col("lat").cast("double").alias("lat"),
                    F.col("lon").cast("double").alias("lon"), k_to_c("value").alias("value_c"))


def metres_to_mm(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation step rows in millimetres."""
    g = grid.of_variable(_grid(spark, folder), "tp")
    return g.select("time", F.col("lat").cast("double").alias("lat"),
                    F.col("lon").cast("double").alias("lon"), m_to_mm("value").alias("value_mm"))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with NULL or NaN values replaced by the station sentinel -99.0."""
    g = _grid(spark, folder)
    return g.withColumn("value", F.when(is_missing("value"), F.lit(SENTINEL)).otherwise(F.col("value")))


def mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: mean 2 m temperature in degrees C over valid steps."""
    return climate.mean_temperature(_grid(spark, folder))


def total_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: total precipitation in mm (0 when no valid step)."""
    return climate.total_precipitation(_grid(spark, folder))


def cell_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell and calendar month: total precipitation in mm."""
    return climate.cell_monthly_precipitation(_grid(spark, folder))


def precipitation_product_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell and day: reanalysis total beside the daily product, with the difference."""
    return climate.precipitation_product_comparison(_grid(spark, folder))


def annual_rain_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell and year: the greatest rainfall over 1, 2, 3, 5 and 10 consecutive days, the basis of design storms."""
    return rainfall.annual_maxima(_grid(spark, folder))


def corrected_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Reanalysis precipitation steps scaled per cell and calendar month to the amounts of the daily product."""
    return rainfall.corrected_precipitation(_grid(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive file: rows, keys, missing values by kind, time and load ranges."""
    return quality.file_quality(_grid(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cell keys delivered more than once, with files and distinct values."""
    return quality.duplicate_keys(_grid(spark, folder))


def late_deliveries(spark: SparkSession, folder: str, max_days: int = 31) -> DataFrame:
    """Files loaded more than ``max_days`` after the period they cover."""
    return quality.late_deliveries(_grid(spark, folder), max_days)


def archive_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per variable and month of the archive span: present vs expected steps."""
    return quality.month_completeness(_grid(spark, folder))
