"""Terrain jobs: raster tiles to pixels, no-data masking and elevation lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.cells import cell_lat, cell_lon
from basingrid.functions.projection import has_forward
from basingrid.operators import elevation, grid, mosaic, points, sizing
from basingrid.session import run_dir
from basingrid.sources.tables import read_table


def _raster(spark: SparkSession, folder: str) -> tuple[DataFrame, elevation.GeoTransform]:
    gt = elevation.geotransform(read_table(spark, folder, "dem_meta"))
    return read_table(spark, folder, "dem_tiles"), gt


def dem_nodata_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored raster value with values below -30000 (and NaN) masked."""
    return elevation.tile_values(read_table(spark, folder, "dem_tiles"))


def dem_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The raster as a pixel table (one row per covered pixel), written as Parquet.

    Returns the written table read back.
    """
    tiles, gt = _raster(spark, folder)
    out = f"{out_dir or run_dir(spark, 'dem_load')}/pixels"
    elevation.pixels(tiles, gt).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dem_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Raw elevation of the pixel under each query point; NULL off the raster."""
    tiles, gt = _raster(spark, folder)
    pts = read_table(spark, folder, "query_points")
    lon = F.col("lon").cast("double")
    pts = pts.select("point_id", F.when(lon > 180, lon - 360).otherwise(lon).alias("lon"),
                     F.col("lat").cast("double").alias("lat"))
    s = elevation.sample(pts, ["point_id"], tiles, gt)
    return s.select("point_id", "px", "py", F.col("raw").alias("elevation"))


def elevation_at_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation at every grid cell centre: coverage, raw value and masked value."""
    tiles, gt = _raster(spark, folder)
    cells = grid.cells(read_table(spark, folder, "grid_obs"))
    s = elevation.sample(cells, ["lat", "lon"], tiles, gt)
    return s.select("lat", "lon", "px", "py", "on_raster", "raw", elevation.masked("raw").alias("elevation"))


def grid_with_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Every grid row with the raw terrain elevation of its cell centre.

    Elevation is looked up once per distinct cell; that cell table is written
    once and broadcast under a checked bound, so the grid is never shuffled
    by cell (a hot cell would otherwise land in one task).
    """
    tiles, gt = _raster(spark, folder)
    g = read_table(spark, folder, "grid_obs")
    cells = elevation.sample(grid.cells(g), ["lat", "lon"], tiles, gt)
    keyed = g.withColumn("_lat", cell_lat("lat")).withColumn("_lon", cell_lon("lon"))
    cells = sizing.small(cells.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                                      F.col("raw").alias("elevation_m")), name="cell_elevation")
    return keyed.join(cells, ["_lat", "_lon"], "left").drop("_lat", "_lon")


def terrain_sheet_elevations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Elevation at query points from rasters that each keep their own projection, such as UTM sheets.

    One row per point and sheet that covers it. Sheets in projections that are not supported give no rows;
    they are reported in the table ``unsupported_sheets``.
    """
    sheets = read_table(spark, folder, "terrain_sheets")
    out = out_dir or run_dir(spark, "terrain_sheet_elevations")
    sheets.where(~has_forward("epsg")).drop("elevation").write.mode("overwrite").parquet(f"{out}/unsupported_sheets")
    usable = points.usable_points(read_table(spark, folder, "query_points"))
    found = elevation.sample_sheets(usable, sheets.where(has_forward("epsg")))
    return found.select("sheet_id", "point_id", F.col("raw").alias("raw_m"), elevation.masked("raw").alias("elevation_m"))


def terrain_mosaic(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All terrain sheets merged into one raster on the archive's own pixel grid.

    The raster is also written as the table ``tiles``, in the form that elevation lookups read. Sheets in projections that are
    not supported are left out and reported in the table ``unsupported_sheets``.
    """
    sheets, gt = read_table(spark, folder, "terrain_sheets"), elevation.geotransform(read_table(spark, folder, "dem_meta"))
    out = out_dir or run_dir(spark, "terrain_mosaic")
    sheets.where(~has_forward("epsg")).drop("elevation").write.mode("overwrite").parquet(f"{out}/unsupported_sheets")
    merged, _ = sizing.materialize(mosaic.mosaic(sheets.where(has_forward("epsg")), gt), "mosaic")
    mosaic.as_tiles(merged).write.mode("overwrite").parquet(f"{out}/tiles")
    return merged
