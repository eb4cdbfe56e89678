"""Jobs over raw grid files, read from their bytes in ``archive_contents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.cells import cell_lat, cell_lon
from basingrid.operators import climate, sizing
from basingrid.session import run_dir
from basingrid.sources import netcdf
from basingrid.sources.tables import read_table


def netcdf_file_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Decode every complete grid file into rows (path, variable, time, lat, lon, value), stored by variable.

    Files that can't be read are listed in ``<target>/quarantine`` with the reason. Returns the stored rows.
    """
    raw = read_table(spark, folder, "archive_contents")
    out = target or run_dir(spark, "netcdf_file_ingest")
    netcdf.check(raw).where("status <> 'ok'").select("path", "status").write.mode("overwrite").parquet(f"{out}/quarantine")
    netcdf.decode(raw).write.mode("overwrite").partitionBy("variable").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows").select("path", "variable", "time", "lat", "lon", "value")


def raw_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each raw file can be loaded, what it holds, which hours are absent and which file it repeats."""
    checked, _ = sizing.materialize(netcdf.check(read_table(spark, folder, "archive_contents")), "raw_file_check")
    return netcdf.with_copies(checked)


def daily_weather_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation and temperatures per grid cell, straight from the raw hourly files."""
    rows = netcdf.decode(read_table(spark, folder, "archive_contents")).where(F.col("variable").isin("t2m", "tp"))
    keyed = rows.select("variable", "time", cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon"), "value")
    return climate.daily_weather(keyed)
