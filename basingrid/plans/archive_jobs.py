"""Jobs over the archive's bookkeeping: listing, download plans and fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basingrid.operators import archive
from basingrid.session import run_dir
from basingrid.sources.tables import read_table


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files of the folder listing with variable, year and month parsed."""
    return archive.inventory(read_table(spark, folder, "archive_files"))


def request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every wanted (plan, variable, year, month) with its monthly file name."""
    return archive.manifest(read_table(spark, folder, "download_plans"))


def missing_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted monthly files with no file of that name anywhere in the archive."""
    return archive.missing_files(read_table(spark, folder, "download_plans"),
                                 read_table(spark, folder, "archive_files"))


def request_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One request document (as columns) per missing file of each plan."""
    requests = archive.missing_requests(read_table(spark, folder, "download_plans"),
                                        read_table(spark, folder, "archive_files"))
    return archive.request_fields(requests)


def download_plan_requests(spark: SparkSession, folder: str, flags_dir: str | None = None) -> DataFrame:
    """Missing files per plan with their JSON request payload.

    Plans whose north bound lies below the south bound are written to a
    ``flags`` table beside the run (their requests still go out as given).
    """
    plans = read_table(spark, folder, "download_plans")
    out = flags_dir or run_dir(spark, "download_plan_requests")
    archive.inverted_areas(plans).write.mode("overwrite").parquet(f"{out}/flags")
    requests = archive.missing_requests(plans, read_table(spark, folder, "archive_files"))
    return archive.request_payload(requests)


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed download attempts with their messages and the table-wide totals."""
    return archive.fetch_summary(read_table(spark, folder, "fetch_log"))


def fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per path: attempt counts and the outcome of the latest attempt."""
    return archive.fetch_report(read_table(spark, folder, "fetch_log"))
