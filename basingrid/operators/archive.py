"""Archive bookkeeping: listing, wanted files, missing files, requests, fetch outcomes.

Monthly archive files are named ``ERA5_Land_<variable>_<yyyy>_<mm>.nc``.
A download plan asks for the cross product of its variables, years and
months; whatever has no file of that name in the listing is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_PREFIX = "ERA5_Land_"
FILE_SUFFIX = ".nc"
# Monthly file name: variable (may contain underscores), four-digit year, two-digit month.
MONTHLY_FILE_PATTERN = r"^ERA5_Land_(.+)_([0-9]{4})_([0-9]{2})\.nc$"
PRODUCT_TYPE = "reanalysis"
REQUEST_FORMAT = "netcdf"
# Every request asks for all 31 days and all 24 hours; the service skips days a month lacks.
REQUEST_DAYS = [f"{d:02d}" for d in range(1, 32)]
REQUEST_HOURS = [f"{h:02d}:00" for h in range(24)]


def last_segment(path: str | F.Column = "path") -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def monthly_file_name(variable: F.Column, year: F.Column, month: F.Column) -> F.Column:
    return F.concat(F.lit(FILE_PREFIX), variable, F.lit("_"), year, F.lit("_"), month, F.lit(FILE_SUFFIX))


def inventory(listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive files of a listing (non-empty, ``.nc``), with parsed variable/year/month.

    ``keep`` names listing columns to pass through.
    """
    name = last_segment("path")
    files = listing.where(name.endswith(FILE_SUFFIX) & (F.col("length") > 0))

    def part(i: int) -> F.Column:
        return F.nullif(F.regexp_extract(last_segment("path"), MONTHLY_FILE_PATTERN, i), F.lit(""))

    return files.select("path", name.alias("file_name"), "length",
                        part(1).alias("variable"), part(2).alias("year"), part(3).alias("month"), *keep)


def _valid_month(m: F.Column) -> F.Column:
    """Month text as two digits when it is a whole number 1..12, else NULL."""
    n = F.when(F.trim(m).rlike("^[0-9]+$"), F.trim(m).try_cast("int"))
    return F.when((n >= 1) & (n <= 12), F.lpad(n.cast("string"), 2, "0"))


def manifest(plans: DataFrame) -> DataFrame:
    """Every wanted (plan_id, variable, year, month) with its monthly file name."""
    variables = F.array_distinct(F.filter(F.transform("variables", lambda v: F.trim(v)),
                                          lambda v: v.isNotNull()))
    months = F.array_distinct(F.filter(F.transform("months", _valid_month), lambda m: m.isNotNull()))
    years = F.array_distinct(F.filter("years", lambda y: y.isNotNull()))
    rows = (plans.select("plan_id", variables.alias("vs"), years.alias("ys"), months.alias("ms"))
                 .select("plan_id", F.explode("vs").alias("variable"), "ys", "ms")
                 .select("plan_id", "variable", F.explode("ys").alias("year"), "ms")
                 .select("plan_id", "variable", "year", F.explode("ms").alias("month")))
    return rows.withColumn("file_name", monthly_file_name(F.col("variable"), F.col("year"), F.col("month")))


def present_names(listing: DataFrame) -> DataFrame:
    """Last path segments of the listing: any folder, any length, case kept."""
    return listing.select(last_segment("path").alias("file_name")).distinct()


def missing_files(plans: DataFrame, listing: DataFrame) -> DataFrame:
    """Wanted monthly files of all plans that have no file of that name."""
    wanted = manifest(plans).select("file_name", "variable", "year", "month").distinct()
    return wanted.join(present_names(listing), "file_name", "left_anti")


def missing_requests(plans: DataFrame, listing: DataFrame) -> DataFrame:
    """Missing files per plan, with the plan's area."""
    wanted = manifest(plans).join(present_names(listing), "file_name", "left_anti")
    return wanted.join(plans.select("plan_id", "area"), "plan_id")


def request_fields(requests: DataFrame) -> DataFrame:
    """Request documents as columns: product, format, days, hours and area."""
    area = F.col("area")
    north, west, south, east = (area.getField(k) for k in ("north", "west", "south", "east"))
    valid = north.isNotNull() & west.isNotNull() & south.isNotNull() & east.isNotNull() & (north >= south)
    return requests.select(
        "plan_id", "file_name", F.lit(PRODUCT_TYPE).alias("product_type"),
        F.lit(REQUEST_FORMAT).alias("format"), "variable", "year", "month",
        F.array(*[F.lit(d) for d in REQUEST_DAYS]).alias("days"),
        F.array(*[F.lit(h) for h in REQUEST_HOURS]).alias("hours"),
        north.alias("north"), west.alias("west"), south.alias("south"), east.alias("east"),
        F.coalesce(valid, F.lit(False)).alias("area_valid"))


def request_payload(requests: DataFrame) -> DataFrame:
    """JSON request documents; ``area`` is [north, west, south, east] or absent."""
    area = F.col("area")
    bounds = [area.getField(k) for k in ("north", "west", "south", "east")]
    complete = bounds[0].isNotNull()
    for b in bounds[1:]:
        complete = complete & b.isNotNull()
    doc = F.struct(
        F.lit(PRODUCT_TYPE).alias("product_type"), F.lit(REQUEST_FORMAT).alias("format"),
        F.col("variable").alias("variable"), F.col("year").alias("year"), F.col("month").alias("month"),
        F.array(*[F.lit(d) for d in REQUEST_DAYS]).alias("day"),
        F.array(*[F.lit(h) for h in REQUEST_HOURS]).alias("time"),
        F.when(area.isNotNull() & complete, F.array(*bounds)).alias("area"))
    return requests.select("plan_id", "file_name", "variable", "year", "month",
                           F.to_json(doc).alias("payload"))


def inverted_areas(plans: DataFrame) -> DataFrame:
    """Plans whose area has its north bound below its south bound."""
    return (plans.where(F.col("area.north") < F.col("area.south"))
                 .select("plan_id", F.col("area.north").alias("north"), F.col("area.south").alias("south"),
                         F.lit("north below south").alias("reason")))


def fetch_totals(log: DataFrame) -> dict[str, int]:
    """Table-wide counts of successful, failed and unknown attempts."""
    row = log.agg(F.count_if(F.col("ok")).alias("n_ok"),
                  F.count_if(~F.col("ok")).alias("n_failed"),
                  F.count_if(F.col("ok").isNull()).alias("n_unknown")).first()
    return {k: int(row[k] or 0) for k in ("n_ok", "n_failed", "n_unknown")}


def fetch_summary(log: DataFrame) -> DataFrame:
    """Failed attempts with their messages and the table-wide totals."""
    totals = fetch_totals(log)
    failed = log.where(F.col("ok") == F.lit(False))
    return failed.select("path", "message", "finished_at",
                         *[F.lit(v).cast("long").alias(k) for k, v in totals.items()])


def fetch_report(log: DataFrame) -> DataFrame:
    """Per path: attempt counts and the outcome of the latest attempt.

    Among attempts finishing at the same time a failure wins over an unknown
    outcome, which wins over a success.
    """
    severity = F.when(F.col("ok") == F.lit(False), 2).when(F.col("ok").isNull(), 1).otherwise(0)
    last = F.max_by(F.struct("ok", "message"), F.struct("finished_at", severity))
    out = log.groupBy("path").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("ok")).alias("successes"),
        F.count_if(~F.col("ok")).alias("failures"), F.count_if(F.col("ok").isNull()).alias("unknown"),
        last.alias("_last"))
    return out.select("path", "attempts", "successes", "failures", "unknown",
                      F.col("_last.ok").alias("last_ok"), F.col("_last.message").alias("last_message"))
