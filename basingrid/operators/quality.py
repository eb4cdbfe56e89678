"""Delivery checks over the archive's long table.

Per-file reports never shuffle a whole file into one task: rows are first
combined per (file, key) or (file, time) with map-side partial aggregation,
and only those partial counts move to the per-file aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.cells import cell_lat, cell_lon, nan_to_null
from basingrid.operators.grid import dealt

# Time steps per day of each variable: 6-hourly reanalysis, daily product.
STEPS_PER_DAY = {"t2m": 4, "tp": 4, "precipitation": 1}


def file_quality(grid: DataFrame) -> DataFrame:
    """Per file: rows, distinct stored keys, missing values by kind, time and load ranges."""
    v = F.col("value")
    keys = ["file_name", "variable", "time", "lat", "lon"]
    per_key = dealt(grid, keys).groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"), F.count_if(v < 0).alias("n_negative"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    out = per_key.groupBy("file_name").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_keys"),
        F.sum("n_null").alias("n_null"), F.sum("n_nan").alias("n_nan"),
        F.sum("n_negative").alias("n_negative"),
        F.min("time").alias("time_min"), F.max("time").alias("time_max"),
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"),
        F.array_sort(F.collect_set("variable")).alias("variables"))
    return out


def duplicate_keys(grid: DataFrame) -> DataFrame:
    """Cell keys delivered more than once, with their files and distinct values."""
    rows = grid.select("variable", "time", cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon"),
                       "file_name", nan_to_null("value").alias("value"))
    # One aggregation pass, no distinct expansion: a key's file and value sets
    # are bounded by the deliveries that carry it.
    keys = ["variable", "time", "lat", "lon"]
    out = dealt(rows, keys).groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
        F.size(F.collect_set("value")).cast("long").alias("n_values"))
    return (out.where(F.col("n_rows") > 1)
               .select("variable", "time", "lat", "lon", "n_rows",
                       F.size("files").cast("long").alias("n_files"), "n_values",
                       (F.col("n_values") > 1).alias("conflict"), "files"))


def late_deliveries(grid: DataFrame, max_days: int = 31) -> DataFrame:
    """Loads whose latest time step lies more than ``max_days`` whole days before the load."""
    loads = grid.groupBy("file_name", "loaded_at").agg(F.max("time").alias("period_end"))
    delay = F.expr("timestampdiff(DAY, period_end, loaded_at)").cast("long")
    return (loads.withColumn("delay_days", delay)
                 .where(F.col("delay_days") > max_days)
                 .select("file_name", "loaded_at", "period_end", "delay_days"))


def month_completeness(grid: DataFrame, steps_per_day: dict[str, int] | None = None) -> DataFrame:
    """Per variable and month of the archive span: steps, cells and files present vs expected."""
    spd = steps_per_day or STEPS_PER_DAY
    rows = grid.select("variable", "time", "file_name", cell_lat("lat").alias("lat"),
                       cell_lon("lon").alias("lon"))
    keyed = rows.withColumn("year", F.year("time")).withColumn("month", F.month("time"))
    counts = keyed.groupBy("variable", "year", "month").agg(
        F.count_distinct("time").alias("present_steps"),
        F.count_distinct("lat", "lon").alias("n_cells"),
        F.count_distinct("file_name").alias("n_files"))
    span = grid.agg(F.min("time").alias("t0"), F.max("time").alias("t1"),
                    F.collect_set("variable").alias("variables"))
    months = span.select(
        F.explode(F.sequence(F.trunc(F.to_date("t0"), "month"), F.trunc(F.to_date("t1"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("m"), "variables")
    frame = months.select(F.explode("variables").alias("variable"), "m").select(
        "variable", F.year("m").alias("year"), F.month("m").alias("month"),
        F.dayofmonth(F.last_day("m")).alias("days"))
    per_day = F.create_map(*[x for k, n in spd.items() for x in (F.lit(k), F.lit(n))])
    out = frame.join(counts, ["variable", "year", "month"], "left")
    expected = (F.col("days") * F.try_element_at(per_day, F.col("variable"))).cast("int")
    present = F.coalesce("present_steps", F.lit(0)).cast("long")
    return out.select("variable", F.col("year").cast("int").alias("year"),
                      F.col("month").cast("int").alias("month"), expected.alias("expected_steps"),
                      present.alias("present_steps"),
                      F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
                      F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                      (present == expected).alias("complete"))
