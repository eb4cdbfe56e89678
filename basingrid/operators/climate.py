"""Per-cell reductions over time.

Each reduction is two aggregations: one per (cell, time
step) that collapses copies of a row (combined map-side, shuffled by step),
then a per-cell aggregate whose shuffle carries only partial sums. A cell
that holds a third of all rows is still spread over its time steps.

Missing values (NULL fill values and NaN masks) are skipped. A mean with no
valid step is NULL; a total with no valid step is 0, and ``n_valid`` tells a
dry cell from a masked one. Totals assume per-step amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.units import KELVIN_OFFSET, MM_PER_M
from basingrid.operators.grid import cell_rows, of_variable, place, single_values, step_values


def mean_temperature(grid: DataFrame) -> DataFrame:
    """Per cell: mean 2 m temperature in degrees C over valid steps."""
    rows = cell_rows(of_variable(grid, "t2m"), keep=("time",))
    steps = step_values(rows, keys=("lat", "lon", "time"), value=F.col("value") - KELVIN_OFFSET)
    out = steps.groupBy("lat", "lon").agg(F.sum("v_sum").alias("s"), F.sum("v_n").alias("n_valid"),
                                          F.count("*").alias("n_steps"))
    return out.select("lat", "lon",
                      F.when(F.col("n_valid") > 0, F.col("s") / F.col("n_valid")).alias("mean_c"),
                      "n_valid", "n_steps")


def total_precipitation(grid: DataFrame) -> DataFrame:
    """Per cell: total precipitation in mm over valid steps (0 when none)."""
    rows = cell_rows(of_variable(grid, "tp"), keep=("time",))
    steps = step_values(rows, keys=("lat", "lon", "time"), value=F.col("value") * MM_PER_M)
    out = steps.groupBy("lat", "lon").agg(F.sum("v_sum").alias("s"), F.sum("v_n").alias("n_valid"))
    return out.select("lat", "lon", F.coalesce("s", F.lit(0.0)).alias("total_mm"), "n_valid")


def cell_monthly_precipitation(grid: DataFrame) -> DataFrame:
    """Per cell and calendar month: total precipitation in mm, valid and all steps."""
    rows = cell_rows(of_variable(grid, "tp"), keep=("time",))
    steps = step_values(rows, keys=("lat", "lon", "time"), value=F.col("value") * MM_PER_M)
    out = (steps.withColumn("year", F.year("time")).withColumn("month", F.month("time"))
                .groupBy("lat", "lon", "year", "month")
                .agg(F.sum("v_sum").alias("s"), F.sum("v_n").alias("n_valid"),
                     F.count("*").alias("n_steps")))
    return out.select("lat", "lon", "year", "month",
                      F.coalesce("s", F.lit(0.0)).alias("total_mm"), "n_valid", "n_steps")


def precipitation_product_comparison(grid: DataFrame) -> DataFrame:
    """Per cell and day: reanalysis steps summed to the day beside the daily product."""
    rows = cell_rows(grid.where(F.col("variable").isin("tp", "precipitation")),
                     keep=("variable", "time"))
    scaled = F.when(F.col("variable") == "tp", F.col("value") * MM_PER_M).otherwise(F.col("value"))
    steps = step_values(rows, keys=("variable", "lat", "lon", "time"), value=scaled)
    is_tp = F.col("variable") == "tp"
    is_product = F.col("variable") == "precipitation"
    daily = (steps.withColumn("day", F.to_date("time"))
                  .groupBy("lat", "lon", "day")
                  .agg(F.sum(F.when(is_tp, F.col("v_sum"))).alias("reanalysis_mm"),
                       F.sum(F.when(is_tp, F.col("v_n"))).alias("steps"),
                       F.max(F.when(is_product & (F.col("v_n") > 0), F.col("v_sum"))).alias("product_mm"),
                       F.max(is_tp).alias("_has_tp"), F.max(is_product).alias("_has_product")))
    return (daily.where(F.col("_has_tp") & F.col("_has_product"))
                 .select("lat", "lon", "day", "reanalysis_mm", F.col("steps").cast("long").alias("steps"),
                         "product_mm", (F.col("product_mm") - F.col("reanalysis_mm")).alias("diff_mm")))


def weather_day() -> F.Column:
    """The day that a step belongs to: ``tp`` at 00:00 counts to the day before."""
    return F.when(F.col("variable") == "tp", F.to_date(F.col("time") - F.expr("INTERVAL 1 SECOND"))).otherwise(F.to_date("time"))


def daily_weather(rows: DataFrame) -> DataFrame:
    """Per cell and day: precipitation, and the least, greatest and mean temperature in degrees C.

    ``rows`` carry cell keys; their copies collapse (see :func:`basingrid.operators.grid.single_values`), in the same shuffle
    that gathers the days. ``tp`` adds up through the day, from 01:00 to the next day's 00:00, so
    the value at 00:00 is the whole amount of the day before; without it the day's precipitation is NULL.
    """
    is_tp, midnight = F.col("variable") == "tp", F.col("time") == F.date_trunc("day", "time").cast("timestamp_ntz")
    keyed = rows.withColumns({"place": place(), "day": weather_day()}).repartition("place", "day")
    celsius = F.when(F.col("variable") == "t2m", F.col("value") - KELVIN_OFFSET)
    days = single_values(keyed, ["place", "day"]).groupBy("place", "lat", "lon", "day").agg(
        F.max(F.when(is_tp & midnight, F.col("value") * MM_PER_M)).alias("precipitation_mm"),
        F.min(celsius).alias("tmin_c"), F.max(celsius).alias("tmax_c"), F.avg(celsius).alias("tmean_c"), F.count(celsius).alias("n_t2m"))
    return days.drop("place")
