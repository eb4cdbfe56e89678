"""Rainfall statistics and corrections from the daily product and the reanalysis steps.

Copies of a row collapse first (see :func:`basingrid.operators.grid.single_values`); what follows works on
each cell, whose history has at most one row per step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basingrid.functions.units import MM_PER_M
from basingrid.operators.grid import cell_rows, dealt, of_variable, place, single_values

DURATIONS = (1, 2, 3, 5, 10)


def annual_maxima(grid: DataFrame, durations: Iterable[int] = DURATIONS) -> DataFrame:
    """Per cell, year and duration: the greatest rainfall over that many consecutive days, and its last day.

    Only windows without a missing day count (``n_windows``). A window belongs to the year of its last day.
    Of equal totals, the latest window is named.
    """
    rows = cell_rows(of_variable(grid, "precipitation")).withColumn("time", F.to_date("time"))
    days = single_values(rows).where("value is not null").select(
        "lat", "lon", F.col("time").alias("day"), F.unix_date("time").alias("number"), "value")
    cell = Window.partitionBy("lat", "lon").orderBy("number")

    def total(length: int) -> F.Column:
        recent = cell.rangeBetween(1 - length, 0)
        return F.when(F.count("value").over(recent) == length, F.sum("value").over(recent))

    lengths = sorted(set(durations))
    totals = days.select("lat", "lon", "day", *(total(length).alias(f"total_{length}") for length in lengths))
    windows = totals.select("lat", "lon", "day", F.explode(F.array(*(
        F.struct(F.lit(length).alias("days"), F.col(f"total_{length}").alias("total")) for length in lengths))).alias("window"))
    found = windows.select("lat", "lon", F.year("day").alias("year"), "day", "window.*").where("total is not null")
    # Sums of the same amounts in another order differ in their last digits; rounding makes them equal again.
    greatest = F.max(F.struct(F.round("total", 6), "day"))
    return found.groupBy("lat", "lon", "year", "days").agg(
        F.count("*").alias("n_windows"), F.max("total").alias("max_mm"), greatest["day"].alias("last_day"))


def corrected_precipitation(grid: DataFrame) -> DataFrame:
    """Reanalysis steps in mm, and scaled to the daily product's amounts per cell and calendar month.

    The factor compares both over the dates on which the product has a value and no reanalysis step is missing; it
    is 1 where there are none, or where their reanalysis steps don't add up to more than 0.
    """
    rows = grid.where(F.col("variable").isin("tp", "precipitation"))
    # Dealt by cell and month once; neither collapsing copies nor the windows below need a further shuffle.
    keyed = cell_rows(rows).withColumns({"place": place(), "month": F.month("time")})
    steps = single_values(dealt(keyed, ["place", "month"], rows), ["place", "month"])
    is_tp = F.col("variable") == "tp"
    month_of_cell = ["place", "month", "lat", "lon"]
    steps = steps.select(*month_of_cell, "time", is_tp.alias("is_tp"), F.to_date("time").alias("day"),
                         F.when(is_tp, F.col("value") * MM_PER_M).otherwise(F.col("value")).alias("mm"))
    month, day = Window.partitionBy(*month_of_cell), Window.partitionBy(*month_of_cell, "day")
    both = F.max("is_tp").over(day) & ~F.min("is_tp").over(day)
    usable = steps.withColumn("usable", both & (F.count("mm").over(day) == F.count("*").over(day)))
    product = F.sum(F.when(F.col("usable") & ~F.col("is_tp"), F.col("mm"))).over(month)
    reanalysis = F.sum(F.when(F.col("usable") & F.col("is_tp"), F.col("mm"))).over(month)
    factor = F.when(reanalysis > 0, product / reanalysis).otherwise(1.0)
    return usable.withColumn("factor", factor).where("is_tp").select(
        "time", "lat", "lon", F.col("mm").alias("raw_mm"), "factor", (F.col("mm") * F.col("factor")).alias("corrected_mm"))
