"""Grid rows: cell keys, de-duplication, axes, variable selection and merge.

The grid is one long table ``(file_name, variable, time, lat, lon, value,
loaded_at)``. Files overlap: a month can be loaded twice or re-delivered
under another name, so most jobs count identical ``(variable, time, cell,
value)`` rows once. Copies are equal, so the greatest value of a step stands
for all of them: Spark combines copies map-side and shuffles each time step
of a cell once; a hot cell or file is spread over its time steps rather than
landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basingrid.functions.cells import cell_lat, cell_lon, nan_to_null, wrap_longitude

VARIABLES = ("t2m", "tp", "precipitation")
CELL = ("lat", "lon")
BLOCK_DEGREES = 5
#: So many rows fit into the memory of one task while copies among them are collapsed.
TASK_ROWS = 1_000_000


def cell_rows(grid: DataFrame, keep: Iterable[str] = ("variable", "time")) -> DataFrame:
    """Rows keyed by cell: lat/lon rounded and wrapped, NaN value as NULL."""
    return grid.select(*keep, cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon"),
                       nan_to_null("value").alias("value"))


def place() -> F.Column:
    """A whole number for the cell ``lat, lon``; cells may share one.

    Spark shuffles anew for each aggregate or window whose keys are floating-point numbers only. With rows dealt by this
    number, and it among the keys, one shuffle serves them all.
    """
    return F.hash("lat", "lon")


def dealt(rows: DataFrame, keys: Iterable[str], source: DataFrame | None = None) -> DataFrame:
    """``rows`` shuffled by ``keys`` in parts of about ``TASK_ROWS`` rows, for aggregates that keep nearly every row.

    By default Spark sizes its tasks by compressed bytes. Grid rows take many times that in memory, so such tasks would spill.
    ``source``, if given, is a table with at least as many rows that is quicker to count.
    """
    parts = (rows if source is None else source).count() // TASK_ROWS + 1
    return rows.repartition(parts, *keys)


def dealt_by(rows: DataFrame, tasks: int, key: F.Column, values: list) -> DataFrame:
    """``rows`` with their ``part``: each of about ``tasks`` tasks gets a group of cells of one of the ``values`` of ``key``.

    With ``part`` among the keys of an aggregate, its result can be stored by ``key`` without another shuffle.
    """
    groups = tasks // max(len(values), 1) + 1
    part = (F.array_position(F.lit(values), key) - 1) * groups + F.pmod(place(), F.lit(groups))
    return rows.withColumn("part", F.coalesce(part, F.lit(0)).cast("int")).repartitionById(max(len(values), 1) * groups, "part")


def dealt_by_month(rows: DataFrame, tasks: int, months: list[tuple[int, int]]) -> DataFrame:
    return dealt_by(rows, tasks, F.year("time") * 12 + F.month("time"), [year * 12 + month for year, month in months])


def stored_by_place(rows: DataFrame, *first: str) -> DataFrame:
    """``rows`` arranged for writing: by ``first``, then by block of ``BLOCK_DEGREES``, variable and time.

    Each file then covers few blocks, and readers with bounds on lat and lon skip the others. Spark splits large blocks
    and joins small ones.
    """
    placed = rows.withColumns({f"_{c}": F.floor(F.col(c) / BLOCK_DEGREES) for c in CELL})
    keys = [*first, "_lat", "_lon"]
    return placed.hint("rebalance", *keys).sortWithinPartitions(*keys, "variable", "time").drop("_lat", "_lon")


def of_variable(grid: DataFrame, variable: str) -> DataFrame:
    return grid.where(F.col("variable") == F.lit(variable))


def step_values(grid: DataFrame, keys: Iterable[str] = ("variable", "lat", "lon", "time"),
                value: F.Column | None = None) -> DataFrame:
    """One row per key with its value (``v_sum``) and whether it has one (``v_n``, 1 or 0).

    ``grid`` must already carry cell keys (see :func:`cell_rows`). Copies of a
    row collapse; a key whose rows are all missing gets ``v_n = 0`` and a NULL
    ``v_sum``. ``value`` optionally transforms the value before de-duplication.
    """
    v = F.col("value") if value is None else value
    steps = grid.groupBy(*keys).agg(F.max(v).alias("v_sum"))
    return steps.withColumn("v_n", F.col("v_sum").isNotNull().cast("long"))


def unique_steps(grid: DataFrame, variable: str | None = None,
                 keys: Iterable[str] = ("time",)) -> DataFrame:
    """One row per ``(keys, lat, lon)``, NaN as NULL.

    A key whose copies carry a value and a missing value keeps the value; a
    key with only missing copies keeps one NULL row.
    """
    rows = grid if variable is None else of_variable(grid, variable)
    rows = cell_rows(rows, keep=tuple(keys))
    return rows.groupBy(*keys, "lat", "lon").agg(F.max("value").alias("value"))


def single_values(rows: DataFrame, derived: Iterable[str] = ()) -> DataFrame:
    """One row per (variable, time, lat, lon) of rows that carry cell keys (see :func:`cell_rows`).

    A present value wins over missing ones; two different present values fail the job. ``derived`` names columns that follow
    from the keys. They are kept, and rows already dealt by them and the cell aren't shuffled again.
    """
    keys = ["variable", "time", "lat", "lon"]
    ends = rows.groupBy(*keys, *derived).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    message = F.concat_ws(" ", F.lit("conflicting values at"), *(F.col(k).cast("string") for k in keys))
    return ends.select(*keys, *derived, F.when(F.col("lo") != F.col("hi"), F.raise_error(message).cast("double"))
                              .otherwise(F.col("hi")).alias("value"))


def require_variable(grid: DataFrame, variable: str) -> None:
    """Raise ``KeyError`` unless some row carries ``variable``."""
    if not of_variable(grid, variable).select("variable").limit(1).collect():
        raise KeyError(variable)


def select_variable(grid: DataFrame, variable: str) -> DataFrame:
    """Distinct (time, cell, value) rows of one variable; unknown names raise."""
    require_variable(grid, variable)
    return unique_steps(grid, variable).select("time", "lat", "lon", "value")


def merge_variables(grid: DataFrame, variables: Iterable[str] = VARIABLES) -> DataFrame:
    """One wide row per (time, cell): a column per variable.

    Copies collapse; a key with two different non-missing values of one
    variable fails the job through ``raise_error``.
    """
    names = list(variables)
    rows = cell_rows(grid.where(F.col("variable").isin(names)))
    aggs = []
    for name in names:
        v = F.when(F.col("variable") == name, F.col("value"))
        aggs += [F.max(v).alias(f"_{name}_hi"), F.min(v).alias(f"_{name}_lo")]
    keys = ["time", "lat", "lon"]
    wide = dealt(rows, keys).groupBy(*keys).agg(*aggs)
    out = [F.col("time"), F.col("lat"), F.col("lon")]
    for name in names:
        hi, lo = F.col(f"_{name}_hi"), F.col(f"_{name}_lo")
        msg = F.concat(F.lit(f"conflicting {name} values at "), F.col("time").cast("string"),
                       F.lit(" "), F.col("lat").cast("string"), F.lit(" "), F.col("lon").cast("string"))
        out.append(F.when(hi != lo, F.raise_error(msg).cast("double")).otherwise(hi).alias(name))
    return wide.select(*out)


def cells(grid: DataFrame) -> DataFrame:
    """Distinct cells (lat, lon) of the grid."""
    return grid.select(cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon")).distinct()


def axes(grid: DataFrame) -> DataFrame:
    """Archive-wide axes ``(axis, idx, coord, n, step)``.

    Latitudes are numbered north first, longitudes west first. Each axis is a
    few thousand values at most, so numbering runs as a window per axis.
    """
    lat = grid.select(F.lit("lat").alias("axis"), cell_lat("lat").alias("coord"))
    lon = grid.select(F.lit("lon").alias("axis"), cell_lon("lon").alias("coord"))
    distinct = lat.unionByName(lon).distinct()
    w = Window.partitionBy("axis")
    order = Window.partitionBy("axis").orderBy(
        F.when(F.col("axis") == "lat", -F.col("coord")).otherwise(F.col("coord")))
    n = F.count("*").over(w)
    return (distinct
            .withColumn("idx", (F.row_number().over(order) - 1).cast("int"))
            .withColumn("n", n)
            .withColumn("step", F.when(n > 1, (F.max("coord").over(w) - F.min("coord").over(w))
                                       / (n - 1).cast("double")))
            .select("axis", "idx", "coord", "n", "step"))


def grid_origin(grid: DataFrame) -> tuple[float, float]:
    """North-most cell latitude and west-most cell longitude (one small job)."""
    row = grid.agg(F.max(cell_lat("lat")).alias("north"),
                   F.min(cell_lon("lon")).alias("west")).first()
    if row is None or row["north"] is None:
        raise ValueError("the grid has no rows")
    return float(row["north"]), float(row["west"])


def canonicalize(grid: DataFrame, north: float, west: float, cell_size: float = 0.1) -> DataFrame:
    """Stored lat, wrapped lon, lattice indices, NaN as NULL; one row per input row."""
    lon = wrap_longitude("lon")
    iy = F.round((F.lit(north) - cell_lat("lat")) / F.lit(cell_size)).cast("int")
    ix = F.round((cell_lon("lon") - F.lit(west)) / F.lit(cell_size)).cast("int")
    return grid.select("file_name", "variable", "time",
                       F.col("lat").cast("double").alias("lat"), lon.alias("lon"),
                       iy.alias("iy"), ix.alias("ix"),
                       nan_to_null("value").alias("value"), "loaded_at")


def profile(grid: DataFrame) -> DataFrame:
    """Per file: coordinate ranges, longitude convention, axis counts and steps."""
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    p = grid.groupBy("file_name").agg(
        F.min(lon).alias("lon_min"), F.max(lon).alias("lon_max"),
        F.min(lat).alias("lat_min"), F.max(lat).alias("lat_max"),
        F.count_distinct(lat).alias("n_lat"), F.count_distinct(lon).alias("n_lon"))
    convention = F.when((F.col("lon_min") >= 0) & (F.col("lon_max") > 180), F.lit("0..360")) \
                  .otherwise(F.lit("-180..180"))

    def step(lo: str, hi: str, n: str) -> F.Column:
        return F.when(F.col(n) > 1, (F.col(hi) - F.col(lo)) / (F.col(n) - 1).cast("double"))

    return p.select("file_name", "lon_min", "lon_max", "lat_min", "lat_max",
                    convention.alias("lon_convention"), "n_lat", "n_lon",
                    step("lat_min", "lat_max", "n_lat").alias("lat_step"),
                    step("lon_min", "lon_max", "n_lon").alias("lon_step"))


def spatial_variables(grid: DataFrame) -> DataFrame:
    """Per variable: distinct cell latitudes and longitudes; spatial if both > 1."""
    rows = grid.select("variable", cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon"))
    out = rows.groupBy("variable").agg(F.count_distinct("lat").alias("n_lat"),
                                       F.count_distinct("lon").alias("n_lon"))
    return out.withColumn("spatial", (F.col("n_lat") > 1) & (F.col("n_lon") > 1))


def precipitation_source(grid: DataFrame) -> str:
    """'precipitation' if present, else the smallest variable name; empty fails."""
    row = grid.agg(F.max(F.col("variable") == "precipitation").alias("has"),
                   F.min("variable").alias("first")).first()
    if row is None or row["first"] is None:
        raise ValueError("the grid has no rows")
    return "precipitation" if row["has"] else row["first"]
