"""Packed hourly slabs: decoding, quarantine and de-duplication.

A slab is one (file, variable, hour, spatial tile) with ``ny*nx`` packed
integers in row-major order. Decoding is a per-row ``posexplode`` with
built-in arithmetic: ``value = packed * scale_factor + add_offset``, NULL
for the fill value. Rows may be stored north to south (``lat_step < 0``)
or south to north; grid indices count from the north either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.cells import CELL_DECIMALS

def is_broken(slabs_col_packed: str = "packed") -> F.Column:
    return F.size(slabs_col_packed) != F.col("ny") * F.col("nx")


def _elements(slabs: DataFrame, keep_broken_prefix: bool) -> DataFrame:
    n = F.col("ny") * F.col("nx")
    values = F.slice("packed", 1, F.least(F.size("packed"), n)) if keep_broken_prefix else F.col("packed")
    e = slabs.select("slab_id", "file_name", "variable", "time", "row0", "col0", "ny", "nx", "lat_first", "lon_first",
                     "lat_step", "lon_step", "scale_factor", "add_offset", "fill_value",
                     F.posexplode(values).alias("k", "p"))
    r = F.floor(F.col("k") / F.col("nx")).cast("int")
    c = (F.col("k") % F.col("nx")).cast("int")
    iy = F.when(F.col("lat_step") < 0, F.col("row0") + r).otherwise(F.col("row0") + F.col("ny") - 1 - r)
    value = F.when(F.col("p").isNull() | (F.col("p") == F.col("fill_value")), F.lit(None).cast("double")) \
             .otherwise(F.col("p") * F.col("scale_factor") + F.col("add_offset"))
    return e.select("slab_id", F.col("k").cast("int").alias("k"), "file_name", "variable", "time",
                    iy.cast("int").alias("iy"), (F.col("col0") + c).cast("int").alias("ix"),
                    (F.col("lat_first") + r * F.col("lat_step")).alias("lat"),
                    (F.col("lon_first") + c * F.col("lon_step")).alias("lon"), value.alias("value"))


def flatten(slabs: DataFrame, keep_broken_prefix: bool = True) -> DataFrame:
    """One row per (slab_id, k) with grid indices, centre and decoded value."""
    return _elements(slabs, keep_broken_prefix).drop("file_name")


def quarantine(slabs: DataFrame) -> DataFrame:
    """Broken slabs with the reason."""
    return (slabs.where(is_broken())
                 .select("slab_id", "file_name", "variable", "time",
                         F.format_string("packed length %d differs from ny*nx = %d",
                                         F.size("packed"), F.col("ny") * F.col("nx")).alias("reason")))


def decode(slabs: DataFrame) -> DataFrame:
    """Good slabs decoded to one row per (variable, time, cell): ``file_name, value``.

    Repeated slabs (same file, variable, hour, tile and array) count once; two
    good slabs giving one cell different values fail the job. Repeats collapse
    in the per-cell aggregate itself (combined map-side), so the packed arrays
    are never shuffled: the only shuffle carries decoded cell values keyed by
    (variable, hour, cell).
    """
    good = slabs.where(~is_broken())
    cells = _elements(good, keep_broken_prefix=False)
    keyed = cells.select("variable", "time", F.round("lat", CELL_DECIMALS).alias("lat"),
                         F.round("lon", CELL_DECIMALS).alias("lon"), "file_name", "value")
    out = keyed.groupBy("variable", "time", "lat", "lon").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.min("file_name").alias("file_name"))
    msg = F.concat(F.lit("conflicting slab values at "), F.col("variable"), F.lit(" "),
                   F.col("time").cast("string"), F.lit(" "), F.col("lat").cast("string"), F.lit(" "),
                   F.col("lon").cast("string"))
    value = F.when(F.col("_lo") != F.col("_hi"), F.raise_error(msg).cast("double")).otherwise(F.col("_hi"))
    return out.select("variable", "time", "lat", "lon", "file_name", value.alias("value"))


def quality(slabs: DataFrame) -> DataFrame:
    """Per slab file: slabs, broken and repeated slabs, hours, gaps and fill share."""
    fill = F.size(F.filter("packed", lambda p: p == F.col("fill_value")))
    per_tile = slabs.groupBy("file_name", "time", "row0", "col0").agg(
        F.count("*").alias("n"), F.count_if(is_broken()).alias("broken"),
        F.sum(fill).alias("fill"), F.sum(F.size("packed")).alias("elements"))
    per_hour = per_tile.groupBy("file_name", "time").agg(
        F.sum("n").alias("n"), F.sum("broken").alias("broken"), F.sum(F.col("n") - 1).alias("repeated"),
        F.sum("fill").alias("fill"), F.sum("elements").alias("elements"))
    per_file = per_hour.groupBy("file_name").agg(
        F.sum("n").alias("n_slabs"), F.sum("broken").alias("n_broken"), F.sum("repeated").alias("n_repeated"),
        F.count("*").alias("n_hours"), F.min("time").alias("_t0"), F.max("time").alias("_t1"),
        F.sum("fill").alias("n_fill"), F.sum("elements").alias("n_elements"))
    span = F.expr("timestampdiff(HOUR, _t0, _t1)") + 1
    return per_file.select("file_name", "n_slabs", "n_broken", "n_repeated", "n_hours",
                           (span - F.col("n_hours")).cast("long").alias("missing_hours"),
                           F.col("n_fill").cast("long").alias("n_fill"),
                           F.col("n_elements").cast("long").alias("n_elements"))
