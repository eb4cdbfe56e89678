"""Terrain sheets of different projections merged into one raster.

Every target pixel near a sheet is projected into that sheet and meets the sheet's pixels row by row in an equi-join,
so one large sheet is spread over many tasks and no sheet is compared with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.projection import UTM_SOUTH_FALSE_NORTHING, project_from_lonlat, project_to_lonlat
from basingrid.operators import sizing
from basingrid.operators.elevation import GeoTransform, masked

TILE_SIDE = 128
NODATA = -32767.0


def footprints(sheets: DataFrame, gt: GeoTransform) -> DataFrame:
    """``sheets`` without elevations, with the ranges of target pixels around each (``px_lo, px_hi, py_lo, py_hi``).

    A sheet's outline is projected at every pixel corner; one more target pixel on each side covers the curve between them.
    """
    across, down = F.sequence(F.lit(0), "width"), F.sequence(F.lit(0), "height")

    def corner(column, row):
        return F.struct(F.expr("x0") + column * F.col("dx"), F.expr("y0") + row * F.col("dy"))

    outline = F.concat(F.transform(across, lambda i: corner(i, F.lit(0))), F.transform(across, lambda i: corner(i, F.col("height"))),
                       F.transform(down, lambda i: corner(F.lit(0), i)), F.transform(down, lambda i: corner(F.col("width"), i)))
    plain = sheets.drop("elevation")
    corners = plain.select("sheet_id", "epsg", F.inline(outline).alias("x", "y"))
    # A southern zone is its northern one with another origin.
    south = F.col("epsg") > 32700
    corners = corners.withColumns({"y": F.when(south, F.col("y") - UTM_SOUTH_FALSE_NORTHING).otherwise(F.col("y")),
                                   "epsg": F.when(south, F.col("epsg") - 100).otherwise(F.col("epsg"))})
    px, py = F.floor((F.col("lon") - gt.x0) / gt.dx), F.floor((F.col("lat") - gt.y0) / gt.dy)
    ranges = project_to_lonlat(corners).groupBy("sheet_id").agg(
        (F.min(px) - 1).alias("px_lo"), (F.max(px) + 1).alias("px_hi"), (F.min(py) - 1).alias("py_lo"), (F.max(py) + 1).alias("py_hi"))
    return plain.join(ranges, "sheet_id")


def mosaic(sheets: DataFrame, gt: GeoTransform) -> DataFrame:
    """One row per target pixel whose centre lies on any sheet: ``px, py, lon, lat, n_sheets, elevation_m``.

    A centre takes the value of the sheet's pixel that contains it. Where sheets overlap, ``elevation_m`` is the mean of
    their ``n_sheets`` values; it is NULL where none has one. ``sheets`` must be in supported projections.
    """
    lines = footprints(sheets, gt).withColumn("py", F.explode(F.sequence("py_lo", "py_hi")))
    targets = lines.repartition("sheet_id", "py").withColumn("px", F.explode(F.sequence("px_lo", "px_hi")))
    lon, lat = gt.x0 + (F.col("px") + 0.5) * gt.dx, gt.y0 + (F.col("py") + 0.5) * gt.dy
    # Stored, so that filters and join keys do not repeat the projection's long series.
    placed, _ = sizing.materialize(project_from_lonlat(targets.withColumns({"lon": lon, "lat": lat})).select(
        "sheet_id", "px", "py", "width", "height", F.floor((F.col("x") - F.col("x0")) / F.col("dx")).alias("column"),
        F.floor((F.col("y") - F.col("y0")) / F.col("dy")).alias("row")), "placed")
    inside = placed.where("row >= 0 and row < height and column >= 0 and column < width")
    rows = sheets.select("sheet_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("height") - 1), lambda i: F.slice("elevation", i * F.col("width") + 1, F.col("width")))).alias("row", "values"))
    rows = rows.withColumn("row", F.col("row").cast("long"))
    found = inside.join(rows, ["sheet_id", "row"]).select("px", "py", masked(F.get("values", F.col("column").cast("int"))).alias("value"))
    merged = found.groupBy("px", "py").agg(F.count("value").alias("n_sheets"), F.avg("value").alias("elevation_m"))
    return merged.select("px", "py", lon.alias("lon"), lat.alias("lat"), "n_sheets", "elevation_m")


def as_tiles(pixels: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Pixels (``px, py, elevation_m``) as square raster tiles, ready for elevation lookups; pixels without a value hold -32767."""
    across, down = F.floor(F.col("px") / side), F.floor(F.col("py") / side)
    place = (F.col("py") - F.col("down") * side) * side + F.col("px") - F.col("across") * side
    known = pixels.withColumns({"across": across, "down": down}).select("across", "down", place.alias("place"), "elevation_m")
    blank = known.select("across", "down").distinct().select(
        "across", "down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(side * side - 1).cast("long"))).alias("place"))
    filled = blank.join(known, ["across", "down", "place"], "left").select(
        "across", "down", F.struct("place", F.coalesce("elevation_m", F.lit(NODATA)).cast("float").alias("value")).alias("pixel"))
    # A tile has side * side pixels, so its list is bounded.
    return filled.groupBy("across", "down").agg(F.array_sort(F.collect_list("pixel"))["value"].alias("elevation")).select(
        (F.col("down") * (1 << 32) + F.col("across")).alias("tile_id"), (F.col("across") * side).cast("int").alias("px0"),
        (F.col("down") * side).cast("int").alias("py0"), F.lit(side).alias("width"), F.lit(side).alias("height"), "elevation")
