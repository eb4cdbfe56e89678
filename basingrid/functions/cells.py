"""Cell keys for noisy float coordinates.

Stored coordinates carry float32 noise (54.95 is kept as 54.950001), and one
product stores longitude as 0..360. Cells are therefore keyed by the
coordinate as a double, longitudes above 180 brought back to -180..180, and
both rounded to two decimals. These keys group and join exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DECIMALS = 2


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_longitude(lon: str | Column) -> Column:
    """Longitude above 180 minus 360; exactly 180 stays 180."""
    x = as_col(lon).cast("double")
    return F.when(x > 180.0, x - 360.0).otherwise(x)


def cell_lat(lat: str | Column = "lat") -> Column:
    """Cell latitude: the stored value as double, rounded to two decimals."""
    return F.round(as_col(lat).cast("double"), CELL_DECIMALS)


def cell_lon(lon: str | Column = "lon") -> Column:
    """Cell longitude: wrapped to -180..180, rounded to two decimals."""
    return F.round(wrap_longitude(lon), CELL_DECIMALS)


def nan_to_null(value: str | Column = "value") -> Column:
    """NaN (masked) and NULL (fill value) both become NULL."""
    v = as_col(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v.cast("double"))


def is_missing(value: str | Column = "value") -> Column:
    v = as_col(value)
    return v.isNull() | F.isnan(v)
