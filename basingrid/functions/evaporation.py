"""Potential evapotranspiration from temperature alone (Hargreaves and Samani, 1985)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunlight(lat: Column, day: Column) -> Column:
    """Radiation that reaches the top of the atmosphere on a date at a latitude in degrees, in MJ per square metre and day.

    Within the polar circles the sunset angle is held at its ends: midnight sun or polar night.
    """
    season = F.dayofyear(day) * (2 * math.pi / 365)
    tilt, place = 0.409 * F.sin(season - 1.39), F.radians(lat)
    sunset = F.acos(F.greatest(F.least(-F.tan(place) * F.tan(tilt), F.lit(1.0)), F.lit(-1.0)))
    return 37.586 * (1 + 0.033 * F.cos(season)) * (
        sunset * F.sin(place) * F.sin(tilt) + F.cos(place) * F.cos(tilt) * F.sin(sunset))


def potential_evapotranspiration(lat: Column, day: Column, tmin_c: Column, tmax_c: Column) -> Column:
    """Millimetres a day, never below 0."""
    amount = 0.0009384 * sunlight(lat, day) * ((tmin_c + tmax_c) / 2 + 17.8) * F.sqrt(tmax_c - tmin_c)
    return F.greatest(amount, F.lit(0.0))
