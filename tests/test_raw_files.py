"""Raw grid files, written by hand in the classic format, and the days computed from them."""

from __future__ import annotations

import datetime as dt
import math
import struct

import pytest

from basingrid.functions.cells import cell_lat, cell_lon
from basingrid.operators import climate, grid
from basingrid.sources import netcdf

CODES = {"h": 3, "i": 4, "f": 5, "d": 6}


def padded(data: bytes) -> bytes:
    return data + b"\0" * (-len(data) % 4)


def text(value: str) -> bytes:
    return struct.pack(">i", len(value)) + padded(value.encode())


def listed(tag: int, parts: list[bytes]) -> bytes:
    return struct.pack(">ii", tag if parts else 0, len(parts)) + b"".join(parts)


def attribute(name: str, value) -> bytes:
    if isinstance(value, str):
        return text(name) + struct.pack(">i", 2) + text(value)
    kind, number = value
    return text(name) + struct.pack(">ii", CODES[kind], 1) + padded(struct.pack(f">{kind}", number))


def grid_file(dimensions: dict[str, int], variables: list[tuple], version: int = 1, grows: str = "") -> bytes:
    """A file of variables (name, dimensions, attributes, type, values); dimension ``grows`` is stored step by step."""
    steps = dimensions.get(grows, 0)
    sizes = [(name, 0 if name == grows else size) for name, size in dimensions.items()]
    rows = [padded(struct.pack(f">{len(v) // (steps if grows in d[:1] else 1)}{k}", *v[:len(v) // (steps if grows in d[:1] else 1)])) for _, d, _, k, v in variables]

    def header(begins: list[int]) -> bytes:
        parts = [text(name) + struct.pack(f">i{len(dims)}i", len(dims), *(list(dimensions).index(d) for d in dims))
                 + listed(12, [attribute(*item) for item in attributes.items()])
                 + struct.pack(">ii", CODES[kind], len(row)) + struct.pack(">i" if version == 1 else ">q", begin)
                 for (name, dims, attributes, kind, _), row, begin in zip(variables, rows, begins)]
        return (b"CDF" + bytes([version]) + struct.pack(">i", steps) + listed(10, [text(n) + struct.pack(">i", s) for n, s in sizes])
                + listed(0, []) + listed(11, parts))

    at, begins, body, records = len(header([0] * len(variables))), [0] * len(variables), b"", []
    for place, (_, dims, _, kind, values) in enumerate(variables):
        if grows not in dims[:1]:
            begins[place] = at + len(body)
            body += padded(struct.pack(f">{len(values)}{kind}", *values))
    for place, (_, dims, _, kind, values) in enumerate(variables):
        if grows in dims[:1]:
            begins[place] = at + len(body) + sum(len(rows[other]) for other, _ in records)
            records.append((place, (kind, values)))
    for step in range(steps):
        for _, (kind, values) in records:
            width = len(values) // steps
            body += padded(struct.pack(f">{width}{kind}", *values[step * width:(step + 1) * width]))
    return header(begins) + body


def hourly(name: str, values: list[float], start: int = 0, lon: float = 340.05, **options) -> bytes:
    """One cell, one value an hour from 2021-01-01 plus ``start`` hours on."""
    hours = list(range(start, start + len(values)))
    return grid_file({"time": len(hours), "y": 1, "x": 1}, [
        ("time", ["time"], {"units": "hours since 2021-01-01 00:00:00.0"}, "i", hours), ("y", ["y"], {}, "f", [54.95]), ("x", ["x"], {}, "f", [lon]),
        (name, ["time", "y", "x"], {"_FillValue": ("d", -1.0)}, "d", values), ("spatial_ref", [], {}, "i", [0])], **options)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("grows", ["", "time"])
def test_packed_values_in_any_order_of_dimensions(version, grows):
    dims = ["time", "lon", "lat"] if grows else ["lat", "time", "lon"]
    packed = {(t, y, x): 100 * t + 10 * y + x for t in range(2) for y in range(3) for x in range(2)}
    sizes = {"time": 2, "lat": 3, "lon": 2}
    order = sorted(packed, key=lambda key: [key[["time", "lat", "lon"].index(d)] for d in dims])
    content = grid_file(sizes, [
        ("time", ["time"], {"units": "days since 2021-01-01"}, "d", [0.0, 1.5]), ("lat", ["lat"], {}, "f", [0.1, 0.2, 0.3]), ("lon", ["lon"], {}, "d", [5.0, 5.1]),
        ("t2m", dims, {"scale_factor": ("d", 0.5), "add_offset": ("d", 200.0), "_FillValue": ("h", 121), "missing_value": ("h", 0)}, "h", [packed[key] for key in order])],
        version, grows)
    rows = [row for batch in netcdf.grid_rows("a.nc", content) for row in batch.to_pylist()]
    times = [dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2, 12)]
    assert [(r["time"], r["lat"], r["lon"], r["value"]) for r in rows] == [
        (times[t], [0.1, 0.2, 0.3][y], [5.0, 5.1][x], None if value in (0, 121) else 200 + value / 2) for (t, y, x), value in packed.items()]
    for size in range(4, len(content), 7):
        with pytest.raises(ValueError):
            netcdf.read(content[:size])


def test_days_of_raw_files(spark):
    rain = [5.0] + [0.001 * hour for hour in range(1, 24)] + [0.03, 0.001]
    heat = [280.0] * 12 + [math.nan] * 2 + [290.0] * 10
    again = [280.0] * 12 + [284.0] + [-1.0] * 11
    files = {"rain.nc": hourly("tp", rain, version=2), "heat.nc": hourly("t2m", heat), "heat_retry.nc": hourly("t2m", again, lon=-19.95, grows="time"),
             "late.nc": hourly("t2m", [-1.0], start=72), "cut.nc": hourly("t2m", [1.0] * 24)[:-8], "copy.nc.tmp": hourly("t2m", [1.0]), "empty.nc": b"",
             "page.nc": b"<html></html>", "copy.nc": hourly("t2m", heat)}
    table = spark.createDataFrame([(path, bytearray(content)) for path, content in files.items()], "path string, content binary")
    rows = netcdf.decode(table).select("variable", "time", cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon"), "value")
    days = climate.daily_weather(grid.single_values(rows)).orderBy("day").collect()
    assert {(row.lat, row.lon) for row in days} == {(54.95, -19.95)}
    found = [(row.day.isoformat(), row.precipitation_mm, row.tmin_c and round(row.tmin_c, 6), row.tmax_c and round(row.tmax_c, 6), row.n_t2m) for row in days]
    assert found == [("2020-12-31", 5000.0, None, None, 0), ("2021-01-01", 30.0, 6.85, 16.85, 23), ("2021-01-02", None, None, None, 0), ("2021-01-04", None, None, None, 0)]
    assert days[1].tmean_c == pytest.approx((280 * 12 + 284 + 290 * 10) / 23 - 273.15)

    states = {row.path: row for row in netcdf.with_copies(netcdf.check(table)).collect()}
    assert {path: row.status for path, row in states.items()} == {
        "rain.nc": "ok", "heat.nc": "ok", "heat_retry.nc": "ok", "late.nc": "ok", "copy.nc": "ok", "cut.nc": "cut short", "empty.nc": "empty", "page.nc": "not netcdf"}
    assert {path: row.same_as for path, row in states.items() if row.same_as} == {"heat.nc": "copy.nc"}
    assert (states["rain.nc"].lat_name, states["rain.nc"].variables, states["rain.nc"].n_times, states["rain.nc"].missing_hours) == ("y", ["tp"], 26, 0)


def test_conflicting_files_fail(spark):
    table = spark.createDataFrame([(f"{i}.nc", bytearray(hourly("t2m", [280.0 + i]))) for i in range(2)], "path string, content binary")
    rows = netcdf.decode(table).select("variable", "time", cell_lat("lat").alias("lat"), cell_lon("lon").alias("lon"), "value")
    with pytest.raises(Exception, match="conflicting values"):
        climate.daily_weather(grid.single_values(rows)).collect()
