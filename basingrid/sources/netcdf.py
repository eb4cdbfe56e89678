"""Gridded files in the classic NetCDF format (versions 1 and 2), decoded from their bytes.

A file is a header that lists dimensions, attributes and variables, then the values of each variable. Only what weather
archives need is read: variables over time, latitude and longitude, in any order of dimensions, packed or not.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNATURES = (b"CDF\x01", b"CDF\x02")
LAT_NAMES = ("lat", "latitude", "y", "nav_lat")
LON_NAMES = ("lon", "longitude", "x", "nav_lon")
TIME_NAME = "time"
SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
CHUNK_VALUES = 1 << 18

#: Big-endian types by their number in the format.
_TYPES = {1: np.dtype(">i1"), 2: np.dtype("S1"), 3: np.dtype(">i2"), 4: np.dtype(">i4"), 5: np.dtype(">f4"), 6: np.dtype(">f8")}


class CutShort(ValueError):
    """The content ends before the header or the data that it declares."""


class Variable(NamedTuple):
    dimensions: tuple[str, ...]
    attributes: dict[str, np.ndarray | str]
    values: np.ndarray


class _Header:
    """Reads the fields of a header one after the other."""

    def __init__(self, content: bytes):
        self.content, self.at = content, 4

    def take(self, size: int) -> bytes:
        part = self.content[self.at:self.at + size]
        if len(part) < size:
            raise CutShort("the header is incomplete")
        self.at += size + -size % 4
        return part

    def number(self, kind: str = ">i") -> int:
        return struct.unpack(kind, self.take(struct.calcsize(kind)))[0]

    def name(self) -> str:
        return self.take(self.number()).decode()

    def kind(self) -> np.dtype:
        number = self.number()
        if number not in _TYPES:
            raise ValueError(f"type {number} is not part of the classic format")
        return _TYPES[number]

    def entries(self) -> range:
        self.number()
        return range(self.number())

    def attributes(self) -> dict[str, np.ndarray | str]:
        found = {}
        for _ in self.entries():
            name, kind, count = self.name(), self.kind(), self.number()
            data = self.take(kind.itemsize * count)
            found[name] = data.decode(errors="replace").rstrip("\0") if kind.kind == "S" else np.frombuffer(data, kind)
        return found


def read(content: bytes) -> dict[str, Variable]:
    """The variables of a file; their values are views of ``content``. Raises ``ValueError`` if it isn't a complete file."""
    if content[:4] not in SIGNATURES:
        raise ValueError("not a classic NetCDF file")
    header = _Header(content)
    records = header.number()
    dimensions = [(header.name(), header.number()) for _ in header.entries()]
    header.attributes()
    listed = []
    for _ in header.entries():
        name, axes = header.name(), [dimensions[header.number()] for _ in range(header.number())]
        attributes, kind = header.attributes(), header.kind()
        header.number()
        listed.append((name, axes, attributes, kind, header.number(">i" if content[3] == 1 else ">q")))

    def row_bytes(axes: list[tuple[str, int]], kind: np.dtype) -> int:
        return kind.itemsize * int(np.prod([size for _, size in axes[1:]], dtype=np.int64))

    growing = [row_bytes(axes, kind) for _, axes, _, kind, _ in listed if axes and axes[0][1] == 0]
    record = growing[0] if len(growing) == 1 else sum(size + -size % 4 for size in growing)
    if growing and records < 0:
        start = min(begin for _, axes, _, _, begin in listed if axes and axes[0][1] == 0)
        records = max(len(content) - start, 0) // max(record, 1)
    variables = {}
    for name, axes, attributes, kind, begin in listed:
        by_record = bool(axes) and axes[0][1] == 0
        shape = tuple(size for _, size in axes)
        shape = (records, *shape[1:]) if by_record else shape
        strides = list(np.cumprod([kind.itemsize, *shape[:0:-1]], dtype=np.int64)[::-1]) if shape else []
        if by_record:
            strides[0] = record
        last = begin + sum((size - 1) * step for size, step in zip(shape, strides)) + kind.itemsize
        if 0 not in shape and last > len(content):
            raise CutShort(f"the values of {name} are incomplete")
        values = np.ndarray(shape, kind, content, begin, strides) if 0 not in shape else np.empty(shape, kind)
        variables[name] = Variable(tuple(axis for axis, _ in axes), attributes, values)
    return variables


def coordinate_names(names) -> tuple[str | None, str | None]:
    """The latitude and longitude among variable or column names, by their usual names; None where there is none."""
    return tuple(next((name for name in usual if name in names), None) for usual in (LAT_NAMES, LON_NAMES))


def times(variable: Variable) -> np.ndarray:
    """Points in time, to the second, from numbers and units such as ``hours since 1900-01-01 00:00:00``."""
    unit, start = re.fullmatch(r"\s*(\w+?)s?\s+since\s+(.+?)\s*", variable.attributes["units"]).groups()
    start = re.match(r"(\d+)-(\d+)-(\d+)(?:[T ]+(\d+):(\d+)(?::(\d+))?)?", start)
    start = np.datetime64(dt.datetime(*(int(part or 0) for part in start.groups())), "s")
    return start + np.rint(variable.values.astype(np.float64) * SECONDS[unit.lower()]).astype("timedelta64[s]")


def unpacked(variable: Variable, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some ``values`` of the variable as numbers, and which of them are missing."""
    attributes, missing = variable.attributes, np.zeros(values.shape, dtype=bool)
    for name in ("_FillValue", "missing_value"):
        if isinstance(attributes.get(name), np.ndarray):
            missing |= np.isin(values, attributes[name].astype(values.dtype))
    scale, offset = (float(attributes[name][0]) if name in attributes else plain for name, plain in (("scale_factor", 1.0), ("add_offset", 0.0)))
    numbers = values.astype(np.float64)
    if "scale_factor" in attributes or "add_offset" in attributes:
        numbers = numbers * scale + offset
    return numbers, missing | np.isnan(numbers)


def grid_variables(variables: dict[str, Variable]) -> dict[str, Variable]:
    """The variables over time, latitude and longitude, with their dimensions in this order."""
    axes = (TIME_NAME, *coordinate_names(variables))
    found = {}
    for name, variable in variables.items():
        if None not in axes and TIME_NAME in variables and sorted(variable.dimensions) == sorted(axes):
            order = [variable.dimensions.index(axis) for axis in axes]
            found[name] = variable._replace(dimensions=axes, values=variable.values.transpose(order))
    return found


def grid_rows(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    """The values of all grid variables of a file, in batches of bounded size."""
    variables = read(content)
    for name, variable in grid_variables(variables).items():
        steps = times(variables[TIME_NAME]).astype("datetime64[us]")
        lat, lon = (np.round(unpacked(variables[axis], variables[axis].values)[0], 2) for axis in variable.dimensions[1:])
        cells = len(lat) * len(lon)
        rows = max(1, CHUNK_VALUES // max(cells, 1))
        for start in range(0, len(steps) if cells else 0, rows):
            numbers, missing = unpacked(variable, variable.values[start:start + rows])
            count, size = len(numbers), numbers.size
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * size, pa.string()), pa.array([name] * size, pa.string()), pa.array(np.repeat(steps[start:start + rows], cells)),
                 pa.array(np.tile(np.repeat(lat, len(lon)), count)), pa.array(np.tile(lon, len(lat) * count)),
                 pa.array(numbers.ravel(), mask=missing.ravel())], ["path", "variable", "time", "lat", "lon", "value"])


def decode(files: DataFrame) -> DataFrame:
    """Rows (path, variable, time, lat, lon, value) of all complete files among ``files`` (path, content).

    Names must end in ``.nc``. Coordinates are rounded to two decimals; fill values and NaN are NULL. Files that are empty,
    cut short or of another format give no rows.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                try:
                    yield from grid_rows(path.as_py(), content.as_py())
                except ValueError:
                    continue

    return files.where(F.col("path").endswith(".nc")).select("path", "content").mapInArrow(
        rows, "path string, variable string, time timestamp_ntz, lat double, lon double, value double")


def describe(content: bytes) -> dict:
    """Whether a file can be read, and if so its coordinates, the variables over them and its span of time."""
    if not content:
        return {"status": "empty"}
    if content[:4] not in SIGNATURES:
        return {"status": "not netcdf"}
    try:
        variables = read(content)
    except CutShort:
        return {"status": "cut short"}
    lat, lon = coordinate_names(variables)
    if lat is None or lon is None:
        return {"status": "no coordinates"}
    found = {"status": "ok", "lat_name": lat, "lon_name": lon,
             "variables": sorted(name for name, variable in variables.items() if {lat, lon} <= set(variable.dimensions))}
    if TIME_NAME in variables and variables[TIME_NAME].values.size:
        steps = np.unique(times(variables[TIME_NAME]))
        hours = np.unique(steps.astype("datetime64[h]")[steps == steps.astype("datetime64[h]")])
        first, last = -(-steps[0].astype(np.int64) // 3600), steps[-1].astype(np.int64) // 3600
        found |= {"first_time": steps[0].item(), "last_time": steps[-1].item(), "n_times": len(steps),
                  "missing_hours": int(max(last - first + 1, 0)) - len(hours)}
    return found


def check(files: DataFrame) -> DataFrame:
    """One row per file (path, content) whose name ends in ``.nc``: ``status`` and what it holds.

    ``status`` is ``empty``, ``not netcdf``, ``cut short``, ``no coordinates`` or ``ok``; all further columns are NULL unless it is
    ``ok``. ``missing_hours`` counts the full hours without a step between the first and the last one; ``digest`` names the content.
    """
    schema = ("path string, status string, lat_name string, lon_name string, variables array<string>, first_time timestamp_ntz, "
              "last_time timestamp_ntz, n_times long, missing_hours long, digest binary")
    fields = pa.schema([("path", pa.string()), ("status", pa.string()), ("lat_name", pa.string()), ("lon_name", pa.string()),
                        ("variables", pa.list_(pa.string())), ("first_time", pa.timestamp("us")), ("last_time", pa.timestamp("us")),
                        ("n_times", pa.int64()), ("missing_hours", pa.int64()), ("digest", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                found = describe(content.as_py() or b"")
                digest = hashlib.sha256(content.as_py()).digest() if found["status"] == "ok" else None
                yield pa.RecordBatch.from_pylist([{"path": path.as_py(), "digest": digest} | found], fields)

    return files.where(F.col("path").endswith(".nc")).select("path", "content").mapInArrow(rows, schema)


def with_copies(checked: DataFrame) -> DataFrame:
    """Replace ``digest`` by ``same_as``: the first path of the files with the same content, NULL for that file itself."""
    firsts = checked.where("digest is not null").groupBy("digest").agg(F.min("path").alias("first"))
    same = F.when(F.col("first") < F.col("path"), F.col("first"))
    return checked.join(firsts, "digest", "left").withColumn("same_as", same).drop("digest", "first")
