"""Written text files are read back line by line, in order, whatever parts they are read in."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from basingrid.sources import files


def test_lines_keep_their_places_across_parts(spark, scratch):
    lines = spark.range(5000).selectExpr("concat('part', id % 2, '.txt') AS file", "id AS seq", "repeat(CAST(id AS string), id % 5) AS line")
    files.write_named_files(lines, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = files.read_named_files(spark, scratch, "part*.txt")
        read = {(r.file, r.seq): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read == {(f"part{i % 2}.txt", i // 2): str(i) * (i % 5) for i in range(5000)}


def test_a_missing_last_line_end_fails(spark, scratch):
    with open(f"{scratch}/cut.txt", "w", encoding="utf-8") as stream:
        stream.write("first\nsecond")
    with pytest.raises(PySparkException, match="without final LF"):
        files.read_named_files(spark, scratch, "cut.txt").collect()
