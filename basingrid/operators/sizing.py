"""Checked broadcasts of derived dimension tables.

Cell tables, masks and rectangles are small next to the grid, but their
size is not known until they are built. ``materialize`` writes such a table
as Parquet under the session's shared checkpoint folder and reads it back:
the plan behind it runs once, its lineage is cut (a lost executor re-reads
the files instead of re-scanning the grid), and the row count comes from
the Parquet footers. ``small`` broadcasts it only when both its row count
and its stored size are under a bound, and otherwise leaves Spark a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.session import run_dir

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def materialize(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int]:
    """Write ``df`` to a fresh folder of the shared checkpoint area; return it re-read and its row count."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, stored.count()


def broadcast_if(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if rows <= max_rows else df


def stored_bytes(df: DataFrame) -> int:
    """Total size of the files behind a DataFrame read from storage (no Spark job)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return int(total)


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, name: str = "stage",
          max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Materialise ``df``; mark it for broadcast when it has at most ``max_rows`` rows and
    ``max_bytes`` stored bytes."""
    stored, rows = materialize(df, name)
    if stored_bytes(stored) > max_bytes:
        return stored
    return broadcast_if(stored, rows, max_rows)
