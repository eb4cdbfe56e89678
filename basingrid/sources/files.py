"""Sinks for the exported text files.

Spark's own writers name their output ``part-*``. Hydrological models expect
fixed names (``station<N>_pcp.txt``, ``stations.cli``), so those are written
by a small Python data source (a file name may hold sub-folders, such as
one folder per watershed): rows ``(file, line)`` arrive hash-partitioned
by file and sorted by (file, seq), and each task streams every file it owns
to a temporary name beside the target and renames it into place when the
file is complete. A retried task rewrites the same files with the same
content, so the write is idempotent. Lines always end in LF.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

FORMAT = "basingrid_named_text"


#: Hadoop's names of the S3 scheme that PyArrow knows as s3.
_S3_SCHEMES = ("s3a://", "s3n://")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; a plain path belongs to Spark's default file system."""
    if "://" in path:
        return path
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and "://" not in uri else uri


def filesystem(path: str):
    """PyArrow's file system for a qualified path, and the path within it."""
    from pyarrow import fs

    for scheme in _S3_SCHEMES:
        if path.startswith(scheme):
            path = f"s3://{path[len(scheme):]}"
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class _Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class _NamedTextWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        store, root = filesystem(self.path)
        store.create_dir(root, recursive=True)
        token = uuid.uuid4().hex
        written: list[str] = []
        current, stream, tmp = None, None, None

        def finish() -> None:
            if stream is not None:
                stream.close()
                store.move(tmp, f"{root}/{current}")
                written.append(current)

        try:
            for batch in iterator:
                names = batch.column("file").to_pylist()
                lines = batch.column("line").to_pylist()
                start = 0
                for i in range(1, len(names) + 1):
                    if i < len(names) and names[i] == names[start]:
                        continue
                    name = names[start]
                    if name != current:
                        finish()
                        current = name
                        parent, _, base = f"{root}/{name}".rpartition("/")
                        store.create_dir(parent, recursive=True)
                        tmp = f"{parent}/.{base}.{token}.tmp"
                        stream = store.open_output_stream(tmp)
                    stream.write(("\n".join(lines[start:i]) + "\n").encode("utf-8"))
                    start = i
            finish()
        except BaseException:
            if stream is not None and not stream.closed:
                stream.close()
                store.delete_file(tmp)
            raise
        return _Written(written)

    def commit(self, messages: list[WriterCommitMessage]) -> None:
        store, root = filesystem(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/_SUCCESS"):
            pass


class NamedTextFiles(DataSource):
    """Write ``(file, line)`` rows as text files named by ``file``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> _NamedTextWriter:
        return _NamedTextWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Register the sink; its code ships with the task, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(NamedTextFiles)


def write_named_files(lines: DataFrame, folder: str, file: str = "file", seq: str = "seq") -> str:
    """Write each file's lines in ``seq`` order as ``<folder>/<file>``; return the folder."""
    register(lines.sparkSession)
    folder = qualified(lines.sparkSession, folder)
    ordered = (lines.select(F.col(file).alias("file"), F.col(seq).alias("seq"), "line")
                    .repartition("file").sortWithinPartitions("file", "seq")
                    .select("file", "line"))
    ordered.write.format(FORMAT).mode("append").save(folder)
    return folder


def read_named_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """``file, seq, line`` of written files (seq from 0), checking LF endings.

    Files are read line by line, a large one in several tasks. A line's place follows from the part of the file that it was
    read in and its order there.
    """
    lines = (spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
                  .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                          F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("place"),
                          F.col("value").alias("line")))
    whole = Window.partitionBy("path")
    # Every line and its LF add up to the file, unless the last LF is missing.
    complete = F.sum(F.octet_length("line") + 1).over(whole) == F.col("size")
    seq = F.row_number().over(whole.orderBy("part", "place")) - 1
    return lines.select(F.substring_index("path", "/", -1).alias("file"), seq.alias("seq"), F.when(complete, F.col("line")).otherwise(
        F.raise_error(F.concat(F.lit("file without final LF: "), F.col("path")))).alias("line"))
