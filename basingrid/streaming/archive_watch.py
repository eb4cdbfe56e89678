"""Watch the archive listing and report each newly seen archive file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.operators.archive import inventory
from basingrid.streaming.common import landing_stream, path_exists

RESULT_SCHEMA = ("path string, file_name string, variable string, year string, month string, "
                 "first_seen timestamp_ntz")


def watch(spark: SparkSession, landing: str, schema, target: str, files_per_batch: int = 1) -> DataFrame:
    """Stream listing rows; append each new archive path once with ``first_seen``.

    De-duplication by path is streaming state keyed by path (one entry per
    archive file), committed to the checkpoint with the query's progress, so
    a restart neither repeats nor loses a file.
    """
    listing = landing_stream(spark, landing, schema, files_per_batch)
    files = (inventory(listing, keep=("modified_at",))
             .select("path", "file_name", "variable", "year", "month",
                     F.col("modified_at").alias("first_seen"))
             .dropDuplicates(["path"]))
    query = (files.writeStream.format("parquet").option("path", f"{target}/files")
                  .option("checkpointLocation", f"{target}/checkpoint")
                  .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{target}/files/_spark_metadata"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.parquet(f"{target}/files")
