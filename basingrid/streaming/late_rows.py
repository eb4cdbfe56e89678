"""Flag rows arriving behind an event-time watermark while deliveries stream in.

The watermark of a delivery is the latest event time of all deliveries loaded
before it minus a delay (31 days by default); the first one has none. A delivery
is known by its ``loaded_at``, so it has one watermark in however many files and
batches it arrives. Late rows are not dropped: they go to a side table. Each
batch records the latest event time of its deliveries keyed by batch id, so a
replayed batch computes the same watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basingrid.streaming.common import landing_stream, path_exists, run_batches

COUNTS_SCHEMA = ("file_name string, loaded_at timestamp_ntz, n_rows bigint, n_late bigint, "
                 "watermark timestamp_ntz")


def flag_late(spark: SparkSession, landing: str, schema, target: str, delay_days: int = 31,
              files_per_batch: int = 1) -> DataFrame:
    """Per (file, load): rows, late rows and the batch watermark; late rows in ``late``."""
    marks, counts, late = f"{target}/marks", f"{target}/counts", f"{target}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.groupBy(F.lit(batch_id).alias("batch_id"), "loaded_at").agg(F.max("time").alias("max_time"))
        own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(marks)
        # One row per delivery: few enough for a single ordered pass.
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        known = spark.read.parquet(marks).where(F.col("batch_id") <= batch_id).groupBy("loaded_at").agg(F.max("max_time").alias("latest"))
        watermark = F.max("latest").over(earlier) - F.make_dt_interval(F.lit(delay_days))
        watermarks = known.select("loaded_at", watermark.alias("watermark"))
        flagged = batch.join(F.broadcast(watermarks), "loaded_at").withColumn(
            "is_late", F.coalesce(F.col("time") < F.col("watermark"), F.lit(False)))
        # Both results read the delivered files: counting needs few of their columns, which is cheaper than keeping all rows.
        flagged = flagged.withColumn("batch_id", F.lit(batch_id))
        (flagged.where("is_late").drop("is_late")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(late))
        (flagged.groupBy("batch_id", "file_name", "loaded_at", "watermark")
                .agg(F.count("*").alias("n_rows"), F.count_if("is_late").alias("n_late"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counts))

    run_batches(landing_stream(spark, landing, schema, files_per_batch), f"{target}/checkpoint", handle)
    if not path_exists(spark, counts):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    c = spark.read.parquet(counts)
    return (c.groupBy("file_name", "loaded_at")
             .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"),
                  F.min("watermark").alias("watermark"))
             .select("file_name", "loaded_at", F.col("n_rows").cast("long"),
                     F.col("n_late").cast("long"), "watermark"))
