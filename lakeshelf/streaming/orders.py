"""Running daily units per product from order lines read as a stream.

The aggregation is stateful with no watermark, so a line entered days after
its ``order_date`` still updates that day's total. Update mode emits only the
keys a batch changed; each batch's updates land in their own partition and
the newest update of a key is its running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.streaming.sinks import read_batches, write_batch

ORDER_SCHEMA = ("order_id bigint, product_id bigint, client_id bigint, store_id bigint, quantity int, "
                "order_date date, created_at timestamp_ntz")
TOTALS_SCHEMA = "order_date date, product_id bigint, lines bigint, quantity bigint"


def order_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(ORDER_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def start_daily_product_totals(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    totals = (lines.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("order_date", "product_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/totals", batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_product_totals(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, f"{out}/totals", TOTALS_SCHEMA)
    latest = updates.groupBy("order_date", "product_id").agg(
        F.max_by(F.struct("lines", "quantity"), "batch_id").alias("t"))
    return latest.select("order_date", "product_id", F.col("t.lines").alias("lines"),
                         F.col("t.quantity").alias("quantity"))
