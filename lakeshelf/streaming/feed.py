"""Continuous feed load: silver always equals the records of the latest good
response of every source and day, however late that response arrives.

Each micro-batch of raw responses (in ``fetch_id`` order):

1. picks, per ``(source, ds)``, the newest status-200 response of the batch;
2. merges it with the effective responses already kept for the same days
   (the ``effective`` table, partitioned by ``ds``) -- the newer by
   ``(fetched_at, fetch_id)`` wins;
3. rewrites the touched days of ``effective``, of silver and of the
   quarantine of bodies that are not JSON arrays.

Only touched days are rewritten (dynamic partition overwrite), and a replayed
batch rewrites the same days with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import checkpoint_root
from lakeshelf.sinks.files import clear_partitions, write_partitioned
from lakeshelf.sinks.paths import path_exists
from lakeshelf.sources.feed import SILVER_SCHEMA, bad_bodies, bronze_records, typed_records

FEED_SCHEMA = "fetch_id bigint, source string, ds string, fetched_at timestamp_ntz, status int, body string"
EFFECTIVE_SCHEMA = "source string, fetched_at timestamp_ntz, fetch_id bigint, body string, ds date"


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def _latest(responses: DataFrame) -> DataFrame:
    best = responses.groupBy("source", "ds").agg(
        F.max_by(F.struct("fetched_at", "fetch_id", "body"), F.struct("fetched_at", "fetch_id")).alias("r"))
    return best.select("source", F.col("r.fetched_at").alias("fetched_at"), F.col("r.fetch_id").alias("fetch_id"),
                       F.col("r.body").alias("body"), "ds")


def start_feed_to_silver(spark: SparkSession, responses: DataFrame, lake: str, checkpoint: str,
                         available_now: bool = True):
    effective_path = f"{lake}/state/out_of_stock_effective"
    silver_path = f"{lake}/silver/out_of_stock"
    quarantine_path = f"{lake}/silver/out_of_stock_quarantine"
    checkpoint_root(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _latest(batch.where(F.col("status") == 200).withColumn("ds", F.to_date("ds")))
        days = new.select("ds").distinct()
        if path_exists(spark, effective_path):
            kept = spark.read.schema(EFFECTIVE_SCHEMA).parquet(effective_path).join(days, "ds", "left_semi")
            merged = _latest(kept.unionByName(new))
        else:
            merged = new
        merged = merged.checkpoint()
        write_partitioned(merged.select("source", "fetched_at", "fetch_id", "body", "ds"), effective_path,
                          ["ds"], "parquet")
        responses_ = merged.select("fetch_id", "source", "ds", "body")
        silver = typed_records(bronze_records(responses_)).checkpoint()
        write_partitioned(silver.select("fetch_id", "source", "date", "product_id", "store_id", "ds"),
                          silver_path, ["ds"], "parquet")
        emptied = [[("ds", r["ds"])] for r in days.join(silver.select("ds").distinct(), "ds", "left_anti").collect()]
        clear_partitions(spark, silver_path, emptied,
                         "fetch_id bigint, source string, date date, product_id bigint, store_id bigint", "parquet")
        bad = bad_bodies(responses_)
        healed = days.join(bad.select("ds").distinct(), "ds", "left_anti").collect()
        clear_partitions(spark, quarantine_path, [[("ds", r["ds"])] for r in healed],
                         "fetch_id bigint, source string, body string", "parquet")
        write_partitioned(bad.select("fetch_id", "source", "body", "ds"), quarantine_path,
                          ["ds"], "parquet")

    writer = responses.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_silver(spark: SparkSession, lake: str) -> DataFrame:
    path = f"{lake}/silver/out_of_stock"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*[c.strip().split(" ")[0] for c in SILVER_SCHEMA.split(",")])
