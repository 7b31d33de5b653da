"""Streaming rental jobs: hourly counts per store with late-row dropping,
renter visit sessions, and copies currently out per store.

Each job reads the rental landing zone as a stream (Parquet files in arrival
order), keeps its progress in a checkpoint folder and writes idempotently, so
a restart after a stop resumes where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.scan import running_max_before
from lakeshelf.sinks.paths import path_exists
from lakeshelf.streaming.sinks import read_batches, write_batch

RENTAL_SCHEMA = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
                 "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz")


def rental_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(RENTAL_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


# ---------------------------------------------------------------- hourly counts per store

HOURLY_SCHEMA = "window_start timestamp_ntz, store_id bigint, rentals bigint"
PROGRESS_SCHEMA = "max_rental_date timestamp_ntz, dropped bigint"


def start_hourly_by_store(spark: SparkSession, rentals: DataFrame, inventory: DataFrame, out: str,
                          checkpoint: str, lateness: dt.timedelta = dt.timedelta(hours=24),
                          available_now: bool = True):
    """Count rentals per store in one-hour event-time windows.

    A row is late, and dropped, when its ``rental_date`` is more than
    ``lateness`` before the greatest ``rental_date`` of all rows with a
    smaller ``rental_id`` (rows arrive in ``rental_id`` order). That running
    maximum is carried across batches in a small progress table and computed
    inside a batch with a distributed prefix scan. Each batch writes its
    window counts and its dropped-row count to its own partition."""
    copies = inventory.select("inventory_id", "store_id")
    progress_path = f"{out}/_progress"
    counts_path = f"{out}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, progress_path, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
        carry = earlier.agg(F.max("max_rental_date")).first()[0]
        held: list = []
        scanned = running_max_before(batch.select("rental_id", "rental_date", "inventory_id"),
                                     "rental_id", "rental_date", "max_before", initial=carry, persisted=held)
        late = F.col("max_before").isNotNull() & (F.col("rental_date") < F.col("max_before") - F.lit(lateness))
        flagged = scanned.withColumn("late", late).persist()
        counts = (flagged.where(~F.col("late")).join(copies, "inventory_id")
                  .groupBy(F.date_trunc("hour", "rental_date").cast("timestamp_ntz").alias("window_start"), "store_id")
                  .agg(F.count(F.lit(1)).alias("rentals")))
        write_batch(counts, counts_path, batch_id)
        stats = flagged.agg(F.max("rental_date").alias("max_rental_date"),
                            F.count_if("late").alias("dropped"))
        write_batch(stats, progress_path, batch_id)
        flagged.unpersist()
        for frame in held:
            frame.unpersist()

    writer = rentals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts: the sum of every batch's window counts."""
    parts = read_batches(spark, f"{out}/counts", HOURLY_SCHEMA)
    return parts.groupBy("window_start", "store_id").agg(F.sum("rentals").cast("bigint").alias("rentals"))


def late_rows_dropped(spark: SparkSession, out: str) -> int:
    parts = read_batches(spark, f"{out}/_progress", PROGRESS_SCHEMA)
    return int(parts.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0])


# ---------------------------------------------------------------- visit sessions

VISIT_GAP = dt.timedelta(minutes=30)
SESSION_SCHEMA = "customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, rentals bigint"


def start_visit_sessions(rentals: DataFrame, out: str, checkpoint: str, gap: dt.timedelta = VISIT_GAP,
                         available_now: bool = True):
    """Group each renter's rentals into visits: a new visit starts when the
    time since the previous rental exceeds ``gap`` (exactly ``gap`` stays).

    Spark merges a session with the next event when that event is at or
    before the session's end (last event plus the window length), so the
    window length is exactly ``gap``. No watermark is set: a late
    row still joins or splits its renter's visits, and the merged sessions
    live in the state store. The full result is rewritten each batch
    (complete mode), so the table always equals the sessions so far."""
    window = f"{int(gap.total_seconds() * 1_000_000)} microseconds"
    sessions = (rentals.groupBy("customer_id", F.session_window("rental_date", window).alias("w"))
                .agg(F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("visit_end"))
                .select("customer_id", F.col("w.start").cast("timestamp_ntz").alias("visit_start"),
                        "visit_end", "rentals"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/sessions")

    writer = (sessions.writeStream.outputMode("complete").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def visit_sessions(spark: SparkSession, out: str) -> DataFrame:
    if not path_exists(spark, f"{out}/sessions"):
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.parquet(f"{out}/sessions").select("customer_id", "visit_start", "visit_end", "rentals")


# ---------------------------------------------------------------- copies out per store

LATEST_SCHEMA = "inventory_id bigint, latest struct<rental_date: timestamp_ntz, rental_id: bigint, out: boolean>"


def start_open_copies(rentals: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep, per copy, its latest rental (greatest ``rental_date``, then
    ``rental_id``) whatever the arrival order, in Spark's state store.

    Update mode emits the copies whose latest rental changed; each batch's
    updates go to their own partition, and the newest update of a copy wins
    when the table is read."""
    latest = rentals.groupBy("inventory_id").agg(F.max_by(
        F.struct("rental_date", "rental_id", F.col("return_date").isNull().alias("out")),
        F.struct("rental_date", "rental_id")).alias("latest"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/latest", batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def copies_out_per_store(spark: SparkSession, out: str, inventory: DataFrame) -> DataFrame:
    """Copies whose latest rental is still out, per store of ``inventory``
    (0 for stores with none)."""
    updates = read_batches(spark, f"{out}/latest", LATEST_SCHEMA)
    current = updates.groupBy("inventory_id").agg(F.max_by("latest", "batch_id").alias("latest"))
    copies = inventory.select("inventory_id", "store_id").join(
        current.select("inventory_id", F.col("latest.out").alias("out")), "inventory_id", "left")
    return copies.groupBy("store_id").agg(F.count_if(F.coalesce("out", F.lit(False))).alias("copies_out"))
