"""Distributed prefix scans over a global order.

``running_max_before`` gives every row the maximum of a value over all rows
that come before it in a global order, without moving the rows into one
task: the rows are range-partitioned and sorted by the order column, each
partition reports its own maximum (one number per partition), the driver
turns those into the carry-in of every partition, and each partition then
scans its rows with that carry-in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str = "max_before",
                       initial=None, num_partitions: int | None = None,
                       persisted: list | None = None) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller
    ``order_col`` (and ``initial``, a carry from earlier data); NULL when
    there is none. ``order_col`` values are assumed distinct.

    The sorted partitions are persisted so both passes see the same
    partitions; pass a list as ``persisted`` to receive that frame and
    ``unpersist()`` it once the result has been used."""
    import pandas as pd
    from pyspark import TaskContext

    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    if persisted is not None:
        persisted.append(ranged)
    maxima = {r["pid"]: r["m"] for r in ranged.groupBy(F.spark_partition_id().alias("pid"))
              .agg(F.max(value_col).alias("m")).collect()}
    carry, running = {}, initial
    for pid in range(ranged.rdd.getNumPartitions()):
        carry[pid] = running
        m = maxima.get(pid)
        if m is not None and (running is None or m > running):
            running = m
    value_type = df.schema[value_col].dataType
    schema = StructType(df.schema.fields + [StructField(out_col, value_type, True)])
    ntz = isinstance(value_type, TimestampNTZType)

    def scan(batches):
        running_value = carry.get(TaskContext.get().partitionId())
        for pdf in batches:
            values = pdf[value_col]
            before = values.cummax().shift(1)
            if running_value is not None:
                start = pd.Timestamp(running_value) if ntz else running_value
                before = before.fillna(start).clip(lower=start)
            pdf[out_col] = before
            if len(values):
                last = values.max()
                running_value = last if running_value is None or last > running_value else running_value
            yield pdf

    return ranged.mapInPandas(scan, schema)
