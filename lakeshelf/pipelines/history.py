"""A history of a table, built from its daily whole-table snapshots.

A current-state table forgets what it held before, and the source drops old rows in time.
The history keeps, for every version of a row, the first and the last day that had it.

Each day's load reads only that day's snapshot and the rows that were open after the load
before. It writes one folder, with the rows still open apart from those that ended::

    <dataset>/snapshot/ds=YYYY-MM-DD/
    <dataset>/history/ds=YYYY-MM-DD/open=true|false/

A load that broke off leaves a folder without Spark's success marker. It is passed over by
readers and replaced when the load is repeated; a finished load isn't done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshelf.sinks.files import write_parquet
from lakeshelf.sinks.paths import matching_paths
from lakeshelf.sources.files import dated_path


def _finished(spark: SparkSession, folder: str) -> list[dt.date]:
    found = matching_paths(spark, f"{folder}/history/ds=*/_SUCCESS")
    return sorted(dt.date.fromisoformat(path.split("/")[-2].removeprefix("ds=")) for path in found)


def _read(spark: SparkSession, folder: str, days: list[dt.date], schema: StructType, still_open: bool) -> DataFrame:
    stored = StructType([*schema.fields]).add("valid_from", "date").add("valid_to", "date").add("open", "boolean")
    if not days:
        return spark.createDataFrame([], stored).drop("open")
    rows = spark.read.schema(stored).option("basePath", f"{folder}/history").parquet(*[dated_path(folder, "history", d) for d in days])
    return rows.where(F.col("open") == still_open).drop("open", "ds")


def load_snapshot(spark: SparkSession, snapshot: DataFrame, folder: str, day: dt.date) -> None:
    """Store the snapshot of ``day`` and bring the history in ``folder`` up to date with it.

    Two rows are the same version if all their columns are equal, NULLs included; rows that a
    snapshot repeats count once. The table has no columns named ``valid_from``, ``valid_to``,
    ``open``, ``here`` or ``ds``. Snapshots come in order of their days; one that was loaded
    already changes nothing."""
    done = _finished(spark, folder)
    if day in done:
        return
    if done and day < done[-1]:
        raise ValueError(f"the snapshot of {day} comes after that of {done[-1]}")
    path = dated_path(folder, "snapshot", day)
    write_parquet(snapshot, path)
    current = spark.read.schema(snapshot.schema).parquet(path).withColumns({"valid_from": F.lit(day), "here": F.lit(True)})
    before = _read(spark, folder, done[-1:], snapshot.schema, True).drop("valid_to").withColumn("here", F.lit(False))
    versions = (before.unionByName(current).groupBy(*(f"`{c}`" for c in snapshot.columns))
                .agg(F.min("valid_from").alias("valid_from"), F.max("here").alias("open")))
    ended = F.when(~F.col("open"), F.lit(done[-1] if done else None).cast("date"))
    (versions.withColumn("valid_to", ended).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("open").parquet(dated_path(folder, "history", day)))


def read_history(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table's columns with ``valid_from`` and ``valid_to``, the first and last day of each
    version; ``valid_to`` is NULL for rows that the last snapshot has."""
    done = _finished(spark, folder)
    return _read(spark, folder, done, schema, False).unionByName(_read(spark, folder, done[-1:], schema, True))
