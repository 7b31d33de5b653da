"""Writers for the lake zones.

Partitioned writes use dynamic partition overwrite: a run replaces exactly
the partitions it produces rows for and leaves every other day in place.
Spark stages the files and moves them on job commit, so a job that dies
midway leaves the previous partitions intact and a rerun of the same range
ends in the same state as one full run.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshelf.sinks.paths import path_exists

# CSV settings that round-trip text faithfully: NULL is written as \N so it
# differs from the empty string, quotes are escaped by doubling, padding is
# kept, and multi-line values are read back whole.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# A text that starts with a backslash gets another one, so the text \\N isn't read as NULL.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


# Partitions that one task writes where each holds little: making their files takes most of the time.
FOLDERS_PER_TASK = 50


def partition_path(base: str, spec: Sequence[tuple[str, object]]) -> str:
    """``base/k1=v1/k2=v2`` for a partition spec."""
    return "/".join([base.rstrip("/")] + [f"{k}={v}" for k, v in spec])


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str,
                      mode: str = "overwrite", max_records_per_file: int | None = None,
                      small_folders: int | None = None, **options) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    The rows are first rebalanced on the partition columns: each day is
    written by few tasks (few files per day), while adaptive execution
    splits a day holding a large share of the rows over several tasks and
    merges small ones. ``maxRecordsPerFile`` bounds a single file.

    Merging goes by size, so one task would write very many partitions of a few
    rows. For these give their rough number as ``small_folders``: they are dealt out
    by number, each to one task."""
    if mode == "overwrite" and not path_exists(df.sparkSession, path):
        # Nothing to replace yet: a plain write skips the per-partition
        # staging and renames of dynamic overwrite.
        mode = "append"
    if small_folders is None:
        dealt = df.hint("rebalance", *partition_cols)
    else:
        dealt = df.repartition(max(1, math.ceil(small_folders / FOLDERS_PER_TASK)), *partition_cols)
    writer = (dealt.write
              .mode(mode).partitionBy(*partition_cols).format(fmt)
              .option("partitionOverwriteMode", "dynamic"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def clear_partitions(spark: SparkSession, base: str, specs: Iterable[Sequence[tuple[str, object]]],
                     schema: str, fmt: str, **options) -> None:
    """Empty requested partitions that a run produced no rows for.

    Dynamic overwrite only replaces partitions that receive rows, so a day
    that became empty would otherwise keep its old files. Each cleared day is
    overwritten with an empty frame of the dataset's schema; the list is
    bounded by the days a run was asked to load; days that never had a
    folder are left without one."""
    empty = spark.createDataFrame([], schema)
    for spec in specs:
        if not path_exists(spark, partition_path(base, spec)):
            continue
        writer = empty.write.mode("overwrite").format(fmt)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(partition_path(base, spec))


def write_csv_snapshot(df: DataFrame, day_path: str, max_records_per_file: int | None = 1_000_000) -> int:
    """Replace one day's CSV snapshot (header, faithful text options).

    Returns the snapshot's row count. The count is a separate aggregate over
    the source (metadata-only for Parquet, pushed down for JDBC); Spark's
    ``Observation`` would count during the write, but once used it leaves the
    session unable to serialize MLlib training closures."""
    texts = {f.name: F.when(F.col(f"`{f.name}`").startswith("\\"), F.concat(F.lit("\\"), f"`{f.name}`")).otherwise(F.col(f"`{f.name}`"))
             for f in df.schema.fields if isinstance(f.dataType, StringType)}
    writer = df.withColumns(texts).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.csv(day_path)
    return int(df.count())


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) an unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)
