"""Database tables through JDBC, read in parallel.

A whole-table read gets ``num_partitions`` range slices of a numeric or date
column, so each executor reads its own slice instead of one task reading the
table. A dated slice pushes its filter into the database.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, *,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table; with a partition column, in parallel slices."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def read_date_slice(spark: SparkSession, url: str, table: str, columns: Sequence[str], date_column: str,
                    start: dt.date, end: dt.date, properties: dict[str, str] | None = None) -> DataFrame:
    """Chosen columns of the rows whose ``date_column`` lies in ``[start, end]``.

    The typed filter is pushed into the database query."""
    df = read_table(spark, url, table, properties)
    return df.where(F.col(date_column).between(F.lit(start), F.lit(end))).select(*columns)
