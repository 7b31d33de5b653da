"""Readers for CSV files of the bronze zone, and dated partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeshelf.sinks.files import CSV_READ_OPTIONS


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header, as ``write_csv_snapshot`` writes it. Without a schema every column is text."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.csv(path)
    return rows.withColumns({f.name: F.when(F.col(f"`{f.name}`").startswith("\\"), F.substr(f"`{f.name}`", F.lit(2))).otherwise(F.col(f"`{f.name}`"))
                             for f in rows.schema.fields if isinstance(f.dataType, StringType)})


def dated_path(root: str, dataset: str, ds: str | dt.date) -> str:
    """Folder of one run date of a dataset: ``root/dataset/ds=YYYY-MM-DD``."""
    return f"{root.rstrip('/')}/{dataset}/ds={ds}"
