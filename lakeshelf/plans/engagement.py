"""How often renters come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.sources.tables import read_table


def rental_gaps(rental: DataFrame) -> DataFrame:
    """Per renter with two rentals or more, the spread of calendar days between neighbours.

    Rentals are counted per day first, so that a renter with a large share of all
    rentals is a row per day: n rentals on a day make n - 1 gaps of 0."""
    days = rental.groupBy("customer_id", F.to_date("rental_date").alias("day")).agg(F.count("*").alias("n"))
    since = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    listed = days.withColumn("since", since).select("customer_id", F.explode(F.array(
        F.struct(F.col("since").alias("gap"), F.lit(1).cast("long").alias("times")),
        F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).alias("times")))).alias("g"))
    counted = (listed.where("g.gap is not null and g.times > 0").groupBy("customer_id", F.col("g.gap").alias("gap"))
               .agg(F.sum("g.times").alias("times")))
    renter = Window.partitionBy("customer_id")
    ranked = counted.withColumns({"reached": F.sum("times").over(renter.orderBy("gap")), "gaps": F.sum("times").over(renter)})
    return ranked.groupBy("customer_id").agg(
        F.sum("times").alias("gaps"), F.min("gap").alias("min_days"),
        F.percentile("gap", F.lit(0.5), F.col("times")).alias("median_days"),
        (F.sum(F.col("gap") * F.col("times")) / F.sum("times")).alias("mean_days"),
        F.min(F.when(10 * F.col("reached") >= 9 * F.col("gaps"), F.col("gap"))).alias("p90_days"),
        F.max("gap").alias("max_days"))


def renter_rental_gaps(spark: SparkSession, root: str) -> DataFrame:
    return rental_gaps(read_table(spark, root, "rental"))
