"""Approximate rental statistics: sketches where exact answers cost a shuffle
of every distinct value.

* distinct renters use HyperLogLog sketches that merge map-side and grow with
  what they hold: a few bytes for the many films with a few renters in a month,
  4 KB at most. With a relative standard deviation of 2%, 95% of estimates stay
  within 5%;
* hour quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), rank error at most ``1/accuracy``;
* heavy films are found from per-film counts combined map-side -- the counts
  are exact, so every film above the support threshold is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import hours_between, month_key
from lakeshelf.operators.joins import copies_with_film, film_categories
from lakeshelf.sources.tables import Tables


def _rentals_with_film(rental: DataFrame, inventory: DataFrame, film: DataFrame, cols=()) -> DataFrame:
    return rental.select("inventory_id", *cols).join(copies_with_film(inventory, film), "inventory_id")


def film_month_renters(rental, inventory, film, rsd: float = 0.02) -> DataFrame:
    r = _rentals_with_film(rental, inventory, film, ["customer_id", "rental_date"])
    power = math.ceil(2 * math.log2(1.04 / rsd))
    return (r.groupBy("film_id", month_key("rental_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(power))).alias("renters")))


def approx_distinct_renters_per_film_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_month_renters(t.rental, t.inventory, t.film)


def category_hour_quantiles(rental, inventory, film, film_category, category, accuracy: int = 10_000) -> DataFrame:
    r = (_rentals_with_film(rental.where(F.col("return_date") >= F.col("rental_date")), inventory, film,
                            ["rental_date", "return_date"])
         .join(film_categories(film_category, category), "film_id")
         .select("category", hours_between("rental_date", "return_date").alias("hours")))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_rental_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_hour_quantiles(t.rental, t.inventory, t.film, t.film_category, t.category)


def heavy_films(rental, inventory, film, support: float = 0.002) -> DataFrame:
    """Films with at least ``support`` of all counted rentals.

    Per-film counts are combined map-side; the total is one aggregate over
    those counts."""
    per_film = (_rentals_with_film(rental, inventory, film).groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("rentals")))
    total = per_film.agg(F.sum("rentals")).first()[0] or 0
    return per_film.where(F.col("rentals") >= F.lit(total * support))


def approx_top_rented_films(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return heavy_films(t.rental, t.inventory, t.film)
