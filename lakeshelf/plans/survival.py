"""How long rented copies stay out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.operators.joins import copies_with_film, film_categories
from lakeshelf.sources.tables import Tables

AS_OF = "2022-01-01 00:00:00"


def return_survival(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame,
                    as_of: str = AS_OF) -> DataFrame:
    """Per category and number of whole days, the chance that a copy stays out for longer.

    Copies still out at ``as_of`` are known to have stayed out that long, not when they come
    back. So each day's share of returns is taken of the rentals that lasted until then, open
    ones included, and the chance is the product of the shares that were not returned."""
    end = F.lit(as_of).cast("timestamp_ntz")
    returned = F.coalesce(F.col("return_date") <= end, F.lit(False))
    lasted = F.timestamp_diff("SECOND", "rental_date", F.when(returned, F.col("return_date")).otherwise(end))
    counts = (rental.where((F.col("rental_date") <= end) & F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True)))
              .groupBy("inventory_id", F.floor(lasted / 86400).cast("int").alias("days"))
              .agg(F.count(F.lit(1)).alias("ended"), F.count_if(returned).alias("returned")))
    names = film_categories(film_category, category).distinct()
    by_day = (counts.join(copies_with_film(inventory, film), "inventory_id").join(names, "film_id")
              .groupBy("category", "days").agg(F.sum("ended").alias("ended"), F.sum("returned").alias("returned")))
    from_here = Window.partitionBy("category").orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = Window.partitionBy("category").orderBy("days")
    return (by_day.withColumn("at_risk", F.sum("ended").over(from_here)).where("returned > 0")
            .select("category", "days", "at_risk", "returned",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(up_to_here).alias("still_out")))


def rental_return_survival(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return return_survival(t.rental, t.inventory, t.film, t.film_category, t.category)


RENTAL_RETURN_SURVIVAL_SQL = """
WITH spans AS (
  SELECT c.name AS category, r.rental_id, coalesce(return_date <= TIMESTAMP '2022-01-01', false) AS returned,
         CAST(floor(epoch(least(coalesce(return_date, TIMESTAMP '2022-01-01'), TIMESTAMP '2022-01-01') - rental_date) / 86400) AS INTEGER) AS days
  FROM rental r JOIN inventory USING (inventory_id) JOIN film f USING (film_id)
  JOIN (SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)) c ON c.film_id = f.film_id
  WHERE rental_date <= TIMESTAMP '2022-01-01' AND (return_date IS NULL OR return_date >= rental_date)),
steps AS (
  SELECT s.category, s.days, (SELECT count(*) FROM spans o WHERE o.category = s.category AND o.days >= s.days) AS at_risk,
         count(*) AS returned
  FROM spans s WHERE returned GROUP BY s.category, s.days)
SELECT *, exp(sum(ln(greatest(1 - returned / at_risk, 1e-300))) OVER (PARTITION BY category ORDER BY days)) AS still_out FROM steps
"""
