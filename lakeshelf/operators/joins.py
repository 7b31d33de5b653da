"""Join chains of the rental schema, written so the large fact table is
aggregated before it meets the dimensions.

The rental table is the one that grows fastest. The chains below reduce it to
per-copy (or per-copy-and-key) counts with a partial (map-side) aggregation
first, so the join into inventory, film and the category bridge carries one
row per copy instead of one per rental. Hot copies and hot customers are
absorbed by the partial aggregation; the remaining joins are left to the
planner and adaptive execution (broadcast when small, sort-merge with skew
splitting otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def film_categories(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``(film_id, category)`` per link to an existing category; namesakes keep
    their own rows (grouping by ``category`` merges them)."""
    cat = category.select("category_id", F.col("name").alias("category"))
    return film_category.select("film_id", "category_id").join(cat, "category_id").drop("category_id")


def copies_with_film(inventory: DataFrame, film: DataFrame, film_cols: Sequence[str] = ()) -> DataFrame:
    """Inventory copies whose film exists, with chosen film columns."""
    films = film.select("film_id", *film_cols)
    return inventory.select("inventory_id", "film_id", "store_id").join(films, "film_id")


def rental_counts(rental: DataFrame, keys: Sequence[str | F.Column] = (), count_col: str = "rentals") -> DataFrame:
    """Rentals per ``inventory_id`` (plus extra keys), aggregated map-side."""
    return rental.groupBy("inventory_id", *keys).agg(F.count(F.lit(1)).alias(count_col))


def renter_cities(renter: DataFrame, city: DataFrame) -> DataFrame:
    """``(customer_id, city)`` for renters whose ``address.city_id`` names a city."""
    r = renter.select("customer_id", F.col("address.city_id").alias("city_id")).where(F.col("city_id").isNotNull())
    return r.join(city.select("city_id", "city"), "city_id").drop("city_id")
