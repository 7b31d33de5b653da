"""Referential integrity of the rental schema, reported rather than enforced.

Each link is checked with one left join against the (unique) target keys;
``checked`` counts non-NULL references and ``dangling`` those that match no
target row. Loads are never stopped by this report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.sources.tables import Tables


def dangling_references(source: DataFrame, ref: str, target: DataFrame, key: str, relation: str) -> DataFrame:
    """One row ``(relation, checked, dangling)`` for references ``source.ref``
    to ``target.key``."""
    refs = source.select(F.col(ref).alias("ref")).where(F.col("ref").isNotNull())
    keys = target.select(F.col(key).alias("ref")).distinct().withColumn("hit", F.lit(True))
    joined = refs.join(keys, "ref", "left")
    return joined.agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("hit").isNull()).alias("dangling")) \
        .select(F.lit(relation).alias("relation"), "checked", "dangling")


def integrity_report(t: Tables) -> DataFrame:
    checks = [
        (t.film_category, "film_id", t.film, "film_id", "film_category.film_id"),
        (t.film_category, "category_id", t.category, "category_id", "film_category.category_id"),
        (t.film_actor, "film_id", t.film, "film_id", "film_actor.film_id"),
        (t.film_actor, "actor_id", t.actor, "actor_id", "film_actor.actor_id"),
        (t.inventory, "film_id", t.film, "film_id", "inventory.film_id"),
        (t.rental, "inventory_id", t.inventory, "inventory_id", "rental.inventory_id"),
        (t.rental, "customer_id", t.renter, "customer_id", "rental.customer_id"),
        (t.renter, "address.city_id", t.city, "city_id", "renter.address.city_id"),
    ]
    return reduce(DataFrame.unionByName, [dangling_references(*c) for c in checks])


def reference_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return integrity_report(Tables(spark, root))


REFERENCE_INTEGRITY_AUDIT_SQL = """
SELECT 'film_category.film_id' AS relation, count(*) AS checked,
       count(*) FILTER (WHERE f.film_id IS NULL) AS dangling
FROM film_category x LEFT JOIN film f ON f.film_id = x.film_id WHERE x.film_id IS NOT NULL
UNION ALL
SELECT 'film_category.category_id', count(*), count(*) FILTER (WHERE c.category_id IS NULL)
FROM film_category x LEFT JOIN category c ON c.category_id = x.category_id WHERE x.category_id IS NOT NULL
UNION ALL
SELECT 'film_actor.film_id', count(*), count(*) FILTER (WHERE f.film_id IS NULL)
FROM film_actor x LEFT JOIN film f ON f.film_id = x.film_id WHERE x.film_id IS NOT NULL
UNION ALL
SELECT 'film_actor.actor_id', count(*), count(*) FILTER (WHERE a.actor_id IS NULL)
FROM film_actor x LEFT JOIN actor a ON a.actor_id = x.actor_id WHERE x.actor_id IS NOT NULL
UNION ALL
SELECT 'inventory.film_id', count(*), count(*) FILTER (WHERE f.film_id IS NULL)
FROM inventory x LEFT JOIN film f ON f.film_id = x.film_id WHERE x.film_id IS NOT NULL
UNION ALL
SELECT 'rental.inventory_id', count(*), count(*) FILTER (WHERE i.inventory_id IS NULL)
FROM rental x LEFT JOIN inventory i ON i.inventory_id = x.inventory_id WHERE x.inventory_id IS NOT NULL
UNION ALL
SELECT 'rental.customer_id', count(*), count(*) FILTER (WHERE c.customer_id IS NULL)
FROM rental x LEFT JOIN renter c ON c.customer_id = x.customer_id WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'renter.address.city_id', count(*), count(*) FILTER (WHERE c.city_id IS NULL)
FROM renter x LEFT JOIN city c ON c.city_id = x.address.city_id WHERE x.address.city_id IS NOT NULL
"""
