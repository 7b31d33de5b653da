"""Catalogue reports: categories, films and actors.

These are the store's classic catalogue questions. Groups are keyed by
display text (category name, actor name) exactly as stored, so namesakes
merge; the ``*_strict_names`` variants make a name with a NULL part NULL.
Each report is a function of DataFrames plus a runner over a lake root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.names import display_name
from lakeshelf.operators.joins import film_categories
from lakeshelf.operators.ranking import dense_rank_values, top_dense_ranks
from lakeshelf.sources.tables import Tables


# ---------------------------------------------------------------- films per category

def count_films_per_category(category: DataFrame, film_category: DataFrame,
                             film: DataFrame | None = None) -> DataFrame:
    """Links per category name, largest first. With ``film`` given, only links
    to existing films count; without it, every link to an existing category."""
    links = film_category.select("film_id", "category_id")
    if film is not None:
        links = links.join(film.select("film_id"), "film_id", "left_semi")
    counted = film_categories(links, category)
    return (counted.groupBy("category").agg(F.count(F.lit(1)).alias("film_cnt"))
            .select("film_cnt", "category")
            .orderBy(F.col("film_cnt").desc(), F.col("category").asc()))


def films_per_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return count_films_per_category(t.category, t.film_category, t.film)


def films_per_category_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return count_films_per_category(t.category, t.film_category)


# ---------------------------------------------------------------- actor durations

def actor_durations(film: DataFrame, film_actor: DataFrame, actor: DataFrame,
                    strict_names: bool = False) -> DataFrame:
    """Summed nominal rental duration of each actor name's films.

    Links need an existing actor and film; namesakes merge and a film shared
    by two namesakes counts twice."""
    names = actor.select("actor_id", display_name("first_name", "last_name", strict_names).alias("actor_name"))
    links = film_actor.select("actor_id", "film_id").join(names, "actor_id")
    durations = film.select("film_id", "rental_duration")
    return (links.join(durations, "film_id").groupBy("actor_name")
            .agg(F.sum("rental_duration").cast("bigint").alias("rental_duration")))


def last_actor_names(durations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` greatest actor names (binary order, descending; NULL last)."""
    return durations.orderBy(F.col("actor_name").desc_nulls_last()).limit(k)


def actor_rental_duration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return last_actor_names(actor_durations(t.film, t.film_actor, t.actor))


def actor_rental_duration_strict_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return last_actor_names(actor_durations(t.film, t.film_actor, t.actor, strict_names=True))


def top_actors_by_rental_duration(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    d = actor_durations(t.film, t.film_actor, t.actor)
    return d.orderBy(F.col("rental_duration").desc_nulls_last(), F.col("actor_name").asc()).limit(k)


# ---------------------------------------------------------------- category cost

def category_costs(category: DataFrame, film_category: DataFrame, film: DataFrame) -> DataFrame:
    """Exact decimal sum of ``rental_rate * rental_duration`` per category name
    over its linked, existing films (decimal(25,2))."""
    films = film.select("film_id", (F.col("rental_rate") * F.col("rental_duration")).alias("cost"))
    links = film_categories(film_category, category)
    return (links.join(films, "film_id").groupBy("category")
            .agg(F.sum("cost").cast("decimal(25,2)").alias("cost")))


def costliest_category(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    t = Tables(spark, root)
    costs = category_costs(t.category, t.film_category, t.film)
    return costs.orderBy(F.col("cost").desc_nulls_first(), F.col("category").asc()).limit(k)


def category_cost_rank(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    costs = category_costs(t.category, t.film_category, t.film)
    return dense_rank_values(costs, "cost", descending=True, nulls_first=True).select("category", "cost", "rank")


# ---------------------------------------------------------------- films without copies

def titles_without_copies(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles (as stored, repeats kept) of films with no inventory row."""
    return (film.select("film_id", "title").join(inventory.select("film_id"), "film_id", "left_anti")
            .select(F.col("title").alias("film_title")))


def films_not_in_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return titles_without_copies(t.film, t.inventory)


# ---------------------------------------------------------------- actors in one category

def actors_in_category(category: DataFrame, film_category: DataFrame, film: DataFrame,
                       film_actor: DataFrame, actor: DataFrame, category_name: str = "Children",
                       n: int = 3, strict_names: bool = False) -> DataFrame:
    """Actor names in the top ``n`` dense ranks by distinct films in the
    category named exactly ``category_name``."""
    cats = category.where(F.col("name") == F.lit(category_name)).select("category_id")
    films = (film_category.select("film_id", "category_id").join(cats, "category_id", "left_semi")
             .join(film.select("film_id"), "film_id", "left_semi").select("film_id"))
    names = actor.select("actor_id", display_name("first_name", "last_name", strict_names).alias("actor_name"))
    cast = film_actor.select("actor_id", "film_id").join(films, "film_id", "left_semi").join(names, "actor_id")
    counts = cast.groupBy("actor_name").agg(F.count_distinct("film_id").alias("films"))
    return top_dense_ranks(counts, "films", n, descending=True).select("actor_name")


def top_actors_in_category(spark: SparkSession, root: str, category_name: str = "Children",
                           n: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return actors_in_category(t.category, t.film_category, t.film, t.film_actor, t.actor, category_name, n)


def top_actors_in_category_strict_names(spark: SparkSession, root: str, category_name: str = "Children",
                                        n: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return actors_in_category(t.category, t.film_category, t.film, t.film_actor, t.actor, category_name, n,
                              strict_names=True)


# ---------------------------------------------------------------- namesakes

def shared_actor_names(actor: DataFrame) -> DataFrame:
    """Display names held by two or more actors, with their ids ascending."""
    named = actor.select("actor_id", display_name("first_name", "last_name").alias("actor_name"))
    return (named.groupBy("actor_name")
            .agg(F.count(F.lit(1)).alias("actors"), F.array_sort(F.collect_list("actor_id")).alias("actor_ids"))
            .where(F.col("actors") > 1))


def actor_namesakes(spark: SparkSession, root: str) -> DataFrame:
    return shared_actor_names(Tables(spark, root).actor)


ACTOR_NAMESAKES_SQL = """
SELECT concat(first_name, ' ', last_name) AS actor_name, count(*) AS actors,
       list_sort(list(actor_id)) AS actor_ids
FROM actor GROUP BY 1 HAVING count(*) > 1
"""


# ---------------------------------------------------------------- completeness

def film_completeness(film: DataFrame, film_category: DataFrame, category: DataFrame,
                      film_actor: DataFrame, actor: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films lacking a category link, a cast link or a copy, with three flags."""
    with_cat = (film_category.select("film_id", "category_id")
                .join(category.select("category_id"), "category_id", "left_semi")
                .select("film_id").distinct().withColumn("has_category", F.lit(True)))
    with_actor = (film_actor.select("film_id", "actor_id")
                  .join(actor.select("actor_id"), "actor_id", "left_semi")
                  .select("film_id").distinct().withColumn("has_actor", F.lit(True)))
    with_copy = inventory.select("film_id").distinct().withColumn("has_copy", F.lit(True))
    flags = (film.select("film_id", "title")
             .join(with_cat, "film_id", "left").join(with_actor, "film_id", "left")
             .join(with_copy, "film_id", "left"))
    flags = flags.select("film_id", "title",
                         *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                           for c in ("has_category", "has_actor", "has_copy")])
    return flags.where(~(F.col("has_category") & F.col("has_actor") & F.col("has_copy")))


def catalogue_completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_completeness(t.film, t.film_category, t.category, t.film_actor, t.actor, t.inventory)


CATALOGUE_COMPLETENESS_AUDIT_SQL = """
SELECT * FROM (
  SELECT f.film_id, f.title,
    EXISTS (SELECT 1 FROM film_category fc JOIN category c ON c.category_id = fc.category_id
            WHERE fc.film_id = f.film_id) AS has_category,
    EXISTS (SELECT 1 FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id
            WHERE fa.film_id = f.film_id) AS has_actor,
    EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id) AS has_copy
  FROM film f) t
WHERE NOT (has_category AND has_actor AND has_copy)
"""
