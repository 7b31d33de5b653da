"""The co-star graph of actors, and film similarity by shared cast.

Nodes are the distinct ``actor_id`` values of ``film_actor`` (whether or not
the actor table has them); two actors are co-stars when they link to the same
film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.operators.graph import bipartite_components, bipartite_hops, core_numbers, hub_pagerank, neighbour_pairs
from lakeshelf.sources.tables import Tables


def costar_components(film_actor: DataFrame) -> DataFrame:
    return bipartite_components(film_actor, "actor_id", "film_id").withColumnRenamed("component", "component_id")


def actor_costar_components(spark: SparkSession, root: str) -> DataFrame:
    return costar_components(Tables(spark, root).film_actor)


def costar_distance(film_actor: DataFrame, source: int = 1) -> DataFrame:
    return bipartite_hops(film_actor, "actor_id", "film_id", source)


def actor_costar_distance(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    return costar_distance(Tables(spark, root).film_actor, source)


def costar_pagerank(film_actor: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of the actors that appear in ``film_actor``; those who share a film are neighbours."""
    return hub_pagerank(film_actor, "actor_id", "film_id", damping)


def actor_costar_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return costar_pagerank(Tables(spark, root).film_actor)


def costar_core_numbers(film_actor: DataFrame) -> DataFrame:
    """How deep each actor sits in the co-star graph: ``core`` is the greatest k for which the
    actor belongs to a circle where everyone has at least k co-stars; 0 without co-stars."""
    members, pairs = neighbour_pairs(film_actor, "actor_id", "film_id")
    return core_numbers(members.select(F.col("src").alias("id")), pairs).select(
        F.col("id").alias("actor_id"), F.col("core").cast("int").alias("core"))


def actor_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return costar_core_numbers(Tables(spark, root).film_actor)


def cast_similarity(film_actor: DataFrame, k: int = 5) -> DataFrame:
    """For each film, the ``k`` films with the greatest Jaccard overlap of
    distinct cast (> 0), ties to the smaller film id.

    Listing every pair of films through each shared actor costs the square of
    an actor's film count, which explodes for very popular actors. Instead:

    * films with equal casts are compared as one, under their smallest film id;
    * each cast is put in order from its rarest actor to its most popular one,
      and cut into its tails: all actors from the first on, from the second on,
      and so on. Two casts meet at their first common actor, and what they share
      lies in the tails that start there;
    * casts with the same tail share equally many actors of it with any other
      cast, so the smaller ones are more similar to it. For each tail the
      ``k + 1`` smallest casts are kept, and all others are beaten by these. The
      tails of popular actors are short and few, so their lists are too.

    The answer is exact. A cast of n actors takes room for n^2 / 2 of them.
    """
    links = film_actor.select("film_id", "actor_id").distinct()
    popularity = links.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    films = (links.join(popularity, "actor_id").groupBy("film_id")
             .agg(F.array_sort(F.collect_list(F.struct("films", "actor_id"))).getField("actor_id").alias("cast")))

    by_id = Window.partitionBy("cast").orderBy("film_id")
    casts = (films.withColumn("pos", F.row_number().over(by_id)).where(F.col("pos") <= k + 1)
             .groupBy("cast").agg(F.array_sort(F.collect_list("film_id")).alias("members"))
             .select("cast", "members", F.col("members")[0].alias("first"), F.size("cast").alias("size")))

    tails = (casts.select("first", "size", "cast", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("start"))
             .select("first", "size", F.expr("slice(cast, start, size)").alias("tail")))
    smallest = Window.partitionBy("tail").orderBy("size", "first")
    lists = tails.withColumn("pos", F.row_number().over(smallest)).where(F.col("pos") <= k + 1)

    # Pairs that meet at a later common actor as well show a smaller overlap there.
    inter = F.size(F.array_intersect("tf", "tg"))
    best = Window.partitionBy("f").orderBy(F.col("jaccard").desc(), F.col("g").asc())
    pairs = (tails.select(F.col("tail")[0].alias("actor_id"), F.col("first").alias("f"), F.col("size").alias("sf"), F.col("tail").alias("tf"))
             .join(lists.select(F.col("tail")[0].alias("actor_id"), F.col("first").alias("g"), F.col("size").alias("sg"),
                                F.col("tail").alias("tg")), "actor_id")
             .select("f", "g", "sf", "sg", inter.alias("inter"))
             .select("f", "g", (F.col("inter") / (F.col("sf") + F.col("sg") - F.col("inter"))).alias("jaccard"))
             .groupBy("f", "g").agg(F.max("jaccard").alias("jaccard"))
             .withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k + 1))

    # The k + 1 best films for each cast; a film itself may be one of them.
    found = (pairs.join(casts.select(F.col("first").alias("g"), F.explode("members").alias("similar_film_id")), "g")
             .groupBy(F.col("f").alias("first"))
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("jaccard")).alias("distance"), "similar_film_id"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["similar_film_id"] != F.col("film_id")), 1, k)
    return (films.join(casts.select("cast", "first"), "cast").join(found, "first")
            .select("film_id", F.posexplode(others).alias("pos", "other"))
            .select("film_id", F.col("other.similar_film_id").alias("similar_film_id"),
                    (-F.col("other.distance")).alias("jaccard"), (F.col("pos") + 1).alias("rank")))


def similar_films_by_cast(spark: SparkSession, root: str) -> DataFrame:
    return cast_similarity(Tables(spark, root).film_actor)


SIMILAR_FILMS_BY_CAST_SQL = """
WITH c AS (SELECT DISTINCT film_id, actor_id FROM film_actor),
s AS (SELECT film_id, count(*) AS size FROM c GROUP BY 1),
p AS (SELECT a.film_id AS f, b.film_id AS g, count(*) AS inter FROM c a JOIN c b
      ON a.actor_id = b.actor_id AND a.film_id <> b.film_id GROUP BY 1, 2),
j AS (SELECT f, g, inter / (sf.size + sg.size - inter) AS jaccard FROM p
      JOIN s sf ON sf.film_id = f JOIN s sg ON sg.film_id = g)
SELECT f AS film_id, g AS similar_film_id, jaccard, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY f ORDER BY jaccard DESC, g) AS rk FROM j) WHERE rk <= 5
"""

ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM film_actor a JOIN film_actor b USING (film_id)),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst)
SELECT src AS actor_id, min(dst) AS component_id FROM reach GROUP BY src
"""

ACTOR_COSTAR_DISTANCE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM film_actor a JOIN film_actor b USING (film_id)
  WHERE a.actor_id <> b.actor_id),
bfs(actor_id, d) AS (SELECT CAST(1 AS BIGINT), 0 UNION
                     SELECT e.dst, b.d + 1 FROM bfs b JOIN e ON e.src = b.actor_id WHERE b.d < 64)
SELECT actor_id, CAST(min(d) AS INTEGER) AS distance FROM bfs GROUP BY actor_id
"""
