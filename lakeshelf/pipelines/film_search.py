"""A word index over film titles and descriptions, for searching the catalogue by any words.

The index holds a row per word and film with the word's weight there: rare words weigh more,
and repeats count less the longer the text is. It is stored in order of the words, so a
search reads only the stretches of the files that hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import write_parquet
from lakeshelf.sources.tables import Tables

# Runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How fast repeats of a word lose worth, and how much of that depends on the text's length.
REPEATS, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, repeats included; accents and endings stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_weights(film: DataFrame) -> DataFrame:
    """``(word, film_id, occurrences, weight)``, one row per word and film that has it.

    A NULL description is empty. Films without words have no rows, but count as films."""
    texts = film.select("film_id", words_of(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))).alias("words"))
    totals = texts.agg(F.count("*").alias("films"), F.avg(F.size("words")).alias("mean_size"))
    found = (texts.select("film_id", F.size("words").alias("size"), F.explode("words").alias("word"))
             .groupBy("word", "film_id", "size").agg(F.count("*").alias("occurrences")))
    films_with = found.groupBy("word").agg(F.count("*").alias("films_with"))
    rarity = F.log(1 + (F.col("films") - F.col("films_with") + 0.5) / (F.col("films_with") + 0.5))
    damping = REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.col("mean_size"))
    return (found.join(films_with, "word").join(F.broadcast(totals))  # one row
            .select("word", "film_id", "occurrences",
                    (rarity * (REPEATS + 1) * F.col("occurrences") / (F.col("occurrences") + damping)).alias("weight")))


def write_index(film: DataFrame, path: str) -> None:
    """Store the index in order of its words; a frequent word may fill several files."""
    write_parquet(word_weights(film).orderBy("word", "film_id"), path)


def search(spark: SparkSession, path: str, text: str, k: int = 10) -> DataFrame:
    """``(film_id, score)`` of the ``k`` films that fit the words of ``text`` best, the best first."""
    wanted = spark.range(1).select(words_of(F.lit(text))).first()[0]
    return (spark.read.parquet(path).where(F.col("word").isin(wanted)).groupBy("film_id").agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), "film_id").limit(k))


def film_search_index(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_folder(spark, "films") + "/words"
    write_index(Tables(spark, root).film, path)
    return spark.read.parquet(path)


FILM_SEARCH_INDEX_SQL = """
WITH texts AS (
  SELECT film_id, regexp_extract_all(lower(title || ' ' || coalesce(description, '')), '[\\p{L}\\p{M}\\p{Nd}]+') AS words FROM film),
totals AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts),
found AS (SELECT word, film_id, size, count(*) AS occurrences
          FROM (SELECT film_id, len(words) AS size, unnest(words) AS word FROM texts) GROUP BY ALL),
spread AS (SELECT word, count(*) AS f FROM found GROUP BY word)
SELECT word, film_id, occurrences,
       ln(1 + (n - f + 0.5) / (f + 0.5)) * 2.2 * occurrences / (occurrences + 0.3 + 0.9 * size / mean) AS weight
FROM found JOIN spread USING (word), totals
"""
