"""Exact copies of texts, found with a two-pass Bloom filter.

The first pass counts, for every bit of a filter, how often texts hash to it.
The second pass tests each row: a text with a bit that only it has hit can't
have a copy, so its row passes straight through. Only the other rows are
grouped by their SHA-256, which settles which are really equal.

The filter has a fixed largest size, so that it can be sent to every task. A
corpus that fills it sends more rows to the grouping; the result is the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import checkpoint_root

WHITE_SPACE = " \t\n\v\f\r"
BITS_PER_ROW = 16
LARGEST_FILTER_BITS = 1 << 26  # 8 MB


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _filter_bits(digest: Column, bits: int) -> list[Column]:
    """The two bits of the filter that a text hashes to."""
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) for seed in (1, 2)]


def _repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """One row with ``words``: the filter's bits that were hit more than once, as 64-bit words."""
    hit = (digests.select(F.explode(F.array(*_filter_bits(F.col("digest"), bits))).alias("bit"))
           .groupBy("bit").count().where("count > 1"))
    words = hit.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("value"))
    every = digests.sparkSession.range(bits // 64).withColumnRenamed("id", "word")
    return (every.join(words, "word", "left")
            .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("value", F.lit(0)).alias("value")))).alias("all"))
            .select(F.col("all.value").alias("words")))


def _groups(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows without a copy, rows that may have one, and a row per group of copies."""
    checkpoint_root(docs.sparkSession)
    # What explode() makes is computed once, however many filters and columns use it.
    digest = F.explode(F.array(F.sha2(without_white_space(F.col(text_column)), 256)))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"),
                       F.char_length(F.coalesce(text_column, F.lit(""))).alias("size"), F.col(id_column).alias("id"))
    bits = min(LARGEST_FILTER_BITS, 64 * max(1, docs.count() * BITS_PER_ROW // 64))
    repeated = _repeated_bits(rows.select("digest"), bits).checkpoint()
    tests = [F.getbit(F.element_at(repeated.scalar(), (F.floor(bit / 64) + 1).cast("int")), (bit % 64).cast("int")) == 1
             for bit in _filter_bits(F.col("digest"), bits)]
    tested = rows.withColumn("maybe", tests[0] & tests[1])
    maybe = tested.where("maybe").drop("maybe")
    order = F.struct(-F.col("size"), F.col("id").isNull(), F.col("id"))
    groups = (maybe.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
              .where("group_size > 1").select("digest", F.col("best.id").alias("keep_id"), "group_size").checkpoint())
    return tested.where("not maybe").drop("maybe"), maybe, groups


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, keep_id, group_size, kept, text_sha256)``, one row per input row.

    Texts are equal when they match after removing ASCII white space; NULL counts
    as empty. Of each group the longest original text stays, then the smallest id
    (NULL last). Rows that repeat the id that stays are all marked as kept. Other
    columns are not read."""
    alone, maybe, groups = _groups(docs.select(id_column, text_column), id_column, text_column)
    found = alone.select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")).unionByName(
        maybe.drop("row").join(groups, "digest", "left")
        .select("id", "digest", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")))
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies: one row of each group stays, with all
    its columns, chosen as in ``mark_copies``; repeated rows count as copies."""
    alone, maybe, groups = _groups(docs, id_column, text_column)
    joined = maybe.join(groups, "digest", "left")
    single = joined.where("group_size is null")
    chosen = joined.where(F.col("group_size").isNotNull() & F.col("id").eqNullSafe(F.col("keep_id")))
    one = chosen.groupBy("digest").agg(F.min_by("row", -F.col("size")).alias("row"))
    return alone.select("row").unionByName(single.select("row")).unionByName(one.select("row")).select("row.*")
