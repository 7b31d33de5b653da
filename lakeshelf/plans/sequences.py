"""The orders in which many renters move between film categories."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.joins import copies_with_film, film_categories
from lakeshelf.session import checkpoint_root
from lakeshelf.sources.tables import Tables

# Customers with more rentals than this are looked at for visits that can't matter.
MANY_RENTALS = 1000
DAY = 86_400_000_000


def last_days_that_matter(visits: DataFrame, length: int) -> DataFrame:
    """``(customer_id, last_day)``: the day by whose end a customer has followed every pattern of
    up to ``length`` kinds that it will ever follow. Customers without such a day are left out.

    A day with all kinds that a customer ever has adds one name to any pattern of them."""
    days = (visits.groupBy("customer_id", F.floor(F.col("at") / DAY).alias("day")).agg(F.collect_set("kind").alias("kinds"))
            .groupBy("customer_id").agg(F.collect_list(F.struct("day", "kinds")).alias("days")))
    ever = F.size(F.array_distinct(F.flatten("days.kinds")))
    full = F.array_sort(F.filter("days", lambda d: F.size(d["kinds"]) == F.col("ever"))["day"])
    return (days.withColumn("ever", ever).select("customer_id", F.get(full, F.lit(length - 1)).alias("last_day"))
            .where("last_day is not null"))


def visit_lists(rental: DataFrame, copies: DataFrame, length: int) -> DataFrame:
    """One row per customer with the moments ``at`` of its visits in order and their ``kind``
    numbers: all that decide which patterns of up to ``length`` kinds it follows."""
    busy = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_RENTALS).select("customer_id")
    last = last_days_that_matter(rental.join(busy, "customer_id", "left_semi").join(copies, "inventory_id"), length).checkpoint()
    needed = (rental.join(last, "customer_id", "left")
              .where(F.col("last_day").isNull() | (F.floor(F.col("at") / DAY) <= F.col("last_day"))))
    visits = F.array_sort(F.collect_set(F.struct("at", "kind")))
    return (needed.join(copies, "inventory_id").groupBy("customer_id").agg(visits.alias("visits"))
            .select(F.col("visits.at").alias("at"), F.col("visits.kind").alias("kind")))


def next_visits(batch: pa.RecordBatch, kinds: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each kind the number of every customer's first visit of it, and the number of the
    next one after each visit's moment; the number of all visits stands for none."""
    at, kind = (batch[name].flatten().to_numpy() for name in ("at", "kind"))
    sizes = batch["at"].value_lengths().to_numpy()
    none, ends = len(at), np.cumsum(sizes)
    end = np.repeat(ends, sizes)
    # Visits at one moment have no order: the search begins at the customer's next moment.
    new = np.ones(none + 1, bool)
    new[1:none] = (at[1:] != at[:-1]) | (end[1:] != end[:-1])
    starts = np.flatnonzero(new)
    later = np.repeat(starts[1:], np.diff(starts))
    first, following = np.empty((kinds, len(sizes)), np.int32), np.full((kinds, none + 1), none, np.int32)
    for k in range(kinds):
        found = np.append(np.where(kind == k, np.arange(none), none), none)
        found = np.minimum.accumulate(found[::-1])[::-1]
        for numbers, begin, stop in ((first[k], ends - sizes, ends), (following[k], later, end)):
            numbers[:len(stop)] = np.where(found[begin] < stop, found[begin], none)
    return first, following, none


def count_followers(lists: DataFrame, patterns: list[tuple[int, ...]], kinds: int) -> dict[tuple[int, ...], int]:
    """How many customers follow each of the sorted ``patterns``. Always taking the earliest next
    visit finds a pattern wherever there is one."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renters = np.zeros(len(patterns), np.int64)
        for batch in batches:
            first, following, none = next_visits(batch, kinds)
            before, reached = (), []
            for n, pattern in enumerate(patterns):
                # What the pattern before begins with too has been followed already.
                del reached[len(commonprefix([before, pattern])):]
                for kind in pattern[len(reached):]:
                    visits = following[kind].take(reached[-1]) if reached else first[kind]
                    reached.append(visits[visits < none])
                renters[n] += len(reached[-1])
                before = pattern
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(patterns))), pa.array(renters)], ["pattern", "renters"])

    counts = lists.mapInArrow(count, "pattern long, renters long").groupBy("pattern").agg(F.sum("renters").alias("renters"))
    return {patterns[r["pattern"]]: r["renters"] for r in counts.collect()}


def category_sequences(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame,
                       min_share: float = 0.5) -> DataFrame:
    """Lists of two or more category names that at least ``min_share`` of all renters rented in
    that order, with other rentals between them or not; rentals at one moment have no order.

    Patterns grow by one name per round. Only those are counted of which every shorter part is
    frequent. What a renter has followed is found anew each round from its list of visits, so
    no renter's patterns are ever stored."""
    spark = rental.sparkSession
    checkpoint_root(spark)
    names = [r["name"] for r in category.select("name").distinct().orderBy("name").collect()]
    numbered = spark.createDataFrame(list(enumerate(names)), "kind int, category string")
    kinds = film_categories(film_category, category).distinct().join(numbered, "category").select("film_id", "kind")
    copies = copies_with_film(inventory, film).join(kinds, "film_id").select("inventory_id", "kind")
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "rental_date")
    rentals = (rental.select("inventory_id", "customer_id", moment.alias("at"))
               .where("customer_id is not null and at is not null"))

    longest, size, found = 8, 1, {}
    lists = visit_lists(rentals, copies, longest).checkpoint()
    renters = lists.count()
    patterns = [(k,) for k in range(len(names))]
    while patterns:
        if size > longest:
            longest *= 2
            lists = visit_lists(rentals, copies, longest).checkpoint()
        counts = count_followers(lists, patterns, len(names))
        frequent = {p: n for p, n in counts.items() if n >= max(1, min_share * renters)}
        if size > 1:
            found |= frequent
        size += 1
        last = sorted({p[-1] for p in frequent})
        patterns = sorted(p + (k,) for p in frequent for k in last
                          if all(p[:i] + p[i + 1:] + (k,) in frequent for i in range(len(p))))
    return spark.createDataFrame([([names[k] for k in p], n, n / renters) for p, n in found.items()],
                                 "pattern array<string>, renters bigint, share double")


def category_rental_sequences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_sequences(t.rental, t.inventory, t.film, t.film_category, t.category)
