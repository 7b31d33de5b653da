"""Where film copies are missing, and where there are too many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import hours_between
from lakeshelf.sources.tables import Tables


def times_exhausted(inventory: DataFrame, rental: DataFrame, start: str = "2021-01-01 00:00:00",
                    end: str = "2022-01-01 00:00:00") -> DataFrame:
    """Per film and store, how often and how long all copies were out at once between
    ``start`` and ``end``.

    A copy that never came back is out until it is next rented. Returns before the rental
    are left out. Overlapping rentals of a copy take it out once."""
    first, last = (F.lit(stamp).cast("timestamp_ntz") for stamp in (start, end))
    copies = inventory.select("inventory_id", "film_id", "store_id").distinct()
    starts = (rental.where("return_date is null or return_date >= rental_date").groupBy("inventory_id", "rental_date")
              .agg(F.max("return_date").alias("back"), F.bool_or(F.col("return_date").isNull()).alias("open")))
    copy = Window.partitionBy("inventory_id").orderBy("rental_date")
    back = F.greatest("back", F.when(F.col("open"), F.coalesce(F.lead("rental_date").over(copy), last)))
    out = starts.withColumn("until", F.least(back, last)).withColumn("since", F.greatest("rental_date", first))
    # Of each rental, only the time after all earlier ones of the copy have ended.
    earlier = F.max("until").over(copy.rowsBetween(Window.unboundedPreceding, -1))
    out = out.withColumn("since", F.greatest("since", earlier)).where("since < until")
    steps = (out.join(copies, "inventory_id")
             .select("film_id", "store_id", F.explode(F.array(
                 F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
                 F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy("film_id", "store_id", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step"))
             .where("step <> 0"))
    shelf = Window.partitionBy("film_id", "store_id").orderBy("at")
    held = copies.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    spells = (steps.withColumns({"out": F.sum("step").over(shelf), "next": F.lead("at").over(shelf)})
              .join(held, ["film_id", "store_id"]).where("out = copies").groupBy("film_id", "store_id")
              .agg(F.count("*").alias("spells"), F.sum(hours_between("at", "next")).alias("hours")))
    return (held.join(spells, ["film_id", "store_id"], "left")
            .select("film_id", "store_id", "copies", F.coalesce("spells", F.lit(0)).cast("long").alias("spells"),
                    F.coalesce("hours", F.lit(0.0)).alias("hours")))


def film_copies_exhausted(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return times_exhausted(t.inventory, t.rental)


def copy_moves(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies to move between stores so that a film's copies follow its rentals.

    A store's fair share of a film's copies is rounded down; the copies left over go to the
    largest remainders, then to stores that have more copies already, then to the least
    store. Films without rentals stay where they are."""
    rented = rental.groupBy("inventory_id").agg(F.count("*").alias("rentals"))
    stores = (inventory.join(rented, "inventory_id", "left").groupBy("film_id", "store_id")
              .agg(F.count("*").alias("present"), F.coalesce(F.sum("rentals"), F.lit(0)).alias("demand")))
    film = Window.partitionBy("film_id")
    shares = (stores.withColumns({"all_copies": F.sum("present").over(film), "all_demand": F.sum("demand").over(film)})
              .where("all_demand > 0")
              .withColumns({"whole": F.expr("all_copies * demand div all_demand"),
                            "fraction": F.expr("all_copies * demand % all_demand")}))
    turn = F.row_number().over(film.orderBy(F.desc("fraction"), F.expr("present - whole").desc(), "store_id"))
    spare = F.col("all_copies") - F.sum("whole").over(film)
    surplus = (shares.withColumns({"turn": turn, "spare": spare})
               .withColumn("surplus", F.expr("present - whole - if(turn <= spare, 1, 0)")))

    def listed(rows: DataFrame, role: str) -> DataFrame:
        """One row per copy that a store gives or lacks, numbered within the film by store."""
        copies = rows.select("film_id", F.col("store_id").alias(role), F.explode(F.expr("sequence(1L, abs(surplus))")).alias("copy"))
        return copies.select("film_id", role, F.row_number().over(film.orderBy(role, "copy")).alias("number"))

    given, lacking = listed(surplus.where("surplus > 0"), "from_store_id"), listed(surplus.where("surplus < 0"), "to_store_id")
    return (given.join(lacking, ["film_id", "number"]).groupBy("film_id", "from_store_id", "to_store_id")
            .agg(F.count("*").alias("copies")))


def store_copy_rebalancing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return copy_moves(t.inventory, t.rental)
