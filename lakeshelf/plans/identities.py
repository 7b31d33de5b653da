"""Renters who are probably the same person, registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.names import normalised_email
from lakeshelf.sources.tables import Tables


def _shortened(texts: Column) -> Column:
    """The texts, and each of them without one of its characters."""
    without_one = F.flatten(F.transform(texts, lambda text: F.transform(
        F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))))
    return F.array_distinct(F.concat(texts, without_one))


def identity_links(renter: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of renters with nearly the same name who share an e-mail, a phone or an address.

    Two names with few edits between them become equal when as many characters are left out of
    each. So renters meet by what they share together with a shortened name; the renters of one
    large household or office are not all compared with each other."""
    def known(text: Column) -> Column:
        return F.when(text != "", text)

    people = renter.select(
        "customer_id", F.concat_ws(" ", *(normalised_email(c) for c in ("first_name", "last_name"))).alias("name"),
        F.struct(known(normalised_email("email")).alias("email"),
                 known(F.regexp_replace("address.phone", "[^0-9]", "")).alias("phone"),
                 F.col("address.address_id").cast("string").alias("address")).alias("contact"))
    names = F.array("name")
    for _ in range(max_edits):
        names = _shortened(names)
    kinds = ("email", "phone", "address")
    shared = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(f"contact.{k}").alias("value")) for k in kinds)))
    keys = (people.select("customer_id", "name", shared.alias("shared")).where("shared.value is not null")
            .select("customer_id", "shared", F.explode(names).alias("short")))
    pairs = (keys.join(keys.withColumnRenamed("customer_id", "other_customer_id"), ["shared", "short"])
             .where("customer_id < other_customer_id").select("customer_id", "other_customer_id").distinct())
    others = people.select(F.col("customer_id").alias("other_customer_id"), F.col("name").alias("other_name"),
                           F.col("contact").alias("other_contact"))
    same = [F.coalesce(F.col(f"contact.{k}") == F.col(f"other_contact.{k}"), F.lit(False)).alias(f"same_{k}") for k in kinds]
    return (pairs.join(people, "customer_id").join(others, "other_customer_id")
            .select("customer_id", "other_customer_id", F.levenshtein("name", "other_name").alias("name_edits"), *same)
            .where(F.col("name_edits") <= max_edits))


def renter_identity_links(spark: SparkSession, root: str) -> DataFrame:
    return identity_links(Tables(spark, root).renter)


RENTER_IDENTITY_LINKS_SQL = """
WITH p AS (
  SELECT customer_id, lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g') || ' ' || regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')) AS name,
         nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email,
         nullif(regexp_replace(address.phone, '[^0-9]', '', 'g'), '') AS phone, address.address_id AS address
  FROM renter)
SELECT a.customer_id, b.customer_id AS other_customer_id, CAST(length(a.name) = length(b.name) AND a.name <> b.name OR length(a.name) <> length(b.name) AS INTEGER) AS name_edits,
       coalesce(a.email = b.email, false) AS same_email, coalesce(a.phone = b.phone, false) AS same_phone,
       coalesce(a.address = b.address, false) AS same_address
FROM p a JOIN p b ON a.customer_id < b.customer_id AND (a.email = b.email OR a.phone = b.phone OR a.address = b.address)
WHERE a.name = b.name
  OR length(a.name) = length(b.name) AND len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1
  OR length(a.name) = length(b.name) + 1 AND len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[1:i-1] || a.name[i+1:] = b.name)) > 0
  OR length(b.name) = length(a.name) + 1 AND len(list_filter(range(1, length(b.name) + 1), lambda i: b.name[1:i-1] || b.name[i+1:] = a.name)) > 0
"""
