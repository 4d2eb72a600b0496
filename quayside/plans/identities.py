"""Finding the contact entries of an account that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import components


def merge_duplicate_contacts(entries: DataFrame) -> DataFrame:
    """One row per entry with ``person_id``, the smallest id of its person's entries, and their number.

    Two entries of an account match by the digits of their phone number, or by their email
    without outer spaces and in lower case; a person is whatever matches connect. Every
    entry is linked to the first one that shares its phone or email, never to all of them,
    so a number that thousands share costs thousands of links, not millions.
    """
    phone = F.regexp_replace("phone_number", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    marks = F.array(F.struct(F.lit("phone").alias("kind"), phone.alias("value")), F.struct(F.lit("email").alias("kind"), email.alias("value")))
    keys = entries.select("id", "account_id", F.inline(marks)).filter("value != ''")
    first = keys.groupBy("account_id", "kind", "value").agg(F.min("id").alias("b"), F.max("id").alias("_last")).filter("b != _last")
    links = keys.join(first, ["account_id", "kind", "value"]).select(F.col("id").alias("a"), "b")
    persons = components(links).withColumnRenamed("component", "person_id")
    found = entries.select("id", "account_id").join(persons, "id", "left").withColumn("person_id", F.coalesce("person_id", "id"))
    sizes = found.groupBy("person_id").agg(F.count("*").alias("num_entries"))
    return found.join(sizes, "person_id").select("id", "account_id", "person_id", "num_entries")
