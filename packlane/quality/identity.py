"""Identity resolution for customers with multiple accounts, which deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.functions.text import normalize_text
from packlane.operators.components import connected_components
from packlane.operators.joins import lookup_join


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by shared emails or phone numbers.

    Each customer gets a ``group_id``, the smallest customer id in its group, and a ``group_size``.
    """
    customers = customers.filter("customer_id IS NOT NULL")
    components = connected_components(_build_contact_edges(customers)).toDF(
        "customer_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = lookup_join(components, sizes, "group_id").unionByName(
        sizes.withColumn("customer_id", F.col("group_id"))
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the smallest customer id per shared contact (at most two edges)."""
    email = normalize_text(F.col("email"))
    phone = F.col("phone")
    # Emails contain '@' and phone numbers don't, so the two never collide as join keys.
    valid_contacts = F.array(
        F.when(email.contains("@"), email), F.when(phone > 0, phone.cast("string"))
    )
    contacts = customers.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    )
    contacts = contacts.filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return lookup_join(contacts, shared_contacts, "contact").select(
        "customer_id", "first_holder"
    )
