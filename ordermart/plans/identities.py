"""Merge customer ids that share a normalized e-mail address into identities.

Each address links its customers to the smallest customer id that used it, and
the connected components of these links are the identities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import strip_unicode_space
from ordermart.operators.components import connected_components


def normalize_email(c: Column) -> Column:
    """Without white space around it, lower-cased, with any ``+suffix`` removed from the local part."""
    e = F.lower(strip_unicode_space(c))
    return F.regexp_replace(e, r"^([^@+]*)\+[^@]*@", "$1@")


def customer_email_edges(docs: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) pairs with both sides non-null."""
    return (docs.select(F.col("customer.id").alias("customer_id"),
                        normalize_email(F.col("customer.email")).alias("email"))
            .where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
            .distinct())


def merge_identities(docs: DataFrame) -> DataFrame:
    """One row per non-null customer id: its identity (smallest linked id) and group size."""
    edges = customer_email_edges(docs).checkpoint(eager=True)
    first = edges.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    components = connected_components(edges.join(first, "email"), "customer_id", "first_id")
    customers = docs.select(F.col("customer.id").alias("node")).where(F.col("node").isNotNull()).distinct()
    labels = customers.join(components, "node", "left").select(
        F.col("node").alias("customer_id"), F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_customers"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("identity_id"),
                    F.col("n_customers").cast("bigint").alias("n_customers")))
