"""Identity resolution: find the accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import email_key, phone_key
from tillhouse.operators.changes import get_row_images
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_skewed
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.shop import Shop


def link_accounts_by_contact(row_images: DataFrame) -> DataFrame:
    """Build edges between accounts that have ever used the same email or phone number.

    Each account is linked to the minimum ID with that contact, so the edge count grows linearly
    rather than quadratically with the number of accounts sharing it.
    """
    # Emails contain "@" and phone keys only digits, so they can share a column without collisions.
    contact = F.explode(
        F.array(email_key(F.col("cust_email")), phone_key(F.col("cust_phone")))
    )
    account_contacts = (
        row_images.select("customer_id", contact.alias("contact")).dropna().distinct()
    )
    id_ranges = account_contacts.groupBy("contact").agg(
        F.min("customer_id").alias("least_id"),
        F.max("customer_id").alias("greatest_id"),
    )
    shared_contacts = id_ranges.filter(F.col("least_id") != F.col("greatest_id"))
    return join_skewed(account_contacts, shared_contacts, "contact").select(
        "customer_id", "least_id"
    )


def cluster_accounts(feed: DataFrame) -> DataFrame:
    """Label each account with the minimum ID and the size of its connected component."""
    row_images = get_row_images(feed, "customer_id")
    components = find_connected_components(link_accounts_by_contact(row_images)).toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = union_by_name(
        join_skewed(components, cluster_sizes, "cluster_id"),
        cluster_sizes.withColumn("customer_id", F.col("cluster_id")),
    )
    accounts = row_images.select("customer_id").distinct()
    return accounts.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share an email or phone number, directly or transitively."""
    return cluster_accounts(Shop(spark, data_dir).sent(CUSTOMERS))
