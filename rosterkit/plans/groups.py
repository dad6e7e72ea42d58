"""Grouping members that are linked through shared emails or postal addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import strip_space
from rosterkit.operators.graph import component_sizes, connected_components, link_by_key
from rosterkit.plans.reports import member_emails
from rosterkit.sources.extracts import Extracts

# The export's stand-in for "no email"; it links nobody.
PLACEHOLDER_EMAILS = ("none@no-email.invalid",)


def _groups(nodes: DataFrame, edges: DataFrame, id_name: str, size_name: str) -> DataFrame:
    labels = component_sizes(connected_components(nodes, edges))
    return labels.select(
        F.col("id").alias("member_id"), F.col("component").alias(id_name), F.col("size").alias(size_name)
    )


def member_identity_groups(spark: SparkSession, folder: str,
                           ignore: tuple[str, ...] = PLACEHOLDER_EMAILS) -> DataFrame:
    """Members linked, directly or through others, by a shared email address.

    Emails are compared lower-cased (not trimmed) across contacts and jobs,
    opt-outs ignored; addresses in ``ignore`` link nobody.
    """
    ex = Extracts.of(spark, folder)
    pairs = member_emails(ex["member_contacts"]).unionByName(member_emails(ex["member_jobs"]))
    if ignore:
        pairs = pairs.where(~F.col("email").isin(*[e.lower() for e in ignore]))
    nodes = (
        ex["member_contacts"].select(F.col("member_id").alias("id"))
        .unionByName(ex["member_jobs"].select(F.col("member_id").alias("id")))
        .where(F.col("id").isNotNull())
    )
    return _groups(nodes, link_by_key(pairs, "email"), "group_id", "group_size")


def address_key(addresses: DataFrame) -> DataFrame:
    """``(member_id, key)``: normalised street line plus the first five ZIP characters."""
    street = F.lower(F.regexp_replace(strip_space("address_line_1"), r"\s+", " "))
    zip5 = F.substring(strip_space("zip_code"), 1, 5)
    return addresses.select(
        "member_id",
        F.when(F.col("address_line_1").isNotNull() & F.col("zip_code").isNotNull(),
               F.concat_ws("|", street, zip5)).alias("key"),
    )


def household_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Members linked, directly or through others, by any shared postal address."""
    addresses = Extracts.of(spark, folder)["member_addresses"]
    nodes = addresses.select(F.col("member_id").alias("id")).where(F.col("id").isNotNull())
    edges = link_by_key(address_key(addresses), "key")
    return _groups(nodes, edges, "household_id", "household_size")
