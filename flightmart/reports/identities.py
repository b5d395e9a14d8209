"""Identity resolution for traveler accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.text import normalize_email, normalize_phone
from flightmart.model.source import BOOKINGS, TRAVELERS
from flightmart.operators.components import connected_components
from flightmart.operators.joins import aggregate_isolated
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source


def identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked transitively by shared emails or phones, and sum each group's spend.

    Reads the source tables. Returns one row per traveler; ``group_id`` is the lowest ``client_id``
    in the group.
    """
    inputs = Source(spark, source)
    travelers = inputs.read(TRAVELERS)
    components = connected_components(_build_shared_contact_edges(travelers)).toDF(
        "client_id", "component"
    )
    spend = (
        inputs.read(BOOKINGS).groupBy("client_id").agg(F.sum("amount").alias("amount"))
    )
    members = materialize(
        travelers.join(spend, "client_id", "left")
        .join(components, "client_id", "left")
        .select(
            "client_id", coalesce("component", "client_id").alias("component"), "amount"
        )
    )
    groups = aggregate_isolated(
        members,
        ["component"],
        F.min("client_id").alias("group_id"),
        count("*").alias("group_size"),
        sum_or_zero("amount").alias("group_amount"),
    )
    return members.join(groups, "component").drop("component", "amount")


def _build_shared_contact_edges(travelers: DataFrame) -> DataFrame:
    """For each shared contact, link its accounts to the one with the lowest ``client_id``.

    This yields one edge per account rather than one per pair. Emails contain an ``@`` and phone
    numbers only digits, so they can share a column without collisions.
    """
    normalized_contacts = array(
        normalize_email(col("email")), normalize_phone(col("phone"))
    )
    contacts = travelers.select(
        col("client_id").alias("a"), explode(normalized_contacts).alias("contact")
    )
    contacts = materialize(contacts.filter(col("contact").isNotNull()))
    contact_stats = aggregate_isolated(
        contacts, ["contact"], F.min("a").alias("b"), count("*").alias("n")
    )
    return contacts.join(contact_stats.filter(col("n") > 1), "contact").select("a", "b")
