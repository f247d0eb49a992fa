"""Issue API keys and maintain caller summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.keys import generate_api_key
from courtledger.operators.keyed import first_per_key
from courtledger.stats.traffic import daily_sketches
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.writes import get_max_id, upsert, with_new_ids
from courtledger.warehouse import Warehouse

# Sign-up response statuses.
CREATED = "created"
ALREADY_REGISTERED = "email already exists"
NO_EMAIL = "no email"


def find_unregistered_emails(
    signups: DataFrame, registry: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Return the distinct emails not in the registry. Matching is case- and whitespace-sensitive.

    If ``num_buckets`` gives the bucket count of a stored registry, the emails are repartitioned to
    match, so the join does not shuffle the registry.
    """
    emails = signups.select("email").dropna().distinct()
    if num_buckets:
        emails = emails.repartition(num_buckets, "email")
    # Avoid an anti-join: Spark would push it below the repartition and shuffle the registry.
    registered_emails = (
        registry.select("email").distinct().withColumn("is_known", F.lit(True))
    )
    return (
        emails.join(registered_emails, "email", "left")
        .filter("is_known IS NULL")
        .select("email")
    )


def issue_keys(signups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Register each new email with a secret API key and return the new entries as stored."""
    table = warehouse.api_keys
    new_emails = find_unregistered_emails(
        signups, table.read_beside(signups), table.buckets
    )
    entries = with_new_ids(
        new_emails, "key_id", ["email"], after=get_max_id(table, "key_id")
    )
    with ScratchDir(warehouse.spark) as scratch:
        # Materialize the keys before any shuffle: a retried stage would generate different ones.
        return table.append(
            scratch.pin(entries.withColumn("api_key", generate_api_key()))
        )


def register_emails(signups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Issue keys and return a status per sign-up. Only an email's first sign-up gets the key."""
    requests = signups.select("signup_id", "requested_at", "email").distinct()
    first_requests = first_per_key(
        requests.dropna(subset="email"), ["email"], ["requested_at", "signup_id"]
    )
    issued_keys = first_requests.join(issue_keys(signups, warehouse), "email").select(
        "signup_id", "api_key"
    )
    has_key = F.isnotnull("api_key")
    return requests.join(issued_keys, "signup_id", "left").select(
        "signup_id",
        F.when(has_key, CREATED)
        .when(F.isnull("email"), NO_EMAIL)
        .otherwise(ALREADY_REGISTERED)
        .alias("status"),
        F.when(has_key, F.col("email")).alias("email"),
        "api_key",
    )


def count_requests_per_email(signups: DataFrame) -> DataFrame:
    """Return the first request time and the number of distinct sign-ups for each email."""
    return signups.groupBy("email").agg(
        F.min("requested_at").alias("first_requested_at"),
        F.count_distinct("signup_id").alias("request_count"),
    )


def write_caller_sketches(calls: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the daily caller sketches. ``calls`` must be complete for every day it covers."""
    with ScratchDir(warehouse.spark) as scratch:
        upsert(
            warehouse.caller_sketches, scratch.pin(daily_sketches(calls)), ["call_day"]
        )
