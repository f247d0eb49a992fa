"""Queries over the API key registry, sign-ups and API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.jobs import registry
from courtledger.operators.keyed import anti_join
from courtledger.plans.sandbox import Sandbox
from courtledger.sources.dataset import load
from courtledger.stats import traffic
from courtledger.streaming import service
from courtledger.streaming.summaries import figures


def new_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign-up emails that are not yet registered."""
    return registry.find_unregistered_emails(
        load(spark, data_dir, "signups"), load(spark, data_dir, "api_keys")
    )


def register_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue a secret API key to each new email and return a response for every sign-up."""
    sandbox = Sandbox(spark, data_dir).store("api_keys")
    return registry.register_emails(sandbox.load("signups"), sandbox.warehouse)


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged call's API key is registered, and drop the key itself."""
    return traffic.with_validity(*_load_calls_and_keys(spark, data_dir)).drop("api_key")


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries that are malformed, unused or violate the one-key-per-email rule."""
    calls, api_keys = _load_calls_and_keys(spark, data_dir)
    return traffic.registry_issues(api_keys, calls)


def api_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each registered key's daily traffic by route and IP address."""
    return traffic.daily_usage(*_load_calls_and_keys(spark, data_dir))


def key_guessing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that tried 20 unregistered keys within 10 minutes."""
    return traffic.detect_key_guessing(*_load_calls_and_keys(spark, data_dir))


def heavy_api_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the API keys that account for at least 0.1% of all traffic."""
    return traffic.heavy_hitter_keys(load(spark, data_dir, "api_calls"))


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys and IPs per day and trailing week from stored daily sketches."""
    sandbox = Sandbox(spark, data_dir)
    registry.write_caller_sketches(sandbox.load("api_calls"), sandbox.warehouse)
    return traffic.distinct_callers(sandbox.warehouse.caller_sketches.read())


def stream_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sign-ups and return each newly registered email with its request count and key."""
    sandbox = Sandbox(spark, data_dir).store("api_keys")
    warehouse = sandbox.warehouse
    for source in sandbox.arrivals("signups", F.col("signup_id")):
        service.follow_signups(source, warehouse)
    new_keys = anti_join(
        warehouse.api_keys.read(), sandbox.load("api_keys"), ["key_id"]
    )
    request_counts = registry.count_requests_per_email(warehouse.signups.read())
    return request_counts.join(new_keys.select("email", "api_key"), "email")


def stream_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and return hourly counts of accepted and rejected calls."""
    sandbox = Sandbox(spark, data_dir).adopt("api_keys")
    for source in sandbox.arrivals("api_calls", F.col("call_id")):
        service.validate_calls(source, sandbox.warehouse)
    return figures(sandbox.warehouse.hourly_validation)


def stream_api_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and return each key's sessions, using a 30-minute inactivity gap."""
    sandbox = Sandbox(spark, data_dir)
    for source in sandbox.arrivals("api_calls", F.col("call_id")):
        service.follow_sessions(source, sandbox.warehouse)
    return figures(sandbox.warehouse.api_sessions)


def _load_calls_and_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "api_calls"), load(spark, data_dir, "api_keys")
