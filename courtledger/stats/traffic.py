"""Analytics over the API key registry and call log of the statistics service.

Traffic can be heavily skewed towards one key or IP address, so calls are pre-aggregated into time
buckets before any window function is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import (
    MICROS_PER_MINUTE,
    period_index,
    utc_day,
    utc_hour,
)
from courtledger.functions.keys import is_well_formed_key
from courtledger.operators.keyed import first_per_key, join_lookup, with_min_as_of
from courtledger.operators.ordering import Ordering
from courtledger.schemas import API_CALLS
from courtledger.stats.quality import failed_checks
from courtledger.storage.scratch import pin

NIGHTLY_ROUTE = "/nightly"
ACCRUED_ROUTE = "/accrued"

SESSION_GAP = 30 * MICROS_PER_MINUTE
# 2**14 registers give a standard error below 1% in at most 16 KB.
SKETCH_BITS = 14


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Remove exact duplicates from the call log."""
    return calls.select(*API_CALLS).distinct()


def with_validity(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``is_valid``: whether the call's key exactly matches a registered key."""
    registered_keys = (
        registry.select("api_key")
        .dropna()
        .distinct()
        .withColumn("is_valid", F.lit(True))
    )
    return join_lookup(calls, registered_keys, ["api_key"]).fillna(False, "is_valid")


def with_validity_as_of(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the lowest ``key_id`` registered for the key as of the call time."""
    entries = registry.withColumnRenamed("issued_at", "since")
    joined_df = with_min_as_of(calls, entries, ["api_key"], "key_id", "called_at")
    return joined_df.withColumn("is_valid", F.isnotnull("key_id"))


def hourly_validation(validated_calls: DataFrame) -> DataFrame:
    """Count valid, invalid and missing-key calls per UTC hour and route."""
    return validated_calls.groupBy(
        utc_hour("called_at").alias("hour_start"), "route"
    ).agg(
        F.count_if("is_valid").alias("valid_calls"),
        F.expr("count_if(NOT is_valid AND api_key IS NOT NULL) AS invalid_calls"),
        F.expr("count_if(NOT is_valid AND api_key IS NULL) AS missing_key_calls"),
    )


def registry_issues(registry: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per registry entry and failed check. API keys are omitted from the output."""
    entries = registry.withColumns(
        {
            "plain_email": F.lower(F.trim("email")),
            "well_formed": is_well_formed_key("api_key"),
        }
    )
    entries_with_email = entries.dropna(subset="email")
    lookups = {
        "email": entries_with_email.groupBy("email").agg(
            F.count("*").alias("email_entries")
        ),
        "plain_email": entries_with_email.groupBy("plain_email").agg(
            F.count_distinct("email").alias("spellings")
        ),
        "api_key": (
            registry.groupBy("api_key")
            .agg(F.count("*").alias("key_entries"))
            .join(
                calls.groupBy("api_key").agg(F.count("*").alias("calls")),
                "api_key",
                "left",
            )
        ),
    }
    for join_key, lookup_df in lookups.items():
        entries = join_lookup(entries, lookup_df, [join_key])
    issues = {
        "no_email": "email IS NULL",
        "repeated_email": "email_entries > 1",
        "email_variant": "spellings > 1",
        "shared_key": "key_entries > 1",
        "bad_key": "NOT well_formed",
        "unused": "calls IS NULL",
    }
    return entries.select("key_id", F.explode(failed_checks(issues)).alias("issue"))


def daily_usage(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate traffic per registered key and UTC day; all other calls share a null ``key_id``."""
    key_owners = first_per_key(
        registry.dropna(subset="api_key"), ["api_key"], ["key_id"]
    )
    group_cols = ["call_day", "key_id", "email"]
    minute_filter = "FILTER (WHERE minute IS NOT NULL)"
    return (
        join_lookup(deduplicate_calls(calls), key_owners, ["api_key"])
        .withColumns(
            {
                "call_day": utc_day("called_at"),
                "minute": period_index("called_at", MICROS_PER_MINUTE),
            }
        )
        # Grouping sets produce per-minute rows (for call counts) and per-IP rows in a single pass.
        .groupingSets(
            [[*group_cols, "minute"], [*group_cols, "ip"]], *group_cols, "minute", "ip"
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("route") == NIGHTLY_ROUTE).alias("nightly_calls"),
            F.count_if(F.col("route") == ACCRUED_ROUTE).alias("accrued_calls"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(f"sum(calls) {minute_filter} AS calls"),
            F.expr(f"sum(nightly_calls) {minute_filter} AS nightly_calls"),
            F.expr(f"sum(accrued_calls) {minute_filter} AS accrued_calls"),
            F.count("ip").alias("ip_count"),
            F.expr(f"max(calls) {minute_filter} AS peak_minute_calls"),
        )
    )


def detect_key_guessing(
    calls: DataFrame, registry: DataFrame, min_keys: int = 20, window_minutes: int = 10
) -> DataFrame:
    """Find IPs that tried at least ``min_keys`` distinct unregistered keys in a sliding window.

    A key counts from its first attempt until ``window_minutes`` after its last. A running sum over
    these start and end events gives the exact sliding-window count without a self-join.
    """
    window_micros = window_minutes * MICROS_PER_MINUTE
    validated_calls = with_validity(
        deduplicate_calls(calls).dropna(subset=("ip", "api_key")), registry
    )
    # Valid calls only need to be counted, so they are aggregated to one row per IP.
    attempts = pin(
        validated_calls.groupBy(
            "ip",
            F.when(~F.col("is_valid"), F.col("api_key")).alias("guess"),
            F.when(~F.col("is_valid"), period_index("called_at", window_micros)).alias(
                "period"
            ),
        ).agg(
            F.count("*").alias("calls"),
            F.unix_micros(F.min("called_at")).alias("first_at"),
            F.unix_micros(F.max("called_at")).alias("last_at"),
        )
    )
    candidate_ips = (
        attempts.groupBy("ip")
        .agg(
            F.expr("sum(IF(guess IS NULL, 0, calls)) AS failed_calls"),
            F.expr("sum(IF(guess IS NULL, calls, 0)) AS valid_calls"),
        )
        .filter(F.col("failed_calls") >= min_keys)
    )
    guess_window = Window.partitionBy("ip", "guess").orderBy("period")
    gap_before = F.col("first_at") - F.lag("last_at").over(guess_window)
    gap_after = F.lead("first_at").over(guess_window) - F.col("last_at")
    count_deltas = pin(
        join_lookup(attempts.dropna(subset="guess"), candidate_ips, ["ip"], "left_semi")
        .withColumns(
            {
                "starts": F.when(gap_before <= window_micros, 0).otherwise(1),
                "ends": F.when(gap_after <= window_micros, 0).otherwise(-1),
            }
        )
        .selectExpr(
            "ip",
            f"stack(2, first_at, starts, last_at + {window_micros + 1}, ends) AS (at, change)",
        )
        .groupBy("ip", "at")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    return (
        Ordering(["ip"], ["at"])
        .accumulate(count_deltas, "keys", F.col("change"))
        .filter(F.col("keys") >= min_keys)
        .groupBy("ip")
        .agg(
            F.timestamp_micros(F.min("at")).alias("first_alert"),
            F.max("keys").alias("peak_keys"),
        )
        .join(candidate_ips, "ip")
    )


def heavy_hitter_keys(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of all logged calls with a key.

    Partial aggregation collapses hot keys before the shuffle, so exact counts are affordable.
    """
    calls_with_key = calls.filter("api_key IS NOT NULL")
    return (
        calls_with_key.groupBy("api_key")
        .agg(F.count("*").alias("estimated_calls"))
        .withColumn("total_calls", calls_with_key.select(F.count("*")).scalar())
        .filter(F.try_divide("estimated_calls", "total_calls") >= min_share)
    )


def daily_sketches(calls: DataFrame) -> DataFrame:
    """Compute the log row count and HyperLogLog sketches of keys and IPs for each UTC day."""
    # Sketches ignore empty strings, which must be counted here, so the values are hashed first.
    return calls.groupBy(utc_day("called_at").alias("call_day")).agg(
        F.count("*").alias("log_rows"),
        *(
            F.hll_sketch_agg(
                F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
            ).alias(name)
            for name, column in (("keys", "api_key"), ("ips", "ip"))
        ),
    )


def distinct_callers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct keys and IPs from :func:`daily_sketches` alone."""
    same_day_filter = "FILTER (WHERE age = 0)"
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("call_day", "age").alias("call_day"))
        .agg(
            F.expr(f"max(log_rows) {same_day_filter} AS log_rows"),
            F.expr(f"max(hll_sketch_estimate(keys)) {same_day_filter} AS keys_1d"),
            F.expr(f"max(hll_sketch_estimate(ips)) {same_day_filter} AS ips_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("ips_7d"),
        )
        .dropna(subset="log_rows")
    )


def partial_sessions(calls: DataFrame) -> DataFrame:
    """Aggregate already deduplicated calls into one partial session per key and half hour."""
    return (
        calls.dropna(subset="api_key")
        .groupBy("api_key", period_index("called_at", SESSION_GAP).alias("period"))
        .agg(
            F.min("called_at").alias("session_start"),
            F.max("called_at").alias("session_end"),
            F.count("*").alias("calls"),
            F.count_if(F.col("route") == NIGHTLY_ROUTE).alias("nightly_calls"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions that overlap or are less than ``SESSION_GAP`` apart."""
    key_window = Window.partitionBy("api_key").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        F.unix_micros("session_start") - F.unix_micros(max_previous_end) < SESSION_GAP
    )
    return (
        sessions.withColumn("opens", F.when(is_continuation, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(key_window))
        .groupBy("api_key", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("calls").alias("calls"),
            F.sum("nightly_calls").alias("nightly_calls"),
        )
        .drop("session_no")
    )
