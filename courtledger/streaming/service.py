"""Streaming jobs for the service's sign-ups and API call log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.jobs.registry import issue_keys
from courtledger.schemas import API_CALLS, ISSUED_KEYS, SIGNUPS
from courtledger.stats import traffic
from courtledger.stats.games import sums
from courtledger.storage.writes import insert_if_absent, filter_new_rows
from courtledger.streaming.clock import Clock, TimedRows
from courtledger.streaming.inbox import FileStreamSource
from courtledger.streaming.summaries import IncrementalSummary, figures
from courtledger.warehouse import Warehouse

# Duplicates share a timestamp, so including it in the key prunes the lookup to a single day.
_CALL_KEY_COLUMNS = ("call_id", "called_at")
_SIGNUP_KEY_COLUMNS = ("signup_id", "requested_at")


def follow_signups(inbox: FileStreamSource, warehouse: Warehouse) -> None:
    """Store deduplicated sign-ups and issue one API key to each address that has none."""

    def process_batch(signups_df: DataFrame) -> None:
        insert_if_absent(warehouse.signups, signups_df.distinct(), _SIGNUP_KEY_COLUMNS)
        issue_keys(signups_df, warehouse)

    output_tables = [warehouse.signups, warehouse.api_keys]
    inbox.drain(
        inbox.rows(warehouse.spark, SIGNUPS),
        "signups",
        warehouse,
        process_batch,
        output_tables,
    )


def answer_calls(
    calls_source: FileStreamSource,
    keys_source: FileStreamSource,
    warehouse: Warehouse,
    lag: timedelta = timedelta(0),
) -> None:
    """Register incoming API keys and validate each call against the keys issued as of its time.

    Stored results are immutable, so a call is buffered while an unprocessed file contains a key
    issued at or before it. If key files can arrive after call files, set ``lag`` to cover the delay.
    """
    keys_table = warehouse.api_keys
    answers_table = warehouse.call_answers

    def register_keys(keys_df: DataFrame) -> None:
        insert_if_absent(keys_table, keys_df, ["key_id"], first_by=["issued_at"])

    def process_calls(ready_calls_df: DataFrame) -> None:
        new_calls_df = filter_new_rows(
            answers_table, traffic.deduplicate_calls(ready_calls_df), _CALL_KEY_COLUMNS
        )
        answers_table.append(
            traffic.with_validity_as_of(new_calls_df, keys_table.read())
        )

    events = TimedRows(calls_source, API_CALLS, "called_at")
    lookups = TimedRows(keys_source, ISSUED_KEYS, "issued_at")
    clock = Clock("call_answers", warehouse, events, lookups, lag=lag)
    clock.follow(process_calls, register_keys, [keys_table, answers_table])


def validate_calls(inbox: FileStreamSource, warehouse: Warehouse) -> None:
    """Maintain hourly counts of accepted and rejected calls, and store every rejected call.

    Each batch is validated against the key registry as of processing time. Calls are logged with
    their validation result, and valid API keys are redacted.
    """
    log_table = warehouse.validated_calls
    hourly_table = warehouse.hourly_validation

    def merge_hourly_counts(new_calls_df: DataFrame) -> tuple[DataFrame, set[str]]:
        insert_if_absent(
            warehouse.refused_calls,
            new_calls_df.filter("NOT is_valid"),
            _CALL_KEY_COLUMNS,
        )
        delta_df = traffic.hourly_validation(new_calls_df)
        partitions = hourly_table.partitions_of(delta_df)
        sum_exprs = sums(("valid_calls", "invalid_calls", "missing_key_calls"))
        grouped = (
            figures(hourly_table, partitions)
            .unionByName(delta_df)
            .groupBy("hour_start", "route")
        )
        return grouped.agg(*sum_exprs), partitions

    def process_batch(calls_df: DataFrame) -> None:
        validated_df = traffic.with_validity(
            traffic.deduplicate_calls(calls_df), warehouse.api_keys.read()
        )
        summary.add(
            validated_df.withColumn("api_key", F.expr("IF(is_valid, NULL, api_key)"))
        )

    summary = IncrementalSummary(
        log_table, _CALL_KEY_COLUMNS, hourly_table, merge_hourly_counts
    )
    calls_stream = inbox.rows(warehouse.spark, API_CALLS)
    inbox.drain(
        calls_stream,
        "key_validation",
        warehouse,
        process_batch,
        [log_table, warehouse.refused_calls],
    )


def follow_sessions(inbox: FileStreamSource, warehouse: Warehouse) -> None:
    """Sessionize calls by API key. A late-arriving call may extend a session or merge two.

    Sessions are partitioned by end date, so a batch rereads only the partitions from one session
    gap before its earliest call onward.
    """
    log_table = warehouse.sessioned_calls
    sessions_table = warehouse.api_sessions

    def merge_into_sessions(new_calls_df: DataFrame) -> tuple[DataFrame, set[str]]:
        lookback_start = F.timestamp_micros(
            F.unix_micros("called_at") - traffic.SESSION_GAP
        )
        bounds_df = new_calls_df.select(
            F.explode(F.array(lookback_start, "called_at")).alias("session_end")
        )
        partitions = sessions_table.partitions_of(bounds_df)
        partitions |= {
            day
            for day in sessions_table.partitions()
            if partitions and day >= min(partitions)
        }
        partial_sessions_df = figures(sessions_table, partitions).unionByName(
            traffic.partial_sessions(new_calls_df)
        )
        return traffic.merge_sessions(partial_sessions_df), partitions

    def process_batch(calls_df: DataFrame) -> None:
        summary.add(traffic.deduplicate_calls(calls_df.dropna(subset="api_key")))

    summary = IncrementalSummary(
        log_table, _CALL_KEY_COLUMNS, sessions_table, merge_into_sessions
    )
    inbox.drain(
        inbox.rows(warehouse.spark, API_CALLS),
        "api_sessions",
        warehouse,
        process_batch,
        [log_table],
    )
