"""Tests for the API key registry and call log. All emails and keys are synthetic."""

import re

import pytest

from courtledger import schemas
from courtledger.jobs import registry
from courtledger.plans.service import queries
from courtledger.stats import traffic
from tests.builders import at, frame
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.faults import simulate_executor_loss, stopped_before_writing

ENTRIES = [(1, "ana@example.test", "madeUpKeyOne"), (2, None, "madeUpKeyTwo")]


@pytest.fixture
def keys(spark):
    return frame(spark, schemas.API_KEYS, ENTRIES)


@pytest.fixture
def signups(spark):
    rows = [
        (1, at(5), "new@example.test"),
        (2, at(1), "new@example.test"),
        (3, at(1), None),
    ]
    rows += [
        (4, at(1), "ana@example.test"),
        (5, at(1), "Ana@example.test"),
        (6, at(1), ""),
    ]
    return frame(spark, schemas.SIGNUPS, rows + rows[:2])


def test_finds_only_unregistered_emails(signups, keys):
    assert_same_rows(
        registry.find_unregistered_emails(signups, keys),
        [("new@example.test",), ("Ana@example.test",), ("",)],
    )


def test_first_signup_for_new_email_receives_stored_key(signups, keys, warehouse):
    warehouse.api_keys.append(keys)
    responses = sorted(to_tuples(registry.register_emails(signups, warehouse)))
    assert [response[:3] for response in responses] == [
        (1, "email already exists", None),
        (2, "created", "new@example.test"),
        (3, "no email", None),
        (4, "email already exists", None),
        (5, "created", "Ana@example.test"),
        (6, "created", ""),
    ]
    issued_keys = [(email, key) for _, _, email, key in responses if key is not None]
    assert all(re.fullmatch("[A-Za-z0-9]{30,40}", key) for _, key in issued_keys)
    stored_df = warehouse.api_keys.read()
    assert_same_rows(
        stored_df[["email", "api_key"]], issued_keys + [entry[1:] for entry in ENTRIES]
    )
    assert stored_df.select("key_id").distinct().count() == 5


def test_registration_is_idempotent_across_restarts_and_reruns(signups, warehouse):
    with stopped_before_writing(warehouse.api_keys):
        registry.register_emails(signups, warehouse)
    registry.register_emails(signups, warehouse)
    stored_rows = to_tuples(warehouse.api_keys.read())
    assert len(stored_rows) == 4

    assert (
        registry.register_emails(signups, warehouse)
        .filter("status = 'created'")
        .isEmpty()
    )
    assert_same_rows(warehouse.api_keys.read(), stored_rows)


def test_issued_keys_are_stable_after_executor_loss(spark, signups, warehouse):
    responses_df = registry.register_emails(signups, warehouse)
    rows_before = responses_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(responses_df.collect(), rows_before)


def test_key_validation_requires_exact_match(spark, keys):
    validity_by_key = {
        "madeUpKeyOne": True,
        "madeUpKeyTwo": True,
        "madeupkeyone": False,
        None: False,
    }
    calls_df = frame(spark, {"api_key": "string"}, zip(validity_by_key))
    assert_same_rows(
        traffic.with_validity(calls_df, keys.union(keys)), validity_by_key.items()
    )


def test_key_guessing_ten_minute_window_has_inclusive_bounds(spark, keys):
    attempts = [
        (at(0), "a", "inside"),
        (at(3), "a", "inside"),
        (at(13), "b", "inside"),
        (at(3), "a", "outside"),
        (at(13, microseconds=1), "b", "outside"),
        (at(4), "madeUpKeyOne", "inside"),
        (at(4), None, "inside"),
    ]
    calls_df = frame(
        spark, schemas.API_CALLS, [(i, *call, None) for i, call in enumerate(attempts)]
    )
    assert to_tuples(traffic.detect_key_guessing(calls_df, keys, min_keys=2)) == [
        ("inside", at(13), 2, 3, 1)
    ]


def test_approx_distinct_callers_is_within_tolerance_of_exact_counts(spark, data_root):
    def count_distinct_sql(column, days):
        return f"(SELECT count(DISTINCT {column}) FROM log WHERE today - day BETWEEN 0 AND {days})"

    exact = run_sql(
        data_root / "sf0.1",
        "WITH log AS (SELECT *, make_timestamp(epoch_us(called_at))::DATE AS day FROM api_calls) "
        f"SELECT *, {', '.join(count_distinct_sql(c, d) for d in (0, 6) for c in ('api_key', 'ip'))} "
        "FROM (SELECT day AS today, count(*) FROM log GROUP BY day)",
    )
    estimated = queries.approx_distinct_callers(spark, str(data_root / "sf0.1"))
    for actual, expected in zip(
        sorted(to_tuples(estimated)), sorted(to_tuples(exact)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_weekly_counts_merge_sketches_from_separate_writes(spark, warehouse):
    for day, key in ((0, ""), (6, "b"), (7, None)):
        calls_df = frame(
            spark, schemas.API_CALLS, [(day, at(days=day), key, None, None)] * 2
        )
        registry.write_caller_sketches(calls_df, warehouse)
    weekly_df = traffic.distinct_callers(warehouse.caller_sketches.read()).orderBy(
        "call_day"
    )
    assert to_tuples(weekly_df.drop("call_day")) == [
        (2, 1, 0, 1, 0),
        (2, 1, 0, 2, 0),
        (2, 0, 0, 1, 0),
    ]
