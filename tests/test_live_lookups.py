"""Tests for streaming lookups against a table that is still growing. API keys are synthetic."""

from courtledger import schemas
from courtledger.sources.replay import deliver_rows
from courtledger.streaming.inbox import FileStreamSource
from courtledger.streaming.service import answer_calls
from tests.builders import DAY, at, frame
from tests.compare import assert_same_rows
from tests.faults import stopped_before_writing

HEADER = "id,full_name,first_name,last_name,is_active"


def test_key_is_valid_from_issue_time_and_answers_are_immutable(
    spark, warehouse, tmp_path
):
    def run_streams(calls, keys):
        calls = [
            (call_id, at(minute), key, None, None) for call_id, minute, key in calls
        ]
        keys = [(key_id, None, key, at(minute)) for key_id, minute, key in keys]
        answer_calls(
            FileStreamSource(
                deliver_rows(
                    frame(spark, schemas.API_CALLS, calls), f"{tmp_path}/calls"
                )
            ),
            FileStreamSource(
                deliver_rows(
                    frame(spark, schemas.ISSUED_KEYS, keys), f"{tmp_path}/keys"
                )
            ),
            warehouse,
        )

    calls = [
        (1, 4, "k"),
        (2, 5, "k"),
        (3, 6, "k"),
        (4, 7, "k"),
        (5, 7, None),
        (6, 7, "late"),
    ]
    with stopped_before_writing(warehouse.call_answers):
        run_streams(calls, [(20, 5, "k"), (30, 6, "k"), (10, 7, "k")])
    run_streams([], [])
    run_streams([*calls, (7, 8, "late")], [(40, 0, "late")])
    assert_same_rows(
        warehouse.call_answers.read().select("call_id", "key_id"),
        [(1, None), (2, 20), (3, 20), (4, 10), (5, None), (6, None), (7, 40)],
    )
    assert warehouse.api_keys.read().count() == 4
