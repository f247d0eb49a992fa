"""Tests that repartitioning a warehouse preserves its rows. All emails and keys are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from courtledger import schemas
from courtledger.cli import main
from courtledger.jobs.registry import issue_keys
from courtledger.jobs.upkeep import repartition
from courtledger.storage.table import Table
from tests.builders import frame, line
from tests.compare import assert_same_rows
from tests.faults import stopped_before_writing

KEYS = [(i, f"{i}@example.test", f"key {i}", None) for i in range(1, 200)]
DAYS = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 2, 1), None]
LINES = [line(id=i, game_date=day) for i, day in enumerate(DAYS)]


@pytest.mark.parametrize("had_buckets", [True, False])
def test_registry_finds_existing_emails_after_rebucketing(
    spark, warehouse, had_buckets
):
    unbucketed_table = Table(spark, warehouse.api_keys.path, schemas.ISSUED_KEYS)
    (warehouse.api_keys if had_buckets else unbucketed_table).append(
        frame(spark, schemas.ISSUED_KEYS, KEYS)
    )
    rebucketed = replace(warehouse, buckets=23)
    assert repartition(rebucketed) == ["api_keys"]
    assert_same_rows(rebucketed.api_keys.read(), KEYS)
    signups_df = frame(
        spark, {"email": "string"}, [("7@example.test",), ("new@example.test",)]
    )
    assert_same_rows(
        issue_keys(signups_df, rebucketed).select("email"), [("new@example.test",)]
    )
    with pytest.raises(ValueError, match="23 buckets"):
        warehouse.api_keys.read()


def test_interrupted_repartition_leaves_tables_intact_and_resumes(
    spark, warehouse, capsys
):
    box_scores_df = warehouse.box_scores.append(frame(spark, schemas.BOX_SCORES, LINES))
    warehouse.api_keys.append(frame(spark, schemas.ISSUED_KEYS, KEYS))
    api_key_folders = warehouse.api_keys.folders()
    daily_warehouse = replace(warehouse, period="day")
    with stopped_before_writing(daily_warehouse.box_scores):
        repartition(daily_warehouse)
    assert_same_rows(warehouse.box_scores.read(), box_scores_df)
    with stopped_before_writing(daily_warehouse.api_keys):
        repartition(daily_warehouse)
    assert_same_rows(daily_warehouse.box_scores.read(), box_scores_df)

    main(["repartition", "--warehouse", warehouse.root, "--period", "day"], spark)
    assert capsys.readouterr().out.split() == ["api_keys"]
    assert (
        daily_warehouse.api_keys.folders() == api_key_folders
        and repartition(daily_warehouse) == []
    )
