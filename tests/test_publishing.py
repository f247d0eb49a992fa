import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtledger.jobs import upkeep
from courtledger.schemas import BOX_SCORES
from courtledger.sources.dataset import load
from tests.builders import box_scores, line
from tests.compare import assert_same_rows
from tests.odd_data import write_odd_dataset


@pytest.fixture
def lines(spark, tmp_path):
    return load(spark, write_odd_dataset(tmp_path / "odd"), "box_scores")


def list_table_files(table, suffix):
    return [
        file for folder in table.folders() for file in Path(folder).glob(f"*.{suffix}")
    ]


def test_audit_routes_each_line_to_exactly_one_table(lines, warehouse):
    upkeep.audit(lines, warehouse)
    clean_df = warehouse.clean_box_scores.read()
    failing_df = warehouse.failing_box_scores.read()
    assert not clean_df.isEmpty()
    assert_same_rows(clean_df.union(failing_df.drop("rules")), lines)


def test_backfill_preserves_existing_values(lines, warehouse):
    warehouse.box_scores.append(lines)
    upkeep.backfill_derived_stats(warehouse.box_scores.read(), warehouse)
    assert_same_rows(warehouse.box_scores.read().select(*BOX_SCORES), lines)
