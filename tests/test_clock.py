"""Test that file stream results do not depend on how files are batched. The API keys are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from courtledger import schemas
from courtledger.storage.table import Table
from courtledger.streaming.box_scores import follow_player_totals
from courtledger.streaming.inbox import FileStreamSource
from courtledger.streaming.service import answer_calls
from tests.builders import DAY, arrow_table, at, line, set_arrival_order
from tests.compare import assert_same_rows

HEADER = "id,full_name,first_name,last_name,is_active"
# Files are listed in arrival order, which differs from event-time order.
KEY_FILES = [
    [(5, 9, "k")],
    [],
    [(20, 5, "k"), (30, 60 * 30, "next day")],
    [(40, None, "old")],
]
CALL_FILES = [
    [(1, 4, "k"), (2, 5, "k"), (3, 60 * 31, "next day")],
    [(4, 9, "k"), (5, 0, "old")],
]
EXPECTED_KEY_IDS = [(1, None), (2, 20), (3, 30), (4, 5), (5, 40)]


def test_deduplication_keeps_earliest_loaded_line_across_pending_files(
    warehouse, tmp_path
):
    (tmp_path / "lines").mkdir()
    for i, row in enumerate([line(id=1, pts=9, loaded_at=at(1)), line(id=2, pts=4)]):
        pq.write_table(
            arrow_table(schemas.BOX_SCORES, [row]), tmp_path / "lines" / str(i)
        )
        set_arrival_order(tmp_path / "lines" / str(i), i)
    follow_player_totals(
        FileStreamSource(str(tmp_path / "lines"), files_per_batch=1), warehouse
    )
    assert_same_rows(warehouse.player_totals.read().select("games", "points"), [(1, 4)])
