"""Test that compaction reduces the file count and preserves all rows."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.cli import main
from courtledger.functions.dates import utc_day
from courtledger.jobs.corrections import merge_corrections
from courtledger.plans.corrections.queries import box_score_compaction
from courtledger.sources.replay import append_by_load
from courtledger.storage.compaction import compact, file_sizes
from courtledger.storage.table import Table
from courtledger.storage.writes import insert_if_absent
from courtledger.streaming.inbox import FileStreamSource
from tests.builders import DAY, at, box_scores, frame, line
from tests.compare import assert_same_rows, run_statement, to_tuples
from tests.faults import stopped_before_writing
from tests.odd_data import write_odd_dataset

COLUMNS = {"id": "bigint", "day": "date"}
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), COLUMNS, "day")


def append(table, day, *ids):
    table.append(frame(table.spark, COLUMNS, [(row_id, day) for row_id in ids]))


def get_file_sizes(table):
    sizes_by_partition = defaultdict(list)
    for partition, row_count in sorted(
        to_tuples(file_sizes(table).select("period", "rows"))
    ):
        sizes_by_partition[partition].append(row_count)
    return sizes_by_partition


def test_compaction_writes_fewest_balanced_files_and_is_idempotent(table):
    for i in range(5):
        append(table, JANUARY, i, i)
    append(table, FEBRUARY, 1, 2, 3, 4)
    append(table, None, *range(9))
    original_df = table.read()
    february_parts = table.parts(["2024-02"])
    with stopped_before_writing(table):
        compact(table, rows_per_file=4)
    assert_same_rows(table.read(), original_df)

    assert compact(table, rows_per_file=4) == {"2024-01", "undated"}
    assert get_file_sizes(table) == {
        "2024-01": [3, 3, 4],
        "2024-02": [4],
        "undated": [3, 3, 3],
    }
    assert_same_rows(table.read(), original_df)
    assert table.parts(["2024-02"]) == february_parts
    version = table.version()
    assert compact(table, rows_per_file=4) == set() and table.version() == version


def test_routine_compaction_waits_until_file_count_exceeds_twice_the_target(table):
    for i in range(4):
        append(table, JANUARY, i)
    assert compact(table, rows_per_file=3, thorough=False) == set()
    append(table, JANUARY, 4)
    assert compact(table, rows_per_file=3, thorough=False) == {"2024-01"}


def test_external_files_are_rewritten_only_for_appended_partitions(
    spark, table, tmp_path
):
    frame(spark, COLUMNS, [(1, JANUARY), (2, FEBRUARY)]).write.parquet(
        str(tmp_path / "old")
    )
    table.adopt(str(tmp_path / "old"))
    append(table, JANUARY, 3)
    assert compact(table) == {"2024-01"} and get_file_sizes(table) == {"2024-01": [2]}
    assert_same_rows(table.read(), [(1, JANUARY), (2, FEBRUARY), (3, JANUARY)])


def test_file_count_stays_bounded_over_many_micro_batches(
    spark, table, warehouse, tmp_path
):
    input_df = spark.range(0, 101, numPartitions=101).withColumn("day", F.lit(JANUARY))
    input_df.write.parquet(str(tmp_path / "inbox"))
    source = FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)
    folder_counts = []

    def process_batch(batch_df):
        table.swap(table.stage(arranged=batch_df), partitions=())
        folder_counts.append(len(table.parts()))

    source.drain(
        source.rows(spark, COLUMNS), "appending", warehouse, process_batch, [table]
    )
    assert len(folder_counts) == 101 and max(folder_counts) == 11
    assert get_file_sizes(table) == {"2024-01": [1, 100]}
    assert_same_rows(table.read(), input_df)


def test_loads_are_written_to_separate_files_and_compacted_by_cli(
    spark, warehouse, capsys
):
    phases = ["regular", "regular", "regular", "playoffs", "Odd / phase", None]
    lines = [
        line(phase=phase, loaded_at=at(hours=8 * i)) for i, phase in enumerate(phases)
    ]
    table = replace(warehouse, by_phase=True).box_scores
    append_by_load(box_scores(spark, lines), table, utc_day("loaded_at"))
    assert get_file_sizes(table)["2023-04_regular"] == [1, 2]

    main(["compact", "--by-phase", "--warehouse", warehouse.root], spark)
    assert "files_after" in capsys.readouterr().out
    assert sorted(get_file_sizes(table).values()) == [[1], [1], [1], [3]]
    with pytest.raises(ValueError, match="split by phase"):
        warehouse.box_scores.read()


def test_keyed_writes_match_keys_across_phase_partitions(spark, warehouse):
    warehouse = replace(warehouse, by_phase=True)
    table = warehouse.box_scores
    table.append(box_scores(spark, [line()]))
    moved_row = line(id=1, phase="playoffs", update_id=1, issued_at=at())
    assert insert_if_absent(
        table, box_scores(spark, [moved_row]), schemas.PLAYER_GAME
    ).isEmpty()
    merge_corrections(frame(spark, schemas.BOX_SCORE_UPDATES, [moved_row]), warehouse)
    assert table.partitions() == {"2023-04_playoffs"}


@pytest.mark.parametrize("write", [None, write_odd_dataset])
def test_compaction_query_preserves_rows_with_one_file_per_partition(
    spark, data_root, tmp_path, write
):
    dataset = write(tmp_path) if write else str(data_root / "sf0.001")
    compacted = box_score_compaction(spark, dataset).toArrow()
    assert_same_rows(
        compacted.drop_columns("file_name"), run_statement(dataset, "table_append")
    )
    file_partition_pairs = {
        (
            row["file_name"],
            (row["phase"], row["game_date"] and row["game_date"].replace(day=1)),
        )
        for row in compacted.to_pylist()
    }
    for values in zip(*file_partition_pairs):
        assert set(Counter(values).values()) == {1}
