from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from courtledger.storage import writes
from courtledger.storage.folders import Folder
from courtledger.storage.scratch import ScratchDir, get_checkpoint_dir
from courtledger.storage.table import Table
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.faults import stopped_before_writing

COLUMNS = {"id": "bigint", "day": "date", "note": "string"}
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
ROWS = [(1, JANUARY, "one"), (2, FEBRUARY, "two"), (3, None, "three")]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, COLUMNS, values)


@pytest.fixture
def empty(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), COLUMNS, "day")


@pytest.fixture(params=["written", "adopted"])
def table(request, empty, rows, tmp_path):
    if request.param == "written":
        empty.append(rows(*ROWS))
    else:
        rows(*ROWS).write.parquet(str(tmp_path / "old files"))
        empty.adopt(str(tmp_path / "old files"))
    return empty


class TestTable:
    def test_empty_append_creates_table_with_schema(self, empty, rows):
        assert not empty.exists()
        empty.append(rows())
        assert empty.exists()
        assert dict(empty.read().dtypes) == COLUMNS
        assert empty.read().count() == 0

    def test_append_conforms_to_schema_and_keeps_duplicates(self, spark, table):
        appended_df = table.append(spark.sql("SELECT 'ignored' AS other, 1 AS id"))
        assert_same_rows(appended_df, [(1, None, None)])
        assert_same_rows(table.read(), [*ROWS, (1, None, None)])

    def test_replace_accepts_query_on_same_table(self, table):
        snapshot_df = table.read()
        table.replace(snapshot_df.filter("id = 2"))
        assert_same_rows(table.read(), [ROWS[1]])
        assert_same_rows(snapshot_df, ROWS)

    def test_failed_write_preserves_existing_rows(self, table):
        failing_col = F.when(F.col("id") == 3, F.raise_error("broken row"))
        with pytest.raises(Exception, match="broken row"):
            table.replace(table.read().withColumn("note", failing_col))
        with stopped_before_writing(table):
            table.replace(table.read().limit(1))
        assert_same_rows(table.read(), ROWS)

    def test_empty_replace_clears_only_target_partition(self, table, rows):
        table.replace(rows(), ["2024-01"])
        assert table.partitions() == {"2024-02", "undated"}
        assert_same_rows(table.read(), ROWS[1:])
        assert_same_rows(table.read(["2024-01", "2024-02"]), [ROWS[1]])

    def test_replace_appends_rows_outside_target_partitions(self, table, rows):
        table.replace(rows(ROWS[1]), ["2024-01"])
        assert_same_rows(table.read(), [ROWS[1], *ROWS[1:]])

    def test_reads_latest_version(self, empty, rows):
        for number in range(1, 10):
            empty.replace(rows((number, date(2024, number, 1), None)))
            assert (empty.version().number, empty.partitions()) == (
                number,
                {f"2024-0{number}"},
            )

    def test_partitions_by_day(self, empty, rows):
        daily_table = replace(empty, period="day")
        daily_table.append(rows(*ROWS))
        assert daily_table.partitions() == {"2024-01-31", "2024-02-01", "undated"}
        assert len(daily_table.read(["2024-02-01"]).inputFiles()) == 1
        with pytest.raises(ValueError, match="kept by day"):
            empty.append(rows(*ROWS))

    def test_buckets_each_period_and_rejects_bucket_count_mismatch(self, empty, rows):
        bucketed_table = replace(empty, bucketed_by="id", buckets=3)
        bucketed_table.append(rows(*((row_id, JANUARY, None) for row_id in range(30))))
        assert bucketed_table.partitions() == {"2024-01_0", "2024-01_1", "2024-01_2"}
        with pytest.raises(ValueError, match="3 buckets"):
            replace(bucketed_table, buckets=4).read()

    def test_out_of_range_dates_go_to_undated_partition(self, spark, empty):
        empty.append(
            spark.sql("SELECT explode(array(DATE '+20240-01-01', DATE '-0005')) AS day")
        )
        assert empty.read(["undated"]).count() == 2

    def test_replaced_folders_are_listed_as_unused_but_not_deleted(self, empty, rows):
        empty.append(rows(*ROWS))
        old_folders = empty.folders()
        empty.replace(rows(ROWS[0]))
        assert empty.unused_folders() == sorted(old_folders)
        assert all(Path(folder).is_dir() for folder in old_folders)

    def test_adopt_fails_on_non_empty_table(self, table, tmp_path):
        with pytest.raises(FileExistsError):
            table.adopt(str(tmp_path))


class TestKeyedWrites:
    def test_insert_if_absent_skips_existing_keys_and_deduplicates_batch(
        self, table, rows
    ):
        batch_df = rows((1, FEBRUARY, "known"), (4, JANUARY, "b"), (4, JANUARY, "a"))
        inserted_df = writes.insert_if_absent(
            table, batch_df, ["id"], first_by=["note"]
        )
        assert_same_rows(inserted_df, [(4, JANUARY, "a")])

        version = table.version()
        writes.insert_if_absent(table, batch_df, ["id"], first_by=["note"])
        assert table.version() == version
        assert_same_rows(table.read(), [*ROWS, (4, JANUARY, "a")])

    def test_key_comparison_is_null_safe(self, table, rows):
        assert writes.insert_if_absent(
            table, rows((3, None, "again")), ["id", "day"]
        ).isEmpty()

    @pytest.mark.parametrize("most_keys", [2, 1], ids=["broadcast", "shuffled"])
    def test_upsert_moves_rows_and_rewrites_only_affected_partitions(
        self, table, rows, most_keys
    ):
        before = table.version().folders
        batch = [(1, FEBRUARY, "moved"), (4, FEBRUARY, "new")]
        with mock.patch.object(writes, "MAX_BROADCAST_KEYS", most_keys):
            writes.upsert(table, rows(*batch), ["id"])
        assert_same_rows(table.read(), [*ROWS[1:], *batch])
        after = table.version().folders
        assert (after["undated"], after["2024-02"][:1]) == (
            before["undated"],
            before["2024-02"],
        )

    def test_update_by_key_writes_nulls_and_ignores_unmatched_keys(self, table, rows):
        writes.update_by_key(
            table, rows((1, None, None), (9, None, "new")).drop("day"), ["id"]
        )
        assert_same_rows(table.read(), [(1, JANUARY, None), *ROWS[1:]])

    def test_get_max_id_ignores_id_at_bigint_limit(self, table, rows):
        table.append(rows((2**63 - 1, None, None)))
        assert (writes.get_max_id(table, "id"), writes.get_max_id(table, "id", 50)) == (
            3,
            50,
        )

    def test_new_ids_are_unique_and_independent_of_partitioning(self, spark):
        rows = spark.range(200_000).toDF("key")
        first_df, second_df = (
            writes.with_new_ids(rows.repartition(n), "id", ["key"], after=2**40)
            for n in (1, 5)
        )
        assert (
            first_df.filter(F.col("id") > 2**40).select("id").distinct().count()
            == 200_000
        )
        assert first_df.exceptAll(second_df).isEmpty()


class TestScratch:
    def test_uses_checkpoint_dir_and_cleans_up_only_own_files(self, spark):
        other_df = ScratchDir(spark).pin(spark.range(3))
        with ScratchDir(spark) as scratch:
            assert scratch.pin(spark.range(5)).count() == 5
            assert scratch.path("").startswith(get_checkpoint_dir(spark))
        assert Folder(spark, scratch.path("")).names() == []
        assert other_df.count() == 3

    def test_cluster_requires_configured_checkpoint_dir(self):
        cluster_session = mock.Mock(**{"conf.get.return_value": None})
        cluster_session.sparkContext.master = "spark://example.test:7077"
        cluster_session.sparkContext.getCheckpointDir.return_value = None
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(cluster_session)
