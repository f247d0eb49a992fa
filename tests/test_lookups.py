"""Tests for data skipping in key lookups on large tables. Emails and keys are synthetic."""

from dataclasses import replace
from unittest import mock

import pytest

from courtledger import schemas
from courtledger.jobs.registry import find_unregistered_emails
from courtledger.storage import writes
from courtledger.storage.compaction import compact
from courtledger.storage.table import Table
from tests import plans
from tests.builders import frame
from tests.compare import assert_same_rows, to_tuples

COLUMNS = {"id": "bigint", "day": "date", "note": "string"}


def create_monthly_table(spark, path, month_expr, searched_by="id"):
    """Create a table of ids below 12,000 in twelve files, one per value of ``month_expr``."""
    table = Table(spark, str(path), COLUMNS, "day", searched_by=searched_by)
    table.append(
        spark.range(12_000).selectExpr(
            "id", f"make_date(2023, int({month_expr}) + 1, 1) day"
        )
    )
    return table


def run_id_lookup(table, *ids):
    """Look up ``ids`` and return the set of ids found and the number of rows scanned."""
    candidates_df = writes.read_candidate_rows(
        table, frame(table.spark, {"id": "bigint"}, zip(ids)), ["id"]
    )
    return {row["id"] for row in candidates_df.collect()}, plans.count_scanned_rows(
        candidates_df
    )


class TestIds:
    def test_distant_ids_scan_only_matching_row_groups(self, spark, tmp_path):
        # Every file spans nearly the full id range, so min/max statistics cannot prune any.
        table = create_monthly_table(spark, tmp_path / "filtered", "id % 12")
        assert run_id_lookup(table, 100, 11_000) == ({100, 11_000}, 2000)
        unindexed_table = create_monthly_table(
            spark, tmp_path / "plain", "id % 12", searched_by=None
        )
        assert run_id_lookup(unindexed_table, 100, 11_000) == ({100, 11_000}, 12_000)
        assert run_id_lookup(table, *range(24, 6000, 12))[1] == 1000

    def test_old_ids_do_not_widen_range_scan_for_large_batch(self, spark, tmp_path):
        table = create_monthly_table(spark, tmp_path / "table", "id DIV 1000")
        found_ids, scanned_rows = run_id_lookup(table, 5, *range(11_000, 12_000))
        # Allow the first file, the last file in both scans, and one Bloom filter false positive in 512 probes.
        assert found_ids == {5, *range(11_000, 12_000)} and scanned_rows <= 4000

    @pytest.mark.parametrize("probed", [0, 2, 512])
    def test_updates_all_ids_regardless_of_probe_limit(self, spark, tmp_path, probed):
        table = create_monthly_table(spark, tmp_path / "table", "id % 12")
        table.append(frame(spark, COLUMNS, [(None, None, None)]))
        updates = [(row_id, "new") for row_id in (None, 0, 7, 5000, 11_999)]
        with mock.patch.object(writes, "PROBED_IDS", probed):
            batch_df = frame(
                spark, {"id": "bigint", "note": "string"}, [*updates, (-3, "absent")]
            )
            writes.update_by_key(table, batch_df, ["id"])
        assert_same_rows(
            table.read().select("id", "note").dropna(subset="note"), updates
        )


class TestRegistry:
    @pytest.fixture
    def registry(self, spark, warehouse):
        table = replace(warehouse, root=f"{warehouse.root}'s", buckets=4).api_keys
        for start in (0, 100, 200):
            email_expr = "nullif(id % 250, 9) || '@example.test' AS email"
            table.append(
                spark.range(start, start + 100).selectExpr("id AS key_id", email_expr)
            )
        return table

    @staticmethod
    def signups(spark, *signup_ids):
        return frame(
            spark, schemas.SIGNUPS, [(n, None, f"{n}@example.test") for n in signup_ids]
        )

    def test_bucketed_join_does_not_shuffle_registry(self, spark, registry):
        signups_df = self.signups(spark, *range(245, 255), 9, 9)
        with plans.settings(spark, plans.NO_BROADCAST):
            new_df = find_unregistered_emails(
                signups_df, registry.read_beside(signups_df), registry.buckets
            )
            assert_same_rows(
                new_df.collect(), self.signups(spark, 9, *range(250, 255))[["email"]]
            )
        # The registry is the right side of the join, whose plan lines do not start with a colon.
        right_plan = [
            node
            for node in plans.get_physical_plan(new_df).splitlines()
            if node.strip()[:1] != ":"
        ]
        assert "Bucketed: true" in "".join(right_plan) and "Exchange" not in "".join(
            right_plan
        )

    def test_single_email_lookup_scans_one_bucket(self, spark, registry):
        pruned_df = registry.read_beside(self.signups(spark, 3))
        assert sorted(
            row[0] for row in pruned_df.collect() if row[1] == "3@example.test"
        ) == [3, 253]
        assert plans.count_scanned_rows(pruned_df) < 120

    def test_readable_when_missing_from_session_catalog(self, spark, registry):
        expected = to_tuples(registry.read())
        for catalog_table in spark.catalog.listTables(pattern="courtledger_*"):
            spark.sql(f"DROP TABLE {catalog_table.name}")
        assert_same_rows(registry.read(), expected)

    def test_compaction_preserves_bucketing_and_earlier_snapshots(
        self, spark, registry
    ):
        snapshot_df = registry.read()
        assert compact(registry, thorough=False) and not compact(registry)
        assert_same_rows(registry.read(), snapshot_df)
        assert (
            registry.read_beside(self.signups(spark, 3))
            .filter("key_id % 250 = 3")
            .count()
            == 2
        )
        assert writes.get_max_id(registry, "key_id") == 299
