import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtledger.operators import keyed
from courtledger.operators.fuzzy import fuzzy_match
from courtledger.operators.graph import connected_components
from courtledger.operators.neighbours import nearest_neighbours
from courtledger.operators.ordering import SLICE, Ordering
from courtledger.operators.ridge import fit_ridge
from courtledger.schemas import columns_of_type
from tests import brute_force, plans
from tests.builders import frame
from tests.compare import assert_same_rows, to_tuples
from tests.faults import simulate_executor_loss


class TestKeyed:
    COLUMNS = {"key": "string", "place": "int", "value": "string"}
    ROWS = [
        ("a", 2, "late"),
        ("a", 1, None),
        (None, 5, "only"),
        ("b", 3, "x"),
        ("b", 3, "x"),
    ]

    def test_first_and_last_per_key_preserve_whole_rows_including_nulls(self, spark):
        df = frame(spark, self.COLUMNS, self.ROWS)
        common_rows = [(None, 5, "only"), ("b", 3, "x")]
        assert_same_rows(
            keyed.first_per_key(df, ["key"], ["place"]), [self.ROWS[1], *common_rows]
        )
        assert_same_rows(
            keyed.last_per_key(df, ["key"], ["place"]), [self.ROWS[0], *common_rows]
        )

    def test_semi_and_anti_joins_are_null_safe_and_do_not_fan_out(self, spark):
        left_df = frame(spark, self.COLUMNS, self.ROWS)
        right_df = frame(spark, {"key": "string"}, [(None,), ("b",), ("b",)])
        assert_same_rows(keyed.semi_join(left_df, right_df, ["key"]), self.ROWS[2:])
        assert_same_rows(keyed.anti_join(left_df, right_df, ["key"]), self.ROWS[:2])

    @pytest.mark.parametrize("how", ["left", "inner"])
    def test_skew_join_applies_when_joining_to_own_aggregate(self, spark, how):
        df = spark.range(60_000, numPartitions=8).selectExpr(
            "nullif(IF(id % 3 = 0, 0, id), -1) AS key", "uuid() AS payload"
        )
        # Scale the cluster-sized AQE skew thresholds down to fit this table.
        skew_conf = {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
        with plans.settings(spark, plans.NO_BROADCAST | skew_conf):
            joined_df = keyed.join_lookup(df, df.groupBy("key").count(), ["key"], how)
            assert len(joined_df.collect()) == 60_000
            assert "skew=true" in plans.get_physical_plan(joined_df)


class TestOrdering:
    @pytest.fixture
    def rows(self, spark):
        """Return skewed data: a third of the rows share one key and day, and a sixth have a null key."""
        return spark.range(9000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS key",
            "IF(id % 3 = 0, 7, nullif(id % 11, 0)) AS day",
            "xxhash64(id) AS id",
            "id % 7 - 3 AS value",
        )

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_running_totals_match_native_window(self, rows, keys):
        window = Window.partitionBy(*keys).orderBy("day", "id")
        assert_same_rows(
            Ordering(keys, ["day", "id"]).accumulate(rows, "total", F.col("value")),
            rows.withColumn("total", F.sum("value").over(window)),
        )

    def test_row_numbers_are_stable_after_executor_loss(self, spark, rows):
        numbered_df = Ordering([], ["day", "id"]).numbered(rows, "no")
        expected = numbered_df.collect()
        simulate_executor_loss(spark)
        assert_same_rows(numbered_df.collect(), expected)

    def test_lookback_crosses_slice_boundaries(self, rows):
        ordering = Ordering(["key"], ["day", "id"])
        window = Window.partitionBy("key").orderBy("day", "id")
        columns = {"earlier": F.lag("id", 20).over(ordering.window)}
        assert_same_rows(
            ordering.look_back(ordering.sliced(rows), 20, columns).drop(SLICE),
            rows.withColumn("earlier", F.lag("id", 20).over(window)),
        )

    def test_only_skewed_keys_are_sliced_and_slice_size_is_bounded(self, rows):
        sizes = to_tuples(
            Ordering(["key"], ["day", "id"]).sliced(rows).groupBy("key", SLICE).count()
        )
        assert {key for key, slice_id, _ in sizes if slice_id is not None} == {
            "hot",
            None,
        }
        assert max(size for *_, size in sizes) < 9000 / 10

    def test_plan_stays_small_at_high_parallelism(self, spark, monkeypatch):
        monkeypatch.setattr(
            "courtledger.operators.ordering.task_slots", lambda _: 20_000
        )
        numbered_df = Ordering([], ["id"]).numbered(spark.range(200_000), "no")
        assert len(plans.get_physical_plan(numbered_df)) < 50_000
        assert numbered_df.filter("no = id + 1").count() == 200_000

    @pytest.mark.parametrize("size", [0, 1, 20, 21, 45])
    def test_row_numbers_for_small_inputs(self, spark, size):
        numbered_df = Ordering([], ["id"]).numbered(spark.range(size), "no")
        assert_same_rows(numbered_df, [(index, index + 1) for index in range(size)])

    def test_lookback_beyond_slice_size_raises(self, rows):
        with pytest.raises(ValueError, match="slice"):
            Ordering(["key"], ["id"]).look_back(rows, 21, {})


class TestComponents:
    def test_handles_chains_hubs_and_self_loops(self, spark):
        rng = random.Random(1)
        edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
        edges += [("hub", f"spoke{n}") for n in range(200)] * 2 + [("loop", "loop")]
        edges += [
            (str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(150)
        ]
        edges_df = frame(spark, columns_of_type("string", "a", "b"), edges)
        components_df = connected_components(edges_df)
        assert brute_force.group_by_label(
            to_tuples(components_df)
        ) == brute_force.find_connected_components(edges)

    def test_empty_graph_has_no_components(self, spark):
        assert (
            connected_components(
                frame(spark, columns_of_type("string", "a", "b"), [])
            ).count()
            == 0
        )


class TestNearMatches:
    @staticmethod
    def check(spark, queries, candidates, max_distance):
        input_dfs = (
            frame(spark, {"text": "string"}, zip(texts))
            for texts in (queries, candidates)
        )
        pairs = itertools.product(set(queries), set(candidates))
        distances = [(a, b, brute_force.edit_distance(a, b)) for a, b in pairs]
        assert_same_rows(
            fuzzy_match(*input_dfs, max_distance),
            [row for row in distances if row[2] <= max_distance],
        )

    @settings(max_examples=6, deadline=None, database=None)
    @given(
        st.lists(st.text("abø𝔸", max_size=9), min_size=40, max_size=80),
        st.sampled_from([1, 2]),
    )
    def test_short_strings_match_brute_force(self, spark, texts, max_distance):
        self.check(spark, texts, texts, max_distance)

    @pytest.mark.parametrize(
        "text", ["ari stone", "maximiliana van der westhuizen iii"]
    )
    def test_finds_all_variants_within_two_edits(self, spark, text):
        def generate_edits(word):
            splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
            return {
                a + inserted + b[num_deleted:]
                for a, b in splits
                for inserted in ("", "#")
                for num_deleted in (0, 1)
            }

        variants = {
            second for first in generate_edits(text) for second in generate_edits(first)
        }
        self.check(spark, [*variants, f"###{text}"], [text], 2)

    def test_matches_only_within_blocking_key(self, spark):
        texts_df = frame(
            spark,
            columns_of_type("string", "text", "team"),
            [("abc", "A"), ("abd", "B")],
        )
        assert (
            fuzzy_match(texts_df, texts_df, 1, within="team")
            .filter("text != match")
            .count()
            == 0
        )


class TestRidge:
    COLUMNS = (
        columns_of_type("int", "block", "case_id")
        | {"term": "string"}
        | columns_of_type("double", "x", "target")
    )

    def test_weights_match_exact_solution(self, spark):
        rng = random.Random(2)
        entries, expected = [], []
        for block, size in enumerate([40, 10, 1]):
            observations = [
                (
                    {t: rng.uniform(-1, 1) for t in ["hot", *rng.sample("abcdef", 2)]},
                    n - 9.0,
                )
                for n in range(size)
            ]
            entries += [
                (block, 100 * block + n, term, x, target)
                for n, (features, target) in enumerate(observations)
                for term, x in features.items()
            ]
            expected += [
                (block, *weight)
                for weight in brute_force.solve_ridge(observations, 2.0).items()
            ]
        weights_df = fit_ridge(frame(spark, self.COLUMNS, entries), 2.0, 1e-6)
        assert_same_rows(weights_df, expected, tolerance=1e-6)


class TestNeighbours:
    COLUMNS = {"pool": "int", "name": "string", "vector": "array<double>"}

    def test_approximate_neighbours_have_high_recall(self, spark):
        vectors = np.random.default_rng(3).standard_t(5, (5000, 6))
        points_df = frame(
            spark, self.COLUMNS, [(1, str(n), v) for n, v in enumerate(vectors)]
        )
        actual = to_tuples(nearest_neighbours(points_df, 6, 5))
        distances = brute_force.pairwise_distances(vectors)
        fifth_distances = np.partition(distances, 4)[:, 4]

        assert (
            len({(name, neighbour) for _, name, _, neighbour, _ in actual})
            == len(actual)
            == 25_000
        )
        expected_distances = [
            distances[int(name), int(neighbour)] for _, name, _, neighbour, _ in actual
        ]
        assert np.allclose([row[4] for row in actual], expected_distances)
        assert (
            np.mean([row[4] <= fifth_distances[int(row[1])] + 1e-12 for row in actual])
            > 0.95
        )

    def test_handles_small_pools_and_duplicate_points(self, spark):
        rows = [(1, "alone", [0.0, 0.0]), (2, "a", [0.0, 0.0]), (2, "b", [3.0, 4.0])]
        rows += [(3, f"twin{n}", [1.0, 1.0]) for n in range(101)]
        actual = to_tuples(
            nearest_neighbours(frame(spark, self.COLUMNS, rows), 2, 5, cell_points=12)
        )
        by_pool = defaultdict(list)
        for pool, *rest in actual:
            by_pool[pool].append(tuple(rest))
        assert sorted(by_pool) == [2, 3]
        assert sorted(by_pool[2]) == [("a", 1, "b", 5.0), ("b", 1, "a", 5.0)]
        assert Counter(rank for _, rank, _, _ in by_pool[3]) == dict.fromkeys(
            range(1, 6), 101
        )
