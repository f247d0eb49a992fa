"""Tests that shards are contiguous, colocate duplicate texts and minimise the maximum shard size."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from courtledger.llm import queries
from courtledger.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import numbered, records


def least_capacity(sizes, num_shards):
    """Return the minimum shard capacity, using dynamic programming over contiguous partitions."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best, end - prefix_sums)[: i + 1].min()
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


def get_shard_sizes(rows):
    return sum((Counter({row["shard"]: row["size"]}) for row in rows), Counter())


def assert_optimal(rows, texts, num_shards):
    shards_by_content = defaultdict(list)
    slots_by_shard = defaultdict(list)
    for row, text in zip(rows, texts, strict=True):
        content = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        shards_by_content[content].append(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(len(set(shard_ids)) == 1 for shard_ids in shards_by_content.values())
    group_shards = [shard_ids[0] for shard_ids in shards_by_content.values()]
    assert group_shards == sorted(group_shards) and set(group_shards) <= set(
        range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [
        (len(content) + 1) * len(shard_ids)
        for content, shard_ids in shards_by_content.items()
    ]
    assert max(get_shard_sizes(rows).values()) == least_capacity(sizes, num_shards)


def test_query_produces_optimal_balanced_shards(spark, sample):
    rows = records(queries.minimax_shards(spark, str(sample)), "doc_id")
    assert_optimal(
        rows, [doc["text"] for doc in corpus.read_sample_rows(sample, "documents")], 16
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
    assert min(get_shard_sizes(rows)[shard] for shard in range(16)) > 0.85 * max(
        get_shard_sizes(rows).values()
    )


@pytest.mark.parametrize("shards, copies", [(1, 0), (7, 0), (6, 150)])
def test_finds_optimum_with_small_probe_size(spark, shards, copies):
    rng = random.Random(shards)
    texts = [f"{n}" + "é" * int(rng.paretovariate(1.5) * 9) for n in range(300)]
    texts += ["c" * 60] * copies
    rng.shuffle(texts)
    rows = records(
        assign_shards(numbered(spark, texts), shards, probe_bytes=300), "doc_id"
    )
    assert_optimal(rows, texts, shards)
    assert len(get_shard_sizes(rows)) == shards


def test_edge_case_rows_with_more_shards_than_groups(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "x" * 3_000_000),
        (None, ""),
    ]
    input_df = corpus.with_colliding_columns(
        corpus.table(spark, docs), "size", "shard", "slot"
    )
    rows = records(assign_shards(input_df, 8), "doc_id")
    assert_optimal(rows, [text for _, text in docs], 8)


def test_writes_every_row_to_its_assigned_shard_and_slot(spark, tmp_path):
    docs_df = corpus.table(
        spark, [(1, "aaa"), (2, "bbbbbbbbbb"), (3, "aaa"), (3, "aaa"), (4, None)]
    )
    write_shards(docs_df, assign_shards(docs_df, 2), str(tmp_path / "shards"))
    rows = records(spark.read.parquet(str(tmp_path / "shards")), "shard", "slot")
    assert [
        (row["shard"], row["slot"], row["doc_id"], row["text"]) for row in rows
    ] == [
        (0, 0, 1, "aaa"),
        (0, 1, 3, "aaa"),
        (0, 2, 3, "aaa"),
        (1, 0, 2, "bbbbbbbbbb"),
        (1, 1, 4, None),
    ]


def test_empty_input(spark):
    assert records(assign_shards(numbered(spark, []), 4)) == []
