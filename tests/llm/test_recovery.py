"""Tests that results can be recomputed after executor loss and that scratch files are cleaned up."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from courtledger.llm import queries
from courtledger.llm.frames import workspace
from tests.compare import assert_same_rows
from tests.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.minimax_shards,
        queries.substring_dedup,
        queries.jaccard_components,
        queries.personal_data,
        queries.embedding_near_duplicates,
        queries.importance_resampling,
        queries.tokenizer_alignment,
        queries.secret_scan,
    ],
)
def test_result_is_recomputable_after_executor_loss(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001"))
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)


def test_workspace_is_cleaned_up_when_operator_fails(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as scratch:
        scratch_files = scratch.pin(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
