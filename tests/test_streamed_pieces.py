"""Tests that streams defer large files to their batch and read them in chunks. Data is synthetic."""

import gzip
from unittest import mock

import pytest
from pyspark.sql import functions as F

from courtledger.jobs.totals import read_current_totals, refresh_totals
from courtledger.sources import text_files
from courtledger.sources.text_files import (
    CHUNK_NO,
    ChunkingConfig,
    defer_large_files,
    read_deferred_files,
)
from courtledger.storage.scratch import ScratchDir
from courtledger.streaming.inbox import FileStreamSource
from tests import plans
from tests.builders import DAY, set_arrival_order
from tests.compare import to_tuples

SPLITTING = ChunkingConfig(from_bytes=50, lines=2)
LONG_TEXT = "".join(f"line {number}\n" for number in range(10))


@pytest.fixture(autouse=True)
def no_large_file_is_read_whole(spark):
    max_length_conf = {
        "spark.sql.sources.binaryFile.maxLength": str(SPLITTING.from_bytes)
    }
    with plans.settings(spark, max_length_conf):
        yield


def create_file_source(folder, files, **source_options):
    folder.mkdir()
    for index, (name, text) in enumerate(files.items()):
        content = (
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        (folder / name).write_bytes(content)
        set_arrival_order(folder / name, index)
    return FileStreamSource(str(folder), splitting=SPLITTING, **source_options)


def reassemble_texts(files_df):
    texts = {}
    ordered_df = (
        files_df.orderBy(CHUNK_NO) if CHUNK_NO in files_df.columns else files_df
    )
    for file_id, text in to_tuples(ordered_df.select("file_id", "raw_text")):
        texts[file_id] = texts.get(file_id, "") + text
    return texts


def announced(spark, source):
    return defer_large_files(spark.read.load(source.path, "binaryFile"), SPLITTING)


def test_each_batch_receives_only_its_own_file_contents(spark, warehouse, tmp_path):
    bom_text = f"\ufeff{LONG_TEXT}é"
    files = {
        "id=1.txt": "é\r\n",
        "id=2.txt": LONG_TEXT,
        "id=3.gz": "packed",
        "id=4.txt": bom_text,
    }
    source = create_file_source(tmp_path / "50% Kovač", files, files_per_batch=2)
    batches = []
    handler = source.with_texts(
        lambda batch_df: batches.append(reassemble_texts(batch_df))
    )
    source.drain(source.text_files(spark), "job", warehouse, handler)
    assert batches == [{1: "é\r\n", 2: LONG_TEXT}, {3: "packed", 4: bom_text}]


def test_unrequested_large_files_are_not_opened(spark, tmp_path):
    source = create_file_source(tmp_path / "inbox", {"id=1.txt": LONG_TEXT})
    # Deliberately corrupted: reading this file would fail.
    (tmp_path / "inbox" / "id=2.txt.gz").write_text(LONG_TEXT)
    with ScratchDir(spark) as scratch:
        requested_df = scratch.pin(announced(spark, source).filter("file_id = 1"))
        chunks_df = read_deferred_files(requested_df, source.path, SPLITTING, scratch)
        assert reassemble_texts(chunks_df) == {1: LONG_TEXT} and chunks_df.count() == 5


def test_unrequested_file_with_hash_collision_is_excluded(spark, tmp_path):
    source = create_file_source(
        tmp_path / "inbox", {"id=1": LONG_TEXT, "id=2": LONG_TEXT * 2, "id=3": "x"}
    )
    with ScratchDir(spark) as scratch, mock.patch.object(
        text_files, "_ADDRESS_HASHES", 1
    ):
        requested_df = scratch.pin(announced(spark, source).filter("file_id != 2"))
        chunks_df = read_deferred_files(requested_df, source.path, SPLITTING, scratch)
        assert reassemble_texts(chunks_df) == {1: LONG_TEXT, 3: "x"}


def test_missing_file_raises_unless_ignore_missing_files_is_set(spark, tmp_path):
    source = create_file_source(tmp_path / "inbox", {"id=1.txt": LONG_TEXT})
    missing_df = announced(spark, source).withColumn(
        "file_path", F.concat("file_path", F.lit(".gone"))
    )
    with ScratchDir(spark) as scratch:
        with pytest.raises(FileNotFoundError, match="id=1.txt.gone"):
            read_deferred_files(missing_df, source.path, SPLITTING, scratch)
        with plans.settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
            assert read_deferred_files(
                missing_df, source.path, SPLITTING, scratch
            ).isEmpty()
