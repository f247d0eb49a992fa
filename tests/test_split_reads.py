"""Tests that parallel chunked reads match whole-file reads. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from courtledger.plans.sandbox import Sandbox
from courtledger.schemas import LINE
from courtledger.sources import mappings, reports
from courtledger.sources.csv_files import (
    CsvColumn,
    accepted_records,
    parse_csv_records,
    read_csv_files,
)
from courtledger.sources.text_files import CHUNK_NO, ChunkingConfig, read_text_files
from tests import plans
from tests.builders import nightly_line, page
from tests.compare import assert_same_rows, run_statement, to_tuples
from tests.odd_data import write_odd_dataset

BANNER = "PLAYOFFS / INCLUDES GAMES OF SUNDAY"


def override_split_size(spark, size_bytes):
    return plans.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size_bytes),
            "spark.sql.files.openCostInBytes": "0",
        },
    )


def write(folder, texts):
    for file_id, text in enumerate(texts):
        (folder / f"id={file_id}.txt").write_bytes(text.encode())
    return str(folder)


def generate_random_texts(fragments, count, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def test_chunks_reassemble_to_original_text(spark, tmp_path):
    texts = generate_random_texts(
        ["\ufeff", "a", "é𝔸", "\r", "\n", "\n", "\r\n"], 60, 30
    )
    folder = write(tmp_path, texts)
    (tmp_path / f"id={len(texts)}.txt.gz").write_bytes(
        gzip.compress(b"packed\nin\nlines\n")
    )
    with override_split_size(spark, 24):
        chunks_df = read_text_files(
            spark, folder, splitting=ChunkingConfig(from_bytes=4, lines=2)
        )
    reassembled = [""] * (len(texts) + 1)
    for file_id, text in to_tuples(
        chunks_df.orderBy(CHUNK_NO).select("file_id", "raw_text")
    ):
        assert text.count("\n") <= 2 or len(text.encode()) <= 4
        reassembled[file_id] += text
    assert reassembled == [*texts, "packed\nin\nlines\n"]


def test_large_report_uses_multiple_tasks_and_preserves_numbering(spark, tmp_path):
    pages = [
        page(
            *(nightly_line(pts=page_no, mp=line_no) for line_no in range(4, 704)),
            playoffs=page_no % 2 == 0,
        )
        for page_no in range(1, 31)
    ]
    folder = write(tmp_path, ["\n\n\n\n".join(pages).replace("\n", "\r\n")])
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with override_split_size(spark, 200_000), plans.settings(spark, no_coalesce_conf):
        files_df = read_text_files(
            spark, folder, splitting=ChunkingConfig(from_bytes=10**6, lines=500)
        )
        lines_df = reports.box_score_lines(
            reports.data_lines(files_df, reports.NIGHTLY)
        )
        rows = lines_df.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
    assert len({row["task"] for row in rows}) > 1 and len(rows) == 30 * 700
    for row in rows:
        assert (row["page_no"], row["line_no"]) == (
            row["points_scored"],
            row["minutes_played"],
        )
        assert (row["phase"] == "playoffs") == (row["page_no"] % 2 == 0)


@pytest.mark.parametrize(
    ("feed", "lines"), [(reports.NIGHTLY, 1), (reports.ARCHIVE, 7)]
)
def test_pages_and_phases_span_chunk_boundaries(spark, tmp_path, feed, lines):
    fragments = [
        nightly_line() + "\n",
        nightly_line()[:70],
        BANNER + "\n",
        " ",
        "\r\n",
        "\n\n\n",
    ]
    folder = write(
        tmp_path, generate_random_texts([*fragments, "\n", "\ufeff"], 60, 40)
    )
    with override_split_size(spark, 900):
        chunks_df = read_text_files(
            spark, folder, splitting=ChunkingConfig(from_bytes=100, lines=lines)
        )
    whole_files_df = read_text_files(spark, folder)
    assert CHUNK_NO not in whole_files_df.columns
    for parse in (reports.data_lines, reports.page_index):
        assert_same_rows(parse(chunks_df, feed), parse(whole_files_df, feed))


def test_parses_quoted_newline_at_split_boundary(spark, tmp_path):
    rows = [(str(i), 'say "hi",\r\n\n' * (i % 4) ** 3 + "end") for i in range(1, 13)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("no", "long\nremark"), *rows])
    folder = write(tmp_path, [buffer.getvalue()])
    with override_split_size(spark, 50):
        files_df = read_csv_files(spark, folder, ChunkingConfig(from_bytes=0))
    assert files_df.count() > 20
    mapping = {"no": CsvColumn("no"), "remark": CsvColumn("long\nremark")}
    records_df = accepted_records(parse_csv_records(files_df, mapping))
    assert_same_rows(
        records_df.select("record_no", *mapping), [(int(row[0]), *row) for row in rows]
    )


@pytest.mark.parametrize("lines", [1, 5])
def test_chunked_read_of_malformed_csv_matches_whole_file_read(spark, tmp_path, lines):
    bodies = generate_random_texts(
        ["1", ",", '"', '""', "é", "\r", "\n", "\n", "\r\n", "1,b\n"], 80, 40
    )
    headers = ["x,y\n", '\ufeff\n\n"y",x\r\n', "x\n", ""]
    texts = [headers[i % 4] + body for i, body in enumerate(bodies)]
    folder = write(tmp_path, [*texts, "", "\n" * 20, "x,y\n\n\n\n\n\n"])
    with override_split_size(spark, 48):
        chunks_df = read_csv_files(
            spark, folder, ChunkingConfig(from_bytes=5, lines=lines)
        )
    mapping = {"x": CsvColumn("x", "int", required=True), "y": CsvColumn("y")}
    whole_files_df = read_csv_files(spark, folder)
    assert_same_rows(
        parse_csv_records(chunks_df, mapping),
        parse_csv_records(whole_files_df, mapping),
    )


def test_chunked_read_of_corrupted_files_matches_reference_sql(spark, tmp_path):
    dataset = write_odd_dataset(tmp_path)
    chunking = ChunkingConfig(from_bytes=200, lines=9)
    sandbox = Sandbox(spark, dataset)
    archive_df = read_text_files(
        spark, sandbox.deliver("archive_reports"), splitting=chunking
    )
    lines_df = reports.box_score_lines(reports.data_lines(archive_df, reports.ARCHIVE))
    assert_same_rows(
        lines_df.select("file_id", "page_no", "line_no", *LINE),
        run_statement(dataset, "backfill_scan"),
    )
    files_df = read_csv_files(spark, sandbox.deliver("roster_files"), chunking)
    records_df = accepted_records(parse_csv_records(files_df, mappings.ROSTER))
    assert_same_rows(
        records_df.select("file_id", "record_no", *mappings.ROSTER),
        run_statement(dataset, "csv_mapped_import"),
    )
