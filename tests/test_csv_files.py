"""Test CSV reading and parsing. The malformed files are synthetic."""

import csv
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from courtledger.sources import mappings
from courtledger.sources.csv_files import (
    CsvColumn,
    accepted_records,
    parse_csv_records,
    read_csv_files,
)
from tests.builders import text_files
from tests.compare import assert_same_rows, to_tuples

HEADER = "id,full_name,first_name,last_name,is_active"
CELLS = st.text('a ,"\r\n\\é𝔸', max_size=6)


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.tuples(CELLS, CELLS, CELLS), min_size=10, max_size=30))
def test_csv_writer_output_round_trips(spark, rows):
    file_contents = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([("x", "y", "z"), *rows])
        file_contents.append(buffer.getvalue())
    mapping = {"last": CsvColumn("z"), "first": CsvColumn("x")}
    records_df = accepted_records(
        parse_csv_records(text_files(spark, *file_contents), mapping)
    )
    expected = [
        (record_no, z or None, x or None) for record_no, (x, _, z) in enumerate(rows, 1)
    ]
    assert_same_rows(records_df.select("record_no", "last", "first"), expected * 2)


def test_columns_are_resolved_by_header_name_per_file(spark):
    files_df = text_files(
        spark,
        f"\ufeff{HEADER}\r\n\r\n1,Ari Stone, Ari,,TRUE\r\n",
        'is_active,last_name,club,first_name,full_name,"id",id\n,Moss,X,Gale,"",007,8',
    )
    assert_same_rows(
        accepted_records(parse_csv_records(files_df, mappings.ROSTER)).select(
            *mappings.ROSTER
        ),
        [(1, "Ari Stone", " Ari", None, True), (7, None, "Gale", "Moss", None)],
    )


def test_invalid_records_and_files_have_rejection_reason(spark):
    reason_by_record = {
        "1,a,b,c": "field_count",
        "1,a,b,c,1,": "field_count",
        ",a,b,c,1": "bad_id",
        "-1,a,b,c,1": "bad_id",
        f"{10**18},a,b,c,1": "bad_id",
        "1,a,b,c,yes": "bad_is_active",
        f"{10**18 - 1},a,b,c,False": None,
    }
    files_df = text_files(
        spark, "\n".join([HEADER, *reason_by_record]), "ID,full_name\n1,a\n2,b", "\n"
    )
    assert_same_rows(
        parse_csv_records(files_df, mappings.ROSTER).select("record", "reason"),
        [
            *reason_by_record.items(),
            ("ID,full_name", "missing_column"),
            (None, "empty_file"),
        ],
    )


def test_lenient_columns_parse_invalid_values_as_null(spark):
    mapping = {
        "born": CsvColumn("b", "date"),
        "weight": CsvColumn("w", "int"),
        "jersey": CsvColumn("j"),
    }
    text = "b,w,j\n2000-02-29,200,00\n2001-02-29,2000000000,0\n2000-2-1, 7,"
    assert_same_rows(
        accepted_records(parse_csv_records(text_files(spark, text), mapping)).select(
            *mapping
        ),
        [(date(2000, 2, 29), 200, "00"), (None, None, "0"), (None, None, None)],
    )


def test_long_field_parses_despite_unclosed_quote_in_another_file(spark):
    long_value = 'say "hi",\n' * 50_000
    escaped_value = long_value.replace('"', '""')
    files_df = text_files(
        spark, f'{HEADER}\n1,"open,b,c,1\n', f'{HEADER}\n2,"{escaped_value}",b,c,1'
    )
    records_df = accepted_records(parse_csv_records(files_df, mappings.ROSTER)).filter(
        "file_id = 2"
    )
    assert to_tuples(records_df.select("id", "full_name")) == [(2, long_value)]


def test_zero_byte_file_is_reported_as_empty(spark, tmp_path):
    (tmp_path / "id=4.csv").touch()
    (tmp_path / "_SUCCESS").touch()
    records_df = parse_csv_records(
        read_csv_files(spark, str(tmp_path)), mappings.ROSTER
    )
    assert to_tuples(records_df.select("file_id", "reason")) == [(4, "empty_file")]
