"""Read CSV files using a mapping from target columns to header names.

Spark's CSV reader applies one column order to all files and does not expose a record's field
count. Column order varies between these files, and records with extra fields must be rejected,
so they are parsed with Spark's string functions instead (RFC 4180). Each file is parsed
independently, so malformed quoting in one file cannot affect another.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.evaluation import evaluate_once
from courtledger.schemas import Columns
from courtledger.sources.csv_runs import runs_of_pieces, runs_of_texts
from courtledger.sources.text_files import (
    CHUNK_NO,
    ChunkingConfig,
    read_text_files,
    split_whole_and_chunked,
)

_FIELD_AND_COMMA = r'((?:"[^"]*+"|[^",]++|")*+),'

# The pattern a raw value must match to be cast to each SQL type.
_TYPE_PATTERNS = {
    "bigint": r"^\d{1,18}\z",
    "int": r"^\d{1,9}\z",
    "double": r"^-?(\d+\.?\d*|\.\d+)\z",
    "boolean": r"(?i)^(0|1|true|false)\z",
    "date": r"^(?!0000)\d{4}-\d{2}-\d{2}\z",
}


@dataclass(frozen=True)
class CsvColumn:
    """The source header, SQL type and validation rules of a target column.

    A value that cannot be cast becomes null, or rejects the record if the column is ``strict``.
    A ``required`` column rejects the record whenever it would be null.
    """

    header: str
    sql_type: str = "string"
    strict: bool = False
    required: bool = False


CsvMapping = Mapping[str, CsvColumn]


def mapped_columns(mapping: CsvMapping) -> Columns:
    """Return the names and types of a mapping's target columns."""
    return {target: column.sql_type for target, column in mapping.items()}


def read_csv_files(
    spark: SparkSession, path: str, splitting: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Read the files under ``path``, including empty ones so that they can be reported."""
    return read_text_files(spark, path, with_empty=True, splitting=splitting)


def parse_csv_records(files: DataFrame, mapping: CsvMapping) -> DataFrame:
    """Parse ``raw_text`` into ``(record_no, record, reason)`` and the typed target columns.

    ``reason`` is null for valid records. A file that is empty or is missing a column produces
    a single row with ``record_no`` 0 that contains its header.
    """
    file_columns = [
        name for name in files.columns if name not in ("raw_text", CHUNK_NO)
    ]
    raw_value_exprs = [
        f"nullif({_unquote_sql(f'get(fields, places[{index}] - 1)')}, '') AS `{target}`"
        for index, target in enumerate(mapping)
    ]
    cells = F.expr(f"struct(size(fields) AS _count, {', '.join(raw_value_exprs)})")
    cast_exprs = [
        f"{_cast_column_sql(target, column)} AS `{target}`"
        for target, column in mapping.items()
    ]
    return (
        _split_records(files, mapping)
        .selectExpr("*", f"{_split_fields_sql('record')} AS fields")
        .withColumn("_cells", evaluate_once(cells))
        .selectExpr(
            *file_columns,
            "record_no",
            "record",
            f"{_reject_reason_sql(mapping)} AS reason",
            *cast_exprs,
        )
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("reason IS NULL").drop("record", "reason", "file_path")


def _split_records(files: DataFrame, mapping: CsvMapping) -> DataFrame:
    """Split files into records, with the header's ``width`` and column positions (``places``)."""
    whole_files, chunks = split_whole_and_chunked(files)
    record_runs = runs_of_texts(whole_files)
    if chunks is not None:
        record_runs = record_runs.unionByName(runs_of_pieces(chunks))
    header_sql = (
        f"transform({_split_fields_sql('heading')}, name -> {_unquote_sql('name')})"
    )
    positions = [
        F.array_position("header", column.header).cast("int")
        for column in mapping.values()
    ]
    file_reason = F.when(
        F.isnull("heading") & (F.size("records") == 0), "empty_file"
    ).when(F.array_contains("places", 0), "missing_column")
    records_sql = "CASE WHEN file_reason IS NULL THEN records WHEN first_no = 0 THEN array(heading) END"
    return (
        record_runs.withColumn("header", F.expr(header_sql))
        .withColumns({"places": F.array(*positions), "width": F.size("header")})
        .withColumn("file_reason", file_reason)
        .selectExpr("*", f"posexplode({records_sql}) AS (record_no, record)")
        .withColumn("record_no", F.col("first_no") + F.col("record_no"))
        .filter("record_no > 0 OR file_reason IS NOT NULL")
    )


def _split_fields_sql(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), r'{_FIELD_AND_COMMA}', 1)"


def _unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _cast_column_sql(target: str, column: CsvColumn) -> str:
    raw_value = f"_cells.`{target}`"
    if column.sql_type == "string":
        return raw_value
    typed_value = f"try_cast({raw_value} AS {column.sql_type})"
    return f"IF({raw_value} RLIKE r'{_TYPE_PATTERNS[column.sql_type]}', {typed_value}, NULL)"


def _reject_reason_sql(mapping: CsvMapping) -> str:
    checks = [
        "WHEN file_reason IS NOT NULL THEN file_reason",
        "WHEN _cells._count != width THEN 'field_count'",
    ]
    for target, column in mapping.items():
        if column.required or column.strict:
            should_validate = (
                "true" if column.required else f"_cells.`{target}` IS NOT NULL"
            )
            is_invalid = (
                f"{should_validate} AND {_cast_column_sql(target, column)} IS NULL"
            )
            checks.append(f"WHEN {is_invalid} THEN 'bad_{target}'")
    return f"CASE {' '.join(checks)} END"
