"""Read source text files as one row per small file and one row per chunk of a large file.

Metadata is encoded as tags in the file name, such as ``id=12_league=7_at=1705291200000000.txt``:
the file ID, the league ID and the download time in epoch microseconds. An untagged file defaults
to league 0 and its modification time, and its ID is a hash of its path and that time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.operators.keyed import join_lookup
from courtledger.session import task_slots
from courtledger.storage.scratch import ScratchDir, pin

# The 1-based index of a chunk within its file. Null for files that are read whole.
CHUNK_NO = "piece_no"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_SCHEMA = "value string"
_BYTES_PER_TASK = 16 * 1024**2
_BYTE_ORDER_MARK = "\ufeff"
# File extensions that Spark's text reader treats as compressed.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# Number of URI hash buckets used to select files from a directory.
_ADDRESS_HASHES = 1 << 16

_Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChunkingConfig:
    """Files larger than ``from_bytes`` are read in chunks of at most ``lines`` complete lines."""

    from_bytes: int = _BYTES_PER_TASK
    lines: int = 8192


def read_text_files(
    spark: SparkSession,
    path: str,
    with_empty: bool = False,
    splitting: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Recursively read every UTF-8 file under ``path``, which may be a glob, with any extension.

    Returns ``(file_id, league_id, received_at, file_path, raw_text)``. Small files are read whole,
    many per task. Large files are chunked across tasks, and if there are any, the result also has
    the :data:`CHUNK_NO` column. A file's chunks concatenate to its text, and the report and CSV
    parsers return the same rows either way. Zero-byte files are skipped unless ``with_empty``.
    """
    scan = spark.read.schema(_SCHEMA).text(
        path, wholetext=True, recursiveFileLookup=True
    )
    files = _texts(scan, path, F.lit(True), splitting, pin)
    if with_empty:
        files = files.unionByName(
            _find_empty_files(scan, files), allowMissingColumns=True
        )
    return files


def defer_large_files(scan: DataFrame, splitting: ChunkingConfig) -> DataFrame:
    """Convert a batch or streaming scan with :data:`BINARY_FILE_SCHEMA` to the text file schema.

    Large and compressed files are not opened. Their ``raw_text`` is null until
    :func:`read_deferred_files` reads them.
    """
    scan = scan.select("content", "_metadata")
    is_deferred = _is_large(splitting) | F.col("_metadata.file_name").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    small_files = _with_file_metadata(scan.filter(~is_deferred), F.col("content"))
    return small_files.union(_with_file_metadata(scan.filter(is_deferred), F.lit(None)))


def read_deferred_files(
    files: DataFrame, path: str, splitting: ChunkingConfig, scratch: ScratchDir
) -> DataFrame:
    """Read the ``files`` whose ``raw_text`` is null from ``path``, like :func:`read_text_files`.

    Other files in the directory are pruned without being opened, except on a hash collision with
    a deferred file. A missing deferred file is an error, unless the session ignores missing files.
    """
    spark = files.sparkSession
    is_deferred = F.isnull("raw_text")
    deferred = (
        files.filter(is_deferred)
        .drop("raw_text")
        .withColumn("file", normalize_file_uri())
    )
    hashes = [
        row[0] for row in deferred.select(_uri_hash("file_path")).distinct().collect()
    ]
    if not hashes:
        return files
    deferred = scratch.pin(deferred.distinct())
    if spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() != "true":
        existing_files = list_files(spark, path).select(
            normalize_file_uri().alias("file")
        )
        if missing_file := deferred.join(existing_files, "file", "left_anti").first():
            raise FileNotFoundError(
                f"{missing_file['file_path']} was removed before it was read."
            )

    scan = spark.read.schema(_SCHEMA).text(
        path, wholetext=True, recursiveFileLookup=True
    )
    is_candidate = _uri_hash("_metadata.file_path").isin(hashes)
    texts = _texts(scan, path, is_candidate, splitting, scratch.pin)
    content_columns = [name for name in texts.columns if name not in deferred.columns]
    texts = texts.select(normalize_file_uri().alias("file"), *content_columns)
    loaded_files = join_lookup(texts, deferred, ["file"], "inner").drop("file")
    return files.filter(~is_deferred).unionByName(
        loaded_files, allowMissingColumns=True
    )


def split_whole_and_chunked(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(whole_files, chunks)``, where ``chunks`` is None if there is no chunk column."""
    if CHUNK_NO not in files.columns:
        return files, None
    return files.filter(F.isnull(CHUNK_NO)).drop(CHUNK_NO), files.filter(
        F.isnotnull(CHUNK_NO)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files under ``path`` with their ``modified_at``, without opening them.

    As with a streaming source, a glob that matches nothing yet is not an error.
    """
    try:
        listing = spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS modified_at",
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listing = spark.sql(
            "SELECT string(NULL) AS path, timestamp(NULL) AS modified_at LIMIT 0"
        )
    return listing.select(*_file_metadata_columns(), "modified_at").coalesce(
        task_slots(spark)
    )


def normalize_file_uri(path: str = "file_path") -> Column:
    """Normalize a file URI so that paths from streams and listings compare equal."""
    return F.replace(path, F.lit(":///"), F.lit(":/"))


def tagged_name_prefix(**tags: Column) -> Column:
    """Build a file name prefix that encodes ``tags`` as ``key=value`` pairs."""
    return F.concat_ws(
        "_", *(F.concat(F.lit(f"{tag}="), value) for tag, value in tags.items())
    )


def _texts(
    scan: DataFrame,
    path: str,
    file_filter: Column,
    splitting: ChunkingConfig,
    materialize: _Materializer,
) -> DataFrame:
    """Read the files matching ``file_filter`` from a whole-text ``scan``, chunking large ones."""
    spark = scan.sparkSession
    is_large = _is_large(splitting)
    total_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    # Spark assumes a 4 MB open cost per file, which would limit each task to 32 small reports.
    num_tasks = total_bytes // _BYTES_PER_TASK + spark.sparkContext.defaultParallelism
    files = _with_file_metadata(
        scan.filter(file_filter & ~is_large), F.col("value")
    ).coalesce(num_tasks)
    # Files are pruned at planning time, so this check does not open any.
    if (
        total_bytes <= splitting.from_bytes
        or not scan.filter(file_filter & is_large).rdd.getNumPartitions()
    ):
        return files
    lines = spark.read.schema(_SCHEMA).text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    chunks = _pieces(lines.filter(file_filter & is_large), splitting.lines, materialize)
    return files.unionByName(chunks, allowMissingColumns=True)


def _is_large(splitting: ChunkingConfig) -> Column:
    return F.col("_metadata.file_size") > splitting.from_bytes


def _uri_hash(path: str) -> Column:
    return F.pmod(F.xxhash64(normalize_file_uri(path)), _ADDRESS_HASHES)


def _with_file_metadata(scan: DataFrame, text: Column) -> DataFrame:
    metadata_columns = _file_metadata_columns(
        "_metadata.file_path", "_metadata.file_modification_time"
    )
    return scan.select(*metadata_columns, text.cast("string").alias("raw_text"))


def _pieces(lines: DataFrame, max_lines: int, materialize: _Materializer) -> DataFrame:
    """Concatenate the lines of each file split into chunks, numbered across the whole file."""
    chunk_keys = ["path", "split", "lot"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    chunks = materialize(
        lines.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS modified_at",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_no",
            "value",
        )
        .withColumn("lot", F.expr(f"line_no DIV {max_lines}"))
        .groupBy(*chunk_keys, "modified_at", "file_size")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .withColumn("bytes", F.octet_length("text") + 1)
    )
    # The line reader reports neither a byte-order mark nor a missing trailing newline. Infer them
    # from the file size: a BOM leaves three bytes uncounted, and a missing newline overcounts one.
    file_window = Window.partitionBy("path")
    chunk_no = F.row_number().over(file_window.orderBy("split", "lot"))
    size_diff = F.col("file_size") - F.sum("bytes").over(file_window)
    needs_bom = (chunk_no == 1) & size_diff.isin(2, 3)
    lacks_trailing_newline = (
        chunk_no == F.count("*").over(file_window)
    ) & size_diff.isin(-1, 2)
    chunk_metadata = chunks.select(
        *chunk_keys,
        chunk_no.alias(CHUNK_NO),
        F.when(needs_bom, _BYTE_ORDER_MARK).otherwise("").alias("before"),
        F.when(lacks_trailing_newline, "").otherwise("\n").alias("after"),
    )
    raw_text = F.concat("before", "text", "after").alias("raw_text")
    return chunks.join(materialize(chunk_metadata), chunk_keys).select(
        *_file_metadata_columns(), raw_text, CHUNK_NO
    )


def _find_empty_files(scan: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the scan's input files that produced no rows. The file list stays in the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession.sparkContext._jvm
    to_scala_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray
    paths = to_scala_seq(scan._jdf.inputFiles())
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    input_files = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).selectExpr(
        "replace(value, ':///', ':/') AS path", "timestamp(NULL) AS modified_at"
    )
    empty_files = input_files.join(
        loaded_files.selectExpr("file_path AS path"), "path", "left_anti"
    )
    return empty_files.select(*_file_metadata_columns(), F.lit("").alias("raw_text"))


def _file_metadata_columns(
    path: str = "path", modified_at: str = "modified_at"
) -> list[Column]:
    def extract_tag(name: str) -> Column:
        file_name = F.substring_index(path, "/", -1)
        return F.regexp_extract(file_name, rf"(?:^|_){name}=(-?\d+)", 1).try_cast(
            "bigint"
        )

    return [
        F.coalesce(extract_tag("id"), F.xxhash64(path, modified_at)).alias("file_id"),
        F.coalesce(extract_tag("league"), F.lit(0)).alias("league_id"),
        F.coalesce(F.timestamp_micros(extract_tag("at")), modified_at).alias(
            "received_at"
        ),
        F.col(path).alias("file_path"),
    ]
