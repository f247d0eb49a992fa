"""Atomic stage-and-swap writes on plain files.

Overwriting a Parquet directory in place loses data if the job fails, or if the job reads from that
same directory. Every write therefore goes to a new directory under ``data/``, and is committed only
when a small manifest under ``versions/`` lists the directories that now make up the table.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.dates import utc_day
from courtledger.schemas import Columns, conform_to_schema, to_ddl
from courtledger.session import defaults, overridden, task_slots
from courtledger.storage.folders import Folder, OwnedFolder

PARTITION = "period"
UNDATED_PARTITION = "undated"
DATA_DIR = "data"
# Each task sorts the rows it rewrites, which expand to roughly 30 times their on-disk size.
REWRITE_BYTES_PER_TASK = 16 * 1024**2
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Partition names are prefixes of an ISO date.
_PARTITION_NAME_LENGTHS = {"month": len("yyyy-mm"), "day": len("yyyy-mm-dd")}
_DATE_BOUNDS = ("0001-01-01", "9999-12-31")
# A small write can span many days. By default, AQE would have one task write all those files.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A row's physical location: its directory as listed in the manifest, file, and 0-based row index.
LOCATION_COLUMNS: Columns = {
    "folder": "string",
    "file_name": "string",
    "written_at": "timestamp",
    "row_in_file": "bigint",
}
# Each row group uses the smallest of 12 Bloom filter sizes that meets a 0.01% false positive rate.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{column}": "true",
    "parquet.bloom.filter.fpp#{column}": "0.0001",
    "parquet.bloom.filter.candidates.number#{column}": "12",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 * 1024**2),
    "parquet.block.row.count.limit": "1000000",
}


class PartitionSegment(NamedTuple):
    """The immutable subset of a partition's rows that is stored in one directory."""

    partition: str
    folder: str

    @property
    def is_own(self) -> bool:
        """Whether the directory is managed by the table rather than external (adopted)."""
        return self.folder.startswith(f"{DATA_DIR}/")


@dataclass(frozen=True)
class Version:
    """A manifest that maps each partition to its directories.

    Managed directories use paths relative to the table; external ones use fully qualified paths.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    period: str | None = None
    buckets: int = 1
    split_by: str | None = None

    def followed_by(self, folders: dict[str, list[str]]) -> Version:
        """Return the next version, consisting of ``folders``."""
        return replace(self, number=self.number + 1, folders=folders)


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema, partitioned by the month or day of ``dated_by`` if it is set.

    ``bucketed_by`` hashes a column to subdivide each period into ``buckets`` partitions.
    ``split_by`` subpartitions further by the values of a low-cardinality column.
    ``sorted_by`` sets the sort order within each file and disables rebalancing on write.
    ``searched_by`` adds a Bloom filter on that column to every row group.
    """

    spark: SparkSession
    path: str
    columns: Columns
    dated_by: str | None = None
    period: str = "month"
    sorted_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    bucketed_by: str | None = None
    buckets: int = 1
    split_by: str | None = None
    searched_by: str | None = None

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def version(self) -> Version:
        """Return the current version; version 0 means the table has never been written."""
        current = self._last_version()
        if current.period != self.period:
            raise ValueError(
                f"{self.path} is kept by {current.period}, not by {self.period}."
            )
        if current.buckets != self.buckets:
            raise ValueError(
                f"{self.path} has {current.buckets} buckets, not {self.buckets}."
            )
        if current.split_by != self.split_by:
            raise ValueError(
                f"{self.path} is split by {current.split_by}, not {self.split_by}."
            )
        return current

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._versions().has(_version_file_name(1))

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(self.version().folders)

    def parts(
        self, partitions: Collection[str] | None = None
    ) -> list[PartitionSegment]:
        """Return the current segments of ``partitions`` (default: all), oldest first in each."""
        return [
            PartitionSegment(name, folder)
            for name, folders in sorted(self.version().folders.items())
            if partitions is None or name in partitions
            for folder in folders
        ]

    def partition(self) -> Column:
        """Return an expression for each row's partition name; names sort chronologically."""
        components = [self._period_name()]
        if self.buckets > 1:
            components.append(F.pmod(F.xxhash64(self.bucketed_by), self.buckets))
        if self.split_by:
            # Only short lowercase alphanumeric values are safe in a directory name; hash the rest.
            value = F.col(self.split_by).cast("string")
            hashed = F.concat_ws("-", F.lit("other-value"), F.sha2(value, 256))
            components.append(
                F.when(value.rlike(r"^[a-z0-9]{1,32}\z"), value).otherwise(hashed)
            )
        return F.concat_ws("_", *components)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to. Their count is bounded by periods and buckets.

        A key may be stored under any ``split_by`` value, so every existing subpartition is included.
        """
        if self.split_by:
            periods = replace(self, split_by=None).partitions_of(df)
            return {
                name for name in self.partitions() if name.rpartition("_")[0] in periods
            }
        return {row[0] for row in df.select(self.partition()).distinct().collect()}

    def folders(self) -> list[str]:
        """Return the managed directories of the current version, for external readers."""
        return [
            f"{self.path}/{segment.folder}"
            for segment in self.parts()
            if segment.is_own
        ]

    def unused_folders(self) -> list[str]:
        """Return directories orphaned by replaced or failed writes; delete only when no job runs."""
        data_path = f"{self.path}/{DATA_DIR}"
        all_folders = {
            f"{data_path}/{write_dir}/{name}"
            for write_dir in Folder(self.spark, data_path).names()
            for name in Folder(self.spark, f"{data_path}/{write_dir}").names()
            if name.startswith(f"{PARTITION}=")
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the current rows. Later writes do not affect the result."""
        segments = self.parts(partitions)
        managed_df = self._read_own(
            [segment.folder for segment in segments if segment.is_own]
        )
        return reduce(
            DataFrame.union, (df for _, df in self._read_adopted(segments)), managed_df
        )

    def read_located(self, segments: Collection[PartitionSegment]) -> DataFrame:
        """Read ``segments`` of a Parquet table, adding the :data:`LOCATION_COLUMNS`."""
        scans = [(F.lit(folder), df) for folder, df in self._read_adopted(segments)]
        if managed_paths := [
            f"{self.path}/{segment.folder}" for segment in segments if segment.is_own
        ]:
            folder = F.substring_index(
                F.substring_index("_metadata.file_path", "/", -4), "/", 3
            )
            scans.append((folder, self._scan(managed_paths)))
        metadata_columns = (
            "_metadata.file_path",
            "_metadata.file_modification_time",
            "_metadata.row_index",
        )
        located_dfs = (
            df.select("*", folder, *metadata_columns) for folder, df in scans
        )
        return reduce(
            DataFrame.union,
            located_dfs,
            conform_to_schema(self._scan([]), self.columns | LOCATION_COLUMNS),
        )

    def adopt(self, path: str) -> None:
        """Initialize the table from existing external files without copying them.

        The files are never modified, and missing columns are read as null. A partition moves to
        the table's managed directories the first time it is overwritten.
        """
        current = self.version()
        if current.folders:
            raise FileExistsError(f"{self.path} already holds rows.")
        source_path = Folder(self.spark, path).address()
        source_partitions = self.partitions_of(self._scan([source_path]))
        self._publish(
            current.followed_by({name: [source_path] for name in source_partitions})
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append ``df``, creating the table if needed, and return the rows written."""
        return self.replace(df, partitions=())

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        carried: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically drop ``partitions`` (default: all), add ``df``, and return the rows written.

        ``df`` may be derived from the table itself. ``carried`` holds rows retained from the table's
        existing files; they are rewritten without a shuffle, with a capped input size per task.
        """
        conf = {}
        if carried is not None:
            session_max_bytes = (
                self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            conf[_MAX_PARTITION_BYTES_KEY] = str(
                min(session_max_bytes, REWRITE_BYTES_PER_TASK)
            )
        with overridden(self.spark, conf):
            staged = self.stage(df, arranged=carried)
        return self.swap(staged, partitions)

    def stage(
        self, df: DataFrame | None = None, arranged: DataFrame | None = None
    ) -> list[PartitionSegment]:
        """Write uncommitted files that stay invisible to readers until :meth:`swap`.

        ``df`` is rebalanced into evenly sized files. ``arranged`` is written without a shuffle, so
        each of its tasks writes one file per table partition that it has rows for.
        """
        options = {"ignoreNullFields": "false"} | (
            {"maxRecordsPerFile": 0} if df is None else {}
        )
        prepared_dfs = [] if df is None else [self._evened(self._placed(df))]
        prepared_dfs += [] if arranged is None else [self._placed(arranged)]
        df = reduce(DataFrame.union, prepared_dfs)
        if sort_columns := self.sorted_by or [
            name for name in (self.bucketed_by, self.dated_by) if name
        ]:
            df = df.sortWithinPartitions(PARTITION, *sort_columns)
        if self.file_format == "parquet":
            options["compression"] = "zstd"
        if self.searched_by:
            options |= {
                k.format(column=self.searched_by): v
                for k, v in _BLOOM_FILTER_OPTIONS.items()
            }
        writer = (
            df.write.format(self.file_format).options(**options).partitionBy(PARTITION)
        )
        staging_dir = OwnedFolder(self.spark, f"{self.path}/{DATA_DIR}")
        with defaults(df.sparkSession, _SMALL_WRITE_CONF if self.dated_by else {}):
            self._save(writer, staging_dir)
        staged = [
            PartitionSegment(
                name.removeprefix(f"{PARTITION}="),
                f"{DATA_DIR}/{staging_dir.name}/{name}",
            )
            for name in staging_dir.names()
            if name.startswith(f"{PARTITION}=")
        ]
        if not staged:
            staging_dir.remove()
        return staged

    def swap(
        self, staged: list[PartitionSegment], partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Drop ``partitions`` (default: all), commit ``staged``, and return the rows added."""
        current = self.version()
        dropped = current.folders if partitions is None else partitions
        folders = {
            name: paths
            for name, paths in current.folders.items()
            if name not in dropped
        }
        folders |= {
            name: [*folders.get(name, []), new_folder] for name, new_folder in staged
        }
        if folders != current.folders or current.number == 0:
            self._publish(current.followed_by(folders))
        return self.read_staged(staged)

    def read_staged(self, staged: list[PartitionSegment]) -> DataFrame:
        """Read the rows written by :meth:`stage`, whether or not they have been committed."""
        return self._scan([f"{self.path}/{segment.folder}" for segment in staged])

    def clear(self) -> None:
        """Truncate the table."""
        current = self.version()
        if current.folders:
            self._publish(current.followed_by({}))

    def repartition(self) -> bool:
        """Migrate to the configured period, buckets and split; return whether the layout changed.

        Rows are staged and committed like any other write, so the old layout applies until then.
        """
        previous = self._last_version()
        stored_table = replace(
            self,
            period=previous.period,
            buckets=previous.buckets,
            split_by=previous.split_by,
        )
        if stored_table == self:
            return False
        folders = previous.folders
        if self.dated_by or replace(stored_table, period=self.period) != self:
            # Read as a plain Table so the old files do not have to follow Spark's bucketing.
            folders = {
                name: [new_folder]
                for name, new_folder in self.stage(Table(**vars(stored_table)).read())
            }
        self._publish(
            Version(
                previous.number + 1, folders, self.period, self.buckets, self.split_by
            )
        )
        return True

    def _last_version(self) -> Version:
        versions_dir = self._versions()

        def is_missing(version_number: int) -> bool:
            return not versions_dir.has(_version_file_name(version_number))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._read_version(latest)

    def _read_version(self, version_number: int) -> Version:
        if version_number == 0:
            return Version(
                period=self.period, buckets=self.buckets, split_by=self.split_by
            )
        manifest = json.loads(
            self._versions().read_text(_version_file_name(version_number))
        )
        return Version(
            **{name: manifest[name] for name in manifest.keys() & asdict(Version())}
        )

    def _day(self) -> Column:
        is_date = self.columns[self.dated_by] == "date"
        return F.col(self.dated_by) if is_date else utc_day(self.dated_by)

    def _is_undated(self) -> Column:
        return self._day().isNull() | ~self._day().between(
            *map(_date_literal, _DATE_BOUNDS)
        )

    def _period_name(self) -> Column:
        if self.dated_by is None:
            return F.lit(UNDATED_PARTITION)
        name = F.substring(
            self._day().cast("string"), 1, _PARTITION_NAME_LENGTHS[self.period]
        )
        return F.when(self._is_undated(), UNDATED_PARTITION).otherwise(name)

    def _is_in(self, partitions: list[str]) -> Column:
        partition_filter = self.partition().isin(partitions)
        if self.dated_by is None:
            return partition_filter
        # Unlike the derived partition name, a plain date range lets Parquet skip row groups.
        periods = {name.partition("_")[0] for name in partitions}
        date_filter = (
            self._is_undated() if UNDATED_PARTITION in periods else F.lit(False)
        )
        if dated_periods := sorted(periods - {UNDATED_PARTITION}):
            end_date = (
                _date_literal(dated_periods[-1])
                if self.period == "day"
                else F.last_day(_date_literal(dated_periods[-1]))
            )
            date_filter |= self._day().between(
                _date_literal(dated_periods[0]), end_date
            )
        return date_filter & partition_filter

    def _read_own(self, folders: list[str]) -> DataFrame:
        return self._scan([f"{self.path}/{folder}" for folder in folders])

    def _read_adopted(
        self, segments: Iterable[PartitionSegment]
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield each external directory with a single scan of all its requested partitions."""
        partitions_by_folder = defaultdict(list)
        for segment in segments:
            if not segment.is_own:
                partitions_by_folder[segment.folder].append(segment.partition)
        for folder, partitions in partitions_by_folder.items():
            yield folder, self._scan([folder]).filter(self._is_in(partitions))

    def _evened(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df``, merging small partitions and splitting large ones to even file sizes."""
        if self.sorted_by:
            return df
        rebalance_keys = {
            f"_spread_{index}": key for index, key in enumerate(self._spread_by())
        }
        return (
            df.withColumns(rebalance_keys)
            .hint("rebalance", *rebalance_keys)
            .select(*df.columns)
        )

    def _spread_by(self) -> list[Column]:
        return (
            [F.col(PARTITION)]
            if self.dated_by or self.bucketed_by or self.split_by
            else []
        )

    def _save(self, writer: DataFrameWriter, folder: Folder) -> None:
        writer.save(folder.address(), mode="append")

    def _placed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.columns).withColumn(
            PARTITION, self.partition()
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(
                self.spark.range(1).drop("id").limit(0), self.columns
            )
        # By default, Spark launches one file-listing task per directory.
        with defaults(
            self.spark, {_LISTING_PARALLELISM_KEY: str(task_slots(self.spark))}
        ):
            return self.spark.read.load(folders, self.file_format, to_ddl(self.columns))

    def _publish(self, version: Version) -> None:
        self._versions().publish_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")


def _date_literal(text: str) -> Column:
    return F.lit(text).cast("date")


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
