"""Spark session helpers: default configuration, temporary overrides and parallel execution."""

from __future__ import annotations

import shutil
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so the library works with any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Reports are small files, and every micro-batch reuses the same few hundred codegen classes.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHIP_LIBRARY_LOCK = Lock()
_CONF_OVERRIDE_LOCK = Lock()
# Keyed by (session, config key): the number of active overrides, and the value to restore.
_CONF_OVERRIDE_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("courtledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    archive_base = Path(SparkFiles.getRootDirectory(), "outgoing", package_dir.name)
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not archive_base.parent.exists():
            zip_path = shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
            spark.sparkContext.addPyFile(zip_path)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override ``settings``, restoring each when its last concurrent override exits."""
    with _CONF_OVERRIDE_LOCK:
        for key, value in settings.items():
            _ORIGINAL_CONF_VALUES.setdefault((spark, key), spark.conf.get(key, None))
            _CONF_OVERRIDE_COUNTS[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            for key in settings:
                _CONF_OVERRIDE_COUNTS[spark, key] -= 1
                if _CONF_OVERRIDE_COUNTS[spark, key]:
                    continue
                del _CONF_OVERRIDE_COUNTS[spark, key]
                if (original := _ORIGINAL_CONF_VALUES.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def task_slots(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps concurrently and return their results. They must write to different locations.

    Waits for every step to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
