"""Fault injection helpers that simulate a crash at a given write, or executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from courtledger.storage.table import Table


@contextmanager
def stopped_before_writing(table: Table) -> Iterator[None]:
    """Inject a failure just before ``table`` commits a new version; expect the block to raise."""
    original_publish = Table._publish

    def publish_or_fail(self: Table, version: object) -> None:
        if self.path == table.path:
            raise RuntimeError("stopped on purpose")
        original_publish(self, version)

    with mock.patch.object(Table, "_publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached data, forcing Spark to recompute them."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
