"""A minimal Hadoop FileSystem wrapper that works on any storage Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def address(self) -> str:
        """Return the fully qualified path, in the form Spark accepts."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self._fs.exists(self._path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        target_path = self._path.suffix(f"/{name}")
        if self._fs.exists(target_path):
            raise FileExistsError(target_path.toString())
        temp_path = self._path.suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class OwnedFolder(Folder):
    """A randomly named directory created by this process. No other directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self.create()

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
