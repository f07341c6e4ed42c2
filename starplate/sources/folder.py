"""Helpers for directories and small text files on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.starplate.bytesPerBatch"
BATCH_BYTES_PER_CORE = 256 << 20


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for all unprocessed files, in micro-batches so that progress is saved incrementally.

    Each batch is limited to ``BATCH_BYTES_SETTING`` bytes, unless it consists of a single larger file.
    """
    batch_bytes = spark.conf.get(
        BATCH_BYTES_SETTING,
        str(BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    # By default a file stream skips files that are a week older than the newest one it has seen.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


class Folder:
    """A directory accessed through the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def make(self) -> str:
        """Create the directory if needed and return its fully qualified URI, which resolves the same on every node."""
        self._files.mkdirs(self._root)
        return self._files.makeQualified(self._root).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern."""
        matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the matching file whose name sorts last, or None if no file matches."""
        matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        if not matches:
            return None
        stream = self._files.open(matches[-1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, target_name: str) -> None:
        """Rename a path, raising ``FileExistsError`` if the target exists or the rename fails."""
        target_path = self._hadoop_path(self._root, target_name)
        if self._files.exists(target_path) or not self._files.rename(
            self._hadoop_path(self._root, source_name), target_path
        ):
            raise FileExistsError(target_path.toString())
