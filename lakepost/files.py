"""Small-file I/O on any file system available through Spark's Hadoop configuration."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty marker file if it does not already exist."""
        self._system.createNewFile(self._path)

    def move_to(self, path: str) -> None:
        """Move a file or directory to ``path``, which must not already exist."""
        target = Location(self._spark, path)._path
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path, target) and self.exists():
            raise OSError(f"cannot move {self._text} to {path}")

    def publish(self, content: bytes) -> None:
        """Create the file atomically. It must not already exist.

        If two writers race, one fails on HDFS, where rename never overwrites, and on local file
        systems that support hard links. Most object stores do not offer this guarantee.
        """
        temp_path = Location(
            self._spark, f"{self._text}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        is_local = self._system.getUri().getScheme() == "file"
        if is_local and _try_hard_link(
            temp_path.toUri().getPath(), self._path.toUri().getPath()
        ):
            return
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._text)


def _try_hard_link(temp_path: str, path: str) -> bool:
    """Move a temporary file to ``path`` using a hard link.

    Return False if linking fails, such as when ``path`` exists or hard links are unsupported.
    """
    try:
        os.link(temp_path, path)
    except OSError:
        return False
    os.unlink(temp_path)
    return True
