"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(jvm_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def require_folder(self, description: str) -> HadoopPath:
        """Return this path if it is a folder; otherwise raise `FileNotFoundError` with `description` in the message."""
        if not self.is_folder():
            raise FileNotFoundError(f"{description} not found: {self.uri}")
        return self

    def make_folder(self) -> HadoopPath:
        self._files.mkdirs(self._path)
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        )

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create `name` in this folder.

        `write_fn` writes to a temporary path that Spark's readers ignore, which is then renamed. As with streaming
        checkpoints, this requires a file system with atomic renames.
        """
        temp_path = self / f"_pending/{uuid4().hex}"
        write_fn(temp_path.uri)
        temp_path.move_to(self / name)


class TemporaryFolder(HadoopPath):
    """A folder created by this run and deleted on exit, if not earlier. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/orderwake-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
