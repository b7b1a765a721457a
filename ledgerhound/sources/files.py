"""File system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._system.create(self._path, False).close()

    def read(self) -> bytes:
        """Read the entire file as bytes."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def move_to(self, path: str) -> None:
        """Rename this file or directory. The target must be on the same file system and must not exist."""
        target = Location(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {path}")


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
