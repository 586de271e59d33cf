"""Small metadata files and directory listings on any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._spark = spark
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of the children that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def head(self, size: int) -> bytes:
        """Read up to the first ``size`` bytes, decompressing based on the file extension."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path)
        with closing(self._fs.open(self._path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path.getParent(), f".{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._path.toString())

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self._path, pattern)) or []


class TemporaryFolder(Location):
    """A uniquely named temporary directory that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._own_path = f"{parent}/batch-{uuid4().hex}"
        super().__init__(spark, self._own_path)

    def __enter__(self) -> str:
        return self._own_path

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)
