"""Small-file I/O using the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system available to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of this path."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob."""
        matches = self._system.globStatus((self / pattern)._hadoop_path) or []
        return [status.getPath().getName() for status in matches]

    def first_line(self) -> str:
        """Read the first line of an optionally compressed UTF-8 file, keeping its line ending."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        stream = self._system.open(self._hadoop_path)
        codec = codec_factory(self._system.getConf()).getCodec(self._hadoop_path)
        buffer = b""
        with closing(codec.createInputStream(stream) if codec else stream) as reader:
            while b"\n" not in buffer and (chunk := reader.readNBytes(4096)):
                buffer += chunk
        return buffer.splitlines(keepends=True)[0].decode("utf-8-sig") if buffer else ""

    def read_bytes(self) -> bytes:
        """Read the entire file as bytes. Intended for small files."""
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text. Intended for small files."""
        return self.read_bytes().decode()

    def publish(self, content: str | bytes) -> bool:
        """Write this file atomically. Return False if it already exists."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with temp_file.temporary():
            with closing(self._system.create(temp_file._hadoop_path, False)) as stream:
                stream.write(content.encode() if isinstance(content, str) else content)
            return temp_file.move_to(self)

    def move_to(self, target: Location) -> bool:
        """Rename this file. Return False if the target already exists."""
        self._system.mkdirs(target._hadoop_path.getParent())
        return not target.exists() and self._system.rename(
            self._hadoop_path, target._hadoop_path
        )

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Delete this path when the ``with`` block exits. Raise if it already exists on entry."""
        if self.exists():
            raise FileExistsError(self.path)
        try:
            yield
        finally:
            self._system.delete(self._hadoop_path, True)
