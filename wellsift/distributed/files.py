"""Read and write small files on Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Py4J transfers bytes as text several times their size, so large content such as a serialised forest is chunked.
IO_CHUNK_BYTES = 1 << 20


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._entry(name)).toUri().toString()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = self._files.listStatus(self._entry("")) if self.has("") else []
        return sorted(entry.getPath().getName() for entry in entries)

    def new_folder(self, prefix: str) -> Folder:
        """Create a randomly named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return Folder(self.spark, self.path_of(name))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self.new_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._entry(""), True)

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._entry(name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(IO_CHUNK_BYTES), b""))
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._entry(f"{name}.pending")
        stream = self._files.create(temp_path, False)
        try:
            for offset in range(0, len(content), IO_CHUNK_BYTES):
                stream.write(content[offset : offset + IO_CHUNK_BYTES])
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path_of(name)}")
