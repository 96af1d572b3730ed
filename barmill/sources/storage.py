"""Small-file operations on the file system that Spark resolves for a path."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the full URI for ``name``, or ``name`` unchanged if it is already a URI."""
        return name if ":/" in name else f"{self.uri}/{name}"

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, names: Iterable[str]) -> int:
        """Return the total size in bytes of the given files or directories."""
        return sum(
            self._fs.getContentSummary(self._resolve(name)).getLength()
            for name in names
        )

    def make(self, name: str = ".") -> None:
        self._fs.mkdirs(self._resolve(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob, in path order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last result of :meth:`matching` without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting the destination."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create an empty temporary subdirectory, yield its name and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._fs.delete(self._resolve(name), True)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :class:`HadoopFolder` URI to an Arrow file system and path. Tasks have no other way to access files."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
