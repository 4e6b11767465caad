"""Directory listing and small text file utilities for any file system Spark is configured to use."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return path.translate(_GLOB_ESCAPES)


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's file listing ignores any path segment as metadata or an incomplete upload."""
    return any(
        segment.startswith((".", "_")) or segment.endswith("._COPYING_")
        for segment in relative_path.split("/")
    )


def iter_path_and_ancestors(path: str) -> Iterator[str]:
    """Yield the path followed by each of its parent directories."""
    while path:
        yield path
        path = path.rpartition("/")[0]


class Folder:
    """A directory accessed through the Hadoop FileSystem API using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        path = self._to_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Recursively map each file path to its size in bytes, including hidden files."""
        sizes = {}
        pending_dirs = [self._path] if self.exists() else []
        while pending_dirs:
            for status in self._fs.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    sizes[status.getPath().toString()] = status.getLen()
        return sizes

    def copy_in(self, source_uri: str, name: str) -> str:
        """Copy a file from any file system into this directory as `name` and return the destination path."""
        source_path = self._to_path(source_uri)
        hadoop_conf = self._fs.getConf()
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            source_path.getFileSystem(hadoop_conf),
            source_path,
            self._fs,
            self._to_path(self / name),
            False,
            hadoop_conf,
        )
        return self / name

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self / f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(
            temp_path, self._to_path(self / name)
        ):
            raise FileExistsError(self / name)


class OwnedFolder(Folder):
    """A uniquely named output subdirectory whose contents only its creator may delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid4().hex}")

    def remove(self, location: str) -> None:
        """Delete a file or subdirectory, then prune parents left without data, up to and including this directory."""
        if self.location not in iter_path_and_ancestors(location):
            raise ValueError(f"{location} is not in {self.location}.")
        for path in iter_path_and_ancestors(location):
            entries = (
                [] if path == location else self._fs.listStatus(self._to_path(path))
            )
            if not all(is_hidden(entry.getPath().getName()) for entry in entries):
                return
            self._fs.delete(self._to_path(path), True)
            if path == self.location:
                return


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory that is deleted on `discard` or at application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starloom-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
