"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}")

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        """Read a small file into memory as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time, which streaming file sources use to order files."""
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a small file and its directory; return False if it already exists with different text.

        The file is written to a hidden temporary directory, which is then renamed. Unlike a file, a non-empty
        directory is never overwritten by a rename, so the first of several concurrent writers wins.
        """
        directory, filename = posixpath.split(path)
        temp_dir = f"{posixpath.dirname(directory)}/.draft-{uuid4().hex}"
        self._write(f"{temp_dir}/{filename}", text.encode())
        self._system.rename(self._path(temp_dir), self._path(directory))
        return self.read_text(path) == text

    def _write(self, path: str, content: bytes) -> None:
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(content)


class TemporaryFolder(Files):
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._folder = self._system.makeQualified(
            self._path(f"{parent}/neolake-{uuid4().hex}")
        )
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)
        self.path: str = self._folder.toString()

    def remove(self) -> None:
        """Recursively delete the temporary directory."""
        self._system.cancelDeleteOnExit(self._folder)
        self._system.delete(self._folder, True)
