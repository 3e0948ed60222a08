"""Folder operations for any file system that Spark can write to."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        fs, path = self._hadoop()
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def full_path(self) -> str:
        """Return the fully qualified path."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the folder."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def read_note(self, name: str) -> str:
        """Read a small text file in the folder, returning '' if it does not exist."""
        fs, path = (self / name)._hadoop()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in the folder."""
        fs, path = (self / name)._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def temporary(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that the caller can safely delete."""
        temp_dir = TemporaryFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)
        fs, path = temp_dir._hadoop()
        fs.mkdirs(path)
        return temp_dir

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A folder created by ``Folder.temporary``. Only temporary folders support deletion."""

    def publish_as(self, target: Folder) -> None:
        """Rename the completed folder to its final path, which must not already exist."""
        fs, path = self._hadoop()
        if target.exists() or not fs.rename(path, target._hadoop()[1]):
            raise FileExistsError(f"Cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        fs, path = self._hadoop()
        fs.deleteOnExit(path)
