"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self.has(name) and self._files.getFileStatus(self._entry(name)).isFile()

    def subfolders(self, name: str) -> list[str]:
        """Return the full paths of an entry's immediate subdirectories."""
        entries = self._files.listStatus(self._entry(name))
        return sorted(
            entry.getPath().toString() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        if self.has(name):
            return False
        temp_path = self._entry(f"{name}.{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._entry(name))

    def _entry(self, name: str):
        return self._new_path(self.path(name))


class ManagedFolder(Folder):
    """A newly created, uniquely named directory. Only this type of ``Folder`` can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._new_path(self.uri))

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._new_path(self.uri))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._new_path(self.uri), True)
