"""Hadoop file system operations that the DataFrame API does not provide."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Folder:
    """A folder on the Hadoop file system resolved from its path. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._as_location = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._as_location(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        return Folder(self._spark, f"{self.path.rstrip('/')}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._location).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``day=*/part-*``."""
        depth = pattern.count("/") + 1
        split_paths = (
            entry.getPath().toString().split("/") for entry in self._matches(pattern)
        )
        return sorted("/".join(segments[-depth:]) for segments in split_paths)

    def holds_only(self, pattern: str) -> bool:
        """Return whether the path is missing or is a folder whose entries all match the glob."""
        is_file = self._system.isFile(self._location)
        return not is_file and len(self._matches(pattern)) == len(self._matches("*"))

    def size(self) -> int:
        """Return the total bytes of all files at or under the path or glob, or 0 if none exist."""
        entries = self._system.globStatus(self._location) or ()
        return sum(
            self._system.getContentSummary(entry.getPath()).getLength()
            for entry in entries
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion when Spark exits. Fails if it exists."""
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that all its files appear at ``target`` at once."""
        if not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete the folder. Use only on folders that the caller wrote."""
        self._system.delete(self._location, True)

    def _matches(self, pattern: str) -> Sequence:
        escaped_path = _GLOB_CHARACTER.sub(r"\\\g<0>", self.path)
        return (
            self._system.globStatus(self._as_location(f"{escaped_path}/{pattern}"))
            or ()
        )
