"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can write. None deletes files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_MARKER_THREADS = 8


def escape_glob(path: str) -> str:
    """Escape a path for use in a Hadoop glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory whose subdirectories are marked complete by a `_SUCCESS` file."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def mark_complete(self, names: Iterable[str]) -> None:
        def write_marker(name: str) -> None:
            self._files.create(
                self._hadoop_path(self.child(f"{name}/{SUCCESS_MARKER}")), True
            ).close()

        with ThreadPoolExecutor(_MARKER_THREADS) as pool:
            list(pool.map(write_marker, names))

    def completed(self, column: str) -> list[str]:
        """Return the partition values of all complete subdirectories named `<column>=<value>`."""
        return [
            name.removeprefix(f"{column}=")
            for (name,) in self.complete_paths(f"{column}=*")
        ]

    def complete_paths(self, pattern: str) -> list[list[str]]:
        """Return the relative path segments of each complete directory that matches a glob."""
        glob = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}/{SUCCESS_MARKER}")
        markers = (
            status.getPath().toString() for status in self._files.globStatus(glob) or ()
        )
        return [marker.split("/")[-2 - pattern.count("/") : -1] for marker in markers]
