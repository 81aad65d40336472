"""File and directory operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession

# Writer options that disable Hadoop's sidecar files (_SUCCESS and .crc). Parquet pages have their own
# checksums, and on a mounted file system a sidecar file costs as much to create as a data file.
NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Location:
    """A file or directory on a Hadoop-compatible file system, such as HDFS, an object store or a mount."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._hadoop("Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    def exists(self) -> bool:
        """Return whether the path exists. The path may contain glob wildcards."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(
            self._hadoop("Path")(f"{self.path}/{pattern}")
        )
        if not matches:
            return []
        # Fetching one joined string from the JVM is much faster than a Py4J round trip per path.
        paths = self.spark._jvm.scala.Predef.genericWrapArray(
            self._hadoop("FileUtil").stat2Paths(matches)
        )
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in paths.mkString("\0").split("\0")
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Move this file or directory to `target` with a single rename. Fails if `target` exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot create {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Fails if it exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class OwnedFolder(Location):
    """A new directory created and owned by this object. Paths outside it are never deleted."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(f"cannot create {self.path}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove_part(self, child: str) -> None:
        self._file_system.delete((self / child)._hadoop_path, True)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
