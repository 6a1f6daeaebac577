"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import SparkSession


@cache
def _path_class(spark: SparkSession):
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")


class Folder:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._make_path = _path_class(spark)
        self._location = self._make_path(self.path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def has(self, pattern: str) -> bool:
        return len(self._files.globStatus(self._entry(pattern)) or []) > 0

    def find(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching a glob, or ``[]`` if the folder is missing."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._entry(pattern)) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def file_stamp(self) -> tuple[int, int] | None:
        """Return the modification time and size if the path is a single file, otherwise None."""
        matches = self._files.globStatus(self._location) or []
        if len(matches) == 1 and matches[0].isFile():
            return matches[0].getModificationTime(), matches[0].getLen()
        return None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name):
            raise FileExistsError(f"another job has written {self.path}/{name}")
        self.move(temp_name, self, name)

    def write_text(self, name: str, text: str) -> None:
        self.write(name, text.encode())

    def move(self, name: str, target: Folder, new_name: str) -> None:
        destination = target._entry(new_name)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._entry(name), destination):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )


class OwnedFolder(Folder):
    """A new, uniquely named folder. A run can only delete folders that it created this way."""

    def __init__(
        self, parent: Folder, prefix: str = "", name: str | None = None
    ) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}{name or uuid.uuid4().hex}"
        )
        if parent.has(self.name):
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
