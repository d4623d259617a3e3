"""Small files and folders on the storage that Spark reads, wherever that is."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """One folder, through the file system that its path names."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return bool(self._system.exists(self._path))

    def names(self) -> list[str]:
        return [f.getPath().getName() for f in self._system.listStatus(self._path)] if self.exists() else []

    def create_empty_file(self, name: str) -> None:
        self._system.create(self._path_class(self._path, name), False).close()

    def delete_file(self, name: str) -> None:
        self._system.delete(self._path_class(self._path, name), False)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def move(self, name: str, target: Folder, new_name: str | None = None) -> None:
        """Move a file or folder from here into another folder of the same storage, in one step."""
        self._system.mkdirs(target._path)
        if not self._system.rename(self._path_class(self._path, name), self._path_class(target._path, new_name or name)):
            raise OSError(f"could not move {name!r} from {self._path} to {target._path}")
