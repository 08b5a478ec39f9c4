"""Folder listing and small text file I/O on any file system that Spark supports."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or local disk, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._jpath = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._jpath.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._jpath)

    def is_file(self) -> bool:
        return self._fs.isFile(self._jpath)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._jpath)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch one string to avoid a Py4J call per entry; a stream may have thousands of runs.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def create_folder(self, *, temporary: bool = False) -> None:
        """Create a folder, failing if it exists. A temporary folder is deleted on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._jpath)
        if temporary:
            self._fs.deleteOnExit(self._jpath)

    def read_text(self) -> str:
        with closing(self._fs.open(self._jpath)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a text file, failing if it exists. Readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._jpath, False)) as stream:
            stream.write(text.encode())
        temp_file.rename(self.path)

    def rename(self, path: str) -> None:
        """Rename this file to ``path``, failing if the target exists."""
        target = Location(self.spark, path)
        if target.exists() or not self._fs.rename(self._jpath, target._jpath):
            raise FileExistsError(path)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
