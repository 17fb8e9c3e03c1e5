"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified URI, including the scheme, which resolves identically on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of the entries in a subfolder."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._files.exists(self._at(name))

    def file_size(self, name: str) -> int | None:
        """Return the size of a file in bytes, or None for a folder."""
        status = self._files.getFileStatus(self._at(name))
        return status.getLen() if status.isFile() else None

    def total_size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a file atomically by writing to ``temp_name`` and renaming it to ``name``."""
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, destination: str) -> None:
        """Rename a fully written file or folder to ``destination``, which must not already exist."""
        self._files.mkdirs(self._at(destination).getParent())
        if self.exists(destination) or not self._files.rename(
            self._at(source), self._at(destination)
        ):
            raise FileExistsError(
                f"{self.path}/{destination} was created by another writer"
            )

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        self._files.deleteOnExit(self._create())

    @contextmanager
    def created_for_now(self) -> Iterator[str]:
        """Create the folder, which must not already exist, and delete it when the ``with`` block exits."""
        created_path = self._create()
        try:
            yield self.path
        finally:
            self._files.delete(created_path, True)

    def _create(self):
        path = self._hadoop_path(self.path)
        if self._files.exists(path) or not self._files.mkdirs(path):
            raise FileExistsError(f"{self.path} cannot be made anew")
        return path

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
