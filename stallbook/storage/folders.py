"""Folder operations for jobs, on any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, as reported by Spark's file sources."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def matching_files(self) -> dict[str, int]:
        """Treat the path as a glob pattern and map each matching file's fully qualified path to its size."""
        statuses = self._system.globStatus(self._path) or ()
        return {
            status.getPath().toString(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".{uuid4().hex}")
        target = self._new_path(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(target.toString())


class NewFolder(Folder):
    """A uniquely named folder owned by the current run. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._path, True)
