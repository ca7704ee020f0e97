"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Treat this path as a glob pattern and return the matching names in sorted order."""
        return [
            status.getPath().getName() for status in self._system.globStatus(self._path)
        ]

    def last_match(self) -> str | None:
        """Return the last name in :meth:`matches`, if any, without fetching the others."""
        statuses = self._system.globStatus(self._path)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, temp_suffix: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(temp_suffix)
        self._write_new(temp_path, text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())

    def write_temporary(self, content: bytes) -> None:
        """Create a file that is deleted on application exit. It must not already exist."""
        self._write_new(self._path, content)
        self._system.deleteOnExit(self._path)

    def make_temporary(self) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard_temporary(self) -> None:
        """Delete this folder now if :meth:`make_temporary` created it; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def _write_new(self, path: object, content: bytes) -> None:
        stream = self._system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
