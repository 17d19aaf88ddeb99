"""Read and write small control files on any Hadoop-compatible file system."""

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but a local disk overwrites it, so serialize renames.
_RENAME_LOCK = threading.Lock()


class HadoopPath:
    """A path on the Hadoop file system selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._path_class(path)
        self._fs = raw_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob, or None."""
        statuses = self._fs.globStatus(self._path_class(self._path, pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this folder matching a glob. Empty if the folder doesn't exist."""
        statuses = self._fs.globStatus(self._path_class(self._path, pattern))
        return [status.getPath().getName() for status in statuses or []]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self._write(self._path, text.encode())

    def write_bytes(self, content: bytes) -> None:
        self._write(self._path, content)

    def create_text(self, text: str) -> None:
        """Create the file atomically so readers never see a partial write. Fail if it exists."""
        temp_path = self._path_class(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        self._write(temp_path, text.encode())
        with _RENAME_LOCK:
            if self.exists() or not self._fs.rename(temp_path, self._path):
                raise FileExistsError(self.uri) if self.exists() else OSError(self.uri)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard_temporary_folder(self) -> None:
        """Delete the folder now. No-op unless this application created it as a temporary folder."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def _write(self, path, content: bytes) -> None:
        stream = self._fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()
