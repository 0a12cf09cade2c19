"""Hadoop file system operations that Spark's readers and writers do not provide."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from balcao.session import new_scratch_path


class Location:
    """A path whose URI scheme selects the file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """What the folder holds, without looking into subfolders; nothing if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def read_bytes(self) -> bytes:
        """Read the file, returning empty bytes on a checksum mismatch (e.g. after a crash mid-write)."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return b""
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class ScratchFolder(Location):
    """A new temporary directory under ``parent`` or the shared scratch root. This library deletes no other paths."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        super().__init__(spark, new_scratch_path(spark, label, parent))

    def discard(self) -> None:
        self._files.delete(self._path, True)
