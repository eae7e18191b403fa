"""Directory operations using the Hadoop FileSystem API, so that they work on any storage Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def locate(self, name: str) -> str:
        """Return the fully qualified path of an entry. An already qualified path is returned unchanged."""
        return name if ":/" in name else f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically via a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._resolve(subdir))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.locate(new_name))
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _resolve(self, name: str):
        return self._hadoop_path(self.locate(name))
