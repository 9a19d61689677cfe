"""Hadoop file system operations that Spark's readers and writers do not provide.

Only paths created by this process can be deleted. Creating a file or a uniquely named folder
returns an `OwnPath`, which is the only type that supports deletion.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, folder: str, name: str, content: bytes) -> "OwnPath":
        """Atomically create a small file without overwriting an existing one."""
        temp_path = self._path(f"{folder}/_{uuid4().hex}")
        target = self._path(f"{folder}/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{folder}/{name} was created by another writer")
        return OwnPath(self, f"{folder}/{name}")

    def new_folder(self, parent: str, prefix: str) -> "OwnPath":
        """Return a unique folder path under `parent` for the caller to write to."""
        return OwnPath(self, f"{parent.rstrip('/')}/{prefix}{uuid4().hex}")


class OwnPath(Files):
    """A file or folder created by this process."""

    def __init__(self, fs: Files, path: str) -> None:
        self._path, self._fs = fs._path, fs._fs
        self.path = path
        self.name = path.rpartition("/")[2]

    def children(self) -> list["OwnPath"]:
        return [OwnPath(self, f"{self.path}/{name}") for name in self.names(self.path)]

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)


class TemporaryFolder(OwnPath):
    """A uniquely named folder under `parent`, deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            Files(spark, parent), f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        )
        self._fs.mkdirs(self._path(self.path))
        self._fs.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path(self.path))
