"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# A run is a single process. It may delete only the subdirectories it created, tracked here by fully qualified path.
RUN_ID = uuid.uuid4().hex
_CREATED_IN_THIS_RUN: set[str] = set()


class Folder:
    """A directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        path = self._path(self.path_of(name))
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._path(self.path_of(name)))

    def ensure(self, name: str) -> str:
        """Create a subdirectory if it is missing and return its path. It is not tracked for deletion."""
        self._files.mkdirs(self._path(self.path_of(name)))
        return self.path_of(name)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = self._path(self.path_of(f"_draft-{uuid.uuid4().hex}"))
        target_path = self._path(self.path_of(name))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def create(self, prefix: str) -> str:
        """Create an empty subdirectory with a unique name starting with `prefix`, and return the name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.ensure(name)
        _CREATED_IN_THIS_RUN.add(self._qualified(name))
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a subdirectory only if this run created it with `create`."""
        if (path := self._qualified(name)) in _CREATED_IN_THIS_RUN:
            self._files.delete(self._path(path), True)
            _CREATED_IN_THIS_RUN.discard(path)

    def _qualified(self, name: str) -> str:
        return self._files.makeQualified(self._path(self.path_of(name))).toString()
