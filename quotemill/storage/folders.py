"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def status(self, name: str) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time in epoch milliseconds."""
        status = self._fs.getFileStatus(self._child(name))
        return status.getLen(), status.getModificationTime()

    def move(self, source: str, target: str) -> None:
        """Rename an entry, creating parent folders as needed. The target must not already exist."""
        self.make(target.rpartition("/")[0])
        if self.exists(target) or not self._fs.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named folder created on construction. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/quotemill-{label}-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._child(""))

    def discard(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._fs.delete(self._child(""), True)
        self._fs.cancelDeleteOnExit(self._child(""))
