"""File system helpers for any path accessible to Spark, using the session's storage credentials."""

from contextlib import closing
from copy import copy
from datetime import datetime
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        # PySpark has no file system API, so direct JVM access is needed. It is confined to this class.
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._resolve("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Self:
        """Return the subfolder with the given name."""
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._resolve(name))

    def is_folder(self) -> bool:
        """Return whether this path is a folder. Some file systems raise on any lookup of a path under a file."""
        return self._system.isDirectory(self._resolve(""))

    def is_empty(self, name: str = "") -> bool:
        """Return whether the folder exists and is empty."""
        return (
            self.exists(name)
            and not self._system.listStatusIterator(self._resolve(name)).hasNext()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        with closing(self._system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes to a small file."""
        with closing(self._system.create(self._resolve(name))) as stream:
            stream.write(content)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._resolve(name)).toString()

    def set_modified(self, name: str, modified_at: datetime) -> None:
        """Set a file's modification time."""
        self._system.setTimes(
            self._resolve(name), round(modified_at.timestamp() * 1000), -1
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._resolve(""))

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit."""
        self.create()
        self._system.deleteOnExit(self._resolve(""))

    def delete(self) -> None:
        """Delete the folder recursively. Use only for folders created by the current job."""
        self._system.cancelDeleteOnExit(self._resolve(""))
        self._system.delete(self._resolve(""), True)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or folder, returning False if the file system rejects the rename."""
        return self._system.rename(self._resolve(name), self._resolve(new_name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising OSError if the file system rejects the rename."""
        if not self.rename(name, new_name):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
