"""File utilities for jobs, backed by the file system configured for the Spark session."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that readers match only that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(self._path(root)).toString()
        self._made: set[str] = set()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
        if not self._fs.exists(self._path(folder)):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return len(self._fs.globStatus(self._path(pattern)) or ()) > 0

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
        self._made.add(path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` without overwriting an existing path."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def note_made(self, *paths: str) -> None:
        """Track folders that Spark has just created for this run."""
        self._made.update(paths)

    def made(self) -> list[str]:
        """Return the paths created through this instance that it has not yet removed."""
        return sorted(self._made)

    def remove_if_made(self, path: str) -> bool:
        """Delete a file or folder only if it was created through this instance. Return whether it was deleted."""
        if path not in self._made:
            return False
        self._made.remove(path)
        return self._fs.delete(self._path(path), True)
