"""File and directory operations on the file system that Spark resolves for a path."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Hex row hashes make up most of a row. Snappy, Spark's default, does not compress them; zstd halves their size.
COMPRESSION = "zstd"


class Storage:
    """Thin wrapper around the Hadoop FileSystem for ``root``. It never deletes or overwrites."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._iterators = getattr(
            spark._jvm, "org.apache.hadoop.util.functional.RemoteIterators"
        )
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def _entries(self, folder: str):
        """List a directory's entries sorted by name. They stay in the JVM, so fetching only the last is cheap."""
        if not self.exists(folder):
            return []
        entries = self._iterators.toList(
            self._system.listStatusIterator(self._path(folder))
        )
        entries.sort()
        return entries

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        entries = self._entries(folder)
        return [entries[i].getPath().getName() for i in range(len(entries))]

    def last_name(self, folder: str) -> str | None:
        entries = self._entries(folder)
        return entries[-1].getPath().getName() if len(entries) else None

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under a directory that match a glob pattern."""
        matches = self._system.globStatus(self._path(f"{folder}/{pattern}"))
        return [entry.getPath().toString() for entry in matches or []]

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")
