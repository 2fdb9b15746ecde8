"""Folder operations using the Hadoop FileSystem API, and file access from Python tasks."""

from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``. It exposes no delete operations."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(root)).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        return self._fs.makeQualified(self._path(str(path))).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def modified_at(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def any_file(self, folder: str) -> str | None:
        """Return the first file found under ``folder`` that Spark would read, or ``None`` if there is none."""
        entries = (
            self._fs.listStatusIterator(self._path(folder))
            if self.exists(folder)
            else None
        )
        while entries and entries.hasNext():
            entry = entries.next()
            path = entry.getPath().toString()
            if not path.rpartition("/")[2].startswith(("_", ".")):
                if file_path := self.any_file(path) if entry.isDirectory() else path:
                    return file_path
        return None

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def create(self, path: str, text: str) -> None:
        """Write a small control file that must not exist yet."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme so that the JVM and Python tasks resolve it to the same location."""
    return Storage(spark, path).qualify(path)


def escape_glob(path: str, keep: str = "") -> str:
    """Escape Hadoop glob metacharacters in ``path``, except those in ``keep``."""
    return "".join(
        f"\\{char}" if char in "\\*?[]{}" and char not in keep else char
        for char in path
    )


_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and a path within it. Connections are cached per store."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority = urlsplit(path).netloc
    store_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if store_uri not in _connections:
        _connections[store_uri] = fs.FileSystem.from_uri(store_uri)
    filesystem, base_path = _connections[store_uri]
    return filesystem, base_path.rstrip("/") + remainder.removeprefix(f"//{authority}")


def read_range(path: str, offset: int, size: int | None) -> bytes:
    """Read up to ``size`` bytes from a qualified path starting at ``offset``, or to EOF if ``size`` is ``None``."""
    filesystem, fs_path = arrow_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        remaining_bytes = file.size() - offset
        return file.read_at(
            remaining_bytes if size is None else min(size, remaining_bytes), offset
        )
