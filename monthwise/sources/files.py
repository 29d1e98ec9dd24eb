"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders reserved by this application through `claim`. `discard` never deletes any others.
_OWN_FOLDERS: set[str] = set()


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full URI of `name` inside this folder."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or folder called `name` exists in this folder."""
        return self._fs.exists(self._path_type(self.child(name)))

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its URI."""
        self._fs.mkdirs(self._path_type(self.child(name)))
        return self.child(name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        uri = self.make(f"{prefix}-{uuid4().hex}")
        self._fs.deleteOnExit(self._path_type(uri))
        return uri

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named temporary subfolder that is deleted when the `with` block exits."""
        uri = self.make(f"{prefix}-{uuid4().hex}")
        try:
            yield uri
        finally:
            self._fs.delete(self._path_type(uri), True)

    def claim(self, parent: str) -> str:
        """Reserve and return a unique relative path under `parent`, which this application may later `discard`."""
        name = f"{parent}/{uuid4().hex}"
        _OWN_FOLDERS.add(self.child(name))
        return name

    def discard(self, name: str) -> bool:
        """Delete a subfolder if this application reserved it. Return whether it was deleted."""
        if self.child(name) not in _OWN_FOLDERS:
            return False
        _OWN_FOLDERS.remove(self.child(name))
        return self._fs.delete(self._path_type(self.child(name)), True)

    def is_folder(self, name: str) -> bool:
        """Return whether `name` exists and is a folder."""
        return self._fs.isDirectory(self._path_type(self.child(name)))

    def stamp(self, name: str) -> tuple[int, int] | None:
        """Return a file's size and modification time, or None if `name` is missing or is a folder."""
        path = self._path_type(self.child(name))
        if not self._fs.isFile(path):
            return None
        status = self._fs.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def entries(self, name: str) -> dict[str, int | None]:
        """List a subfolder or a single file as a mapping of name to size. Folders map to None.

        As in Spark's readers, names that start with a dot or an underscore are ignored.
        """
        statuses = self._fs.listStatus(self._path_type(self.child(name)))
        sizes = {
            entry.getPath().getName(): entry.getLen() if entry.isFile() else None
            for entry in statuses
        }
        return {
            entry: size
            for entry, size in sizes.items()
            if not entry.startswith((".", "_"))
        }

    def file_sizes(self, name: str) -> list[int]:
        """Recursively list the file sizes in a subfolder, ignoring the same names as `entries`."""
        return [
            size
            for entry, entry_size in self.entries(name).items()
            for size in (
                self.file_sizes(f"{name}/{entry}")
                if entry_size is None
                else [entry_size]
            )
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches the glob `pattern`, or None."""
        matches = self._fs.globStatus(self._path_type(self.child(pattern)))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_type(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file. See `create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raises `FileExistsError` if `name` already exists."""
        temp_path = self._path_type(self.child(f"_pending-{uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_type(self.child(name))
        ):
            raise FileExistsError(self.child(name))
