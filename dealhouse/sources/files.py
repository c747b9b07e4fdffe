"""Basic file operations on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system: JavaObject = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def empty_files(self, pattern: str) -> Iterator[tuple[str, int]]:
        """Yield the URI and modification time, in milliseconds, of each non-hidden zero-byte file under ``pattern``."""
        pending = list(self._system.globStatus(self._path(pattern)) or ())
        while pending:
            status = pending.pop()
            path = status.getPath()
            if status.isDirectory():
                children = (
                    entry
                    for entry in self._system.listStatus(path)
                    if not entry.getLen() or entry.isDirectory()
                )
                pending += [
                    entry
                    for entry in children
                    if not entry.getPath().getName().startswith((".", "_"))
                ]
            elif not status.getLen():
                yield self._path(
                    path.toString()
                ).toUri().toString(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._path(f"{directory}/_{uuid.uuid4().hex}")
        target_path = self._path(f"{directory}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{directory}/{name}")

    def create_application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        temp_dir = self._create_unique_folder(parent, prefix)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` that is deleted when the context exits."""
        temp_dir = self._create_unique_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _create_unique_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        return directory
