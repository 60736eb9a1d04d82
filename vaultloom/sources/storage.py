"""File operations not covered by the DataFrame API, for any file system Spark supports."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = spark._jvm
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list for a missing directory."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has_data(self, directory: str) -> bool:
        """Return whether the directory contains a Spark data file."""
        files = self._fs.listStatusIterator(self._path(directory))
        while files.hasNext():
            if files.next().getPath().getName().startswith("part-"):
                return True
        return False

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def stamp(self, path: str) -> list[int]:
        """Return a path's modification time, size in bytes and file count, or ``[]`` if missing."""
        if not self.exists(path):
            return []
        summary = self._fs.getContentSummary(self._path(path))
        mtime = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return [mtime, summary.getLength(), summary.getFileCount()]

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists.

        Overwrite protection is atomic on HDFS, where rename never overwrites, and on mounted file
        systems, where a hard link is used instead. Object stores only get a non-atomic existence
        check before the rename.
        """
        parent_dir, _, _ = path.rpartition("/")
        temp_path = self._path(f"{parent_dir}/_{uuid.uuid4().hex}")
        target_path = self._path(path)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        try:
            if self._fs.getUri().getScheme() == "file":
                os.link(
                    *(
                        self._fs.makeQualified(p).toUri().getPath()
                        for p in (temp_path, target_path)
                    )
                )
            elif self.exists(path) or not self._fs.rename(temp_path, target_path):
                raise FileExistsError(path)
        finally:
            self._fs.delete(temp_path, False)

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a temporary directory under ``parent_dir`` and delete it on exit."""
        temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
