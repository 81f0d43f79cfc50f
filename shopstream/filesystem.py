"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def folders_like(self, pattern: str) -> list[str]:
        """Return the sorted names of the directories matching a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def modified_millis(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def set_modified_millis(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._path(path), millis, -1)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def publish_text(self, path: str, text: str) -> None:
        """Write text to a temporary file and rename it to `path`. Fails if `path` already exists."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Write bytes to a temporary file and rename it to `path`. Fails if `path` already exists."""
        parent_dir, _, _ = path.rpartition("/")
        temp_path = self._path(f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a fully written file to `target`, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(source_path, target_path):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            ).rename(source_path, target_path, rename_options)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent_dir: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = self._make_fresh_folder(parent_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def short_lived_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        temp_dir = self._make_fresh_folder(parent_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def _make_fresh_folder(self, parent_dir: str) -> str:
        directory = f"{parent_dir.rstrip('/')}/shopstream_{uuid.uuid4().hex}"
        self.make_folder(directory)
        return directory
