"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around Hadoop's FileSystem API that uses the session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, resolving relative paths against the working directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
        fs, hadoop_path = self._resolve(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def fingerprint(self, path: str) -> str:
        """Return the total size and modification time of a file or directory, for change detection."""
        fs, hadoop_path = self._resolve(path)
        size = fs.getContentSummary(hadoop_path).getLength()
        return f"{size} bytes, modified at {fs.getFileStatus(hadoop_path).getModificationTime()}"

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        """Create a new JSON file by writing to a temporary path and renaming, so readers never see a partial file."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.finish(temp_path, path)

    def create_folder_once(self, path: str, write_fn: Callable[[str], object]) -> None:
        """If `path` does not exist, call `write_fn` on a temporary path hidden from Spark's readers, then rename it."""
        if not self.exists(path):
            temp_path = f"{path.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
            write_fn(temp_path)
            self.finish(temp_path, path)

    def finish(self, temp_path: str, path: str) -> None:
        """Commit a temporary file or directory by renaming it to `path`, which must not already exist."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique temporary directory and delete it on exit. The library deletes nothing else."""
        path = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
