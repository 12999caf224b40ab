"""Directory listings and small metadata files on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    @property
    def moves_at_once(self) -> bool:
        """Whether the file system supports atomic directory renames."""
        return self._files.getUri().getScheme() in ("file", "hdfs")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a name or glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return [entry.getPath().toString() for entry in entries]

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, which may be in a subdirectory."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}")

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(
                bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
            )
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically. The file must not already exist."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the path of a new, randomly named subdirectory and delete it on exit."""
        temp_dir = self._child(f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _child(self, name: str):
        return self._new_path(self._path, name)


class Journal:
    """A commit log of sequentially numbered JSON records. The latest holds the job's progress."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def newest(self) -> tuple[int, dict]:
        """Return the latest sequence number and record, or ``(0, {})`` if the journal is empty.

        Sequence numbers are contiguous, so an exponential search avoids listing a long journal.
        """
        seq_no, step = self._known, 1
        while step:
            if self._folder.has(self._file_name(seq_no + step)):
                seq_no, step = seq_no + step, step * 2
            else:
                step //= 2
        self._known = seq_no
        return seq_no, self._folder.read_json(self._file_name(seq_no)) if seq_no else {}

    def add(self, seq_no: int, record: dict) -> None:
        """Append the next record, failing if another writer has already committed ``seq_no``."""
        self._folder.publish_json(self._file_name(seq_no), record)

    @staticmethod
    def _file_name(seq_no: int) -> str:
        return f"{seq_no:010d}.json"
