"""Metadata operations on any Spark-accessible file system. Never reads or writes document data."""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from docferry.errors import ConcurrentWriteError, SinkExistsError
from docferry.runtime import scratch_path, unique_name

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class Location:
    """A Hadoop file system path. ``str()`` returns it fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path is required")
        self._spark = spark
        hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator["Location"]:
        """Yield a temporary path in the shared directory and delete it recursively on exit."""
        location = cls(spark, scratch_path(spark, prefix))
        try:
            yield location
        finally:
            location._system.delete(location._path, True)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{self}/")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(self._listing())

    def has_more_than(self, ignored_names: Collection[str]) -> bool:
        """Check for any entry outside ``ignored_names``. Listing stops at the first one found."""
        return any(name not in ignored_names for name in self._listing())

    def _listing(self) -> Iterator[str]:
        if self.exists():
            entries = self._system.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise SinkExistsError(f"{target} already exists or cannot be created")

    def read_json(self) -> dict:
        """Read a record written by ``write_json``."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, record: dict) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        with self.created_at_once() as staging_path:
            stream = self._system.create(staging_path._path, False)
            try:
                stream.write(json.dumps(record).encode())
            finally:
                stream.close()

    @contextmanager
    def created_at_once(self) -> Iterator["Location"]:
        """Yield a hidden sibling path for staging, and rename it to this path on success.

        Raises ``SinkExistsError`` if this path exists. On failure, deletes only the staging path.
        """
        if self.exists():
            raise SinkExistsError(f"{self} already exists")
        staging_path = Location(
            self._spark, f"{self._text.rpartition('/')[0]}/{unique_name('_draft')}"
        )
        try:
            yield staging_path
            staging_path.move_to(self)
        except BaseException:
            self._system.delete(staging_path._path, True)
            raise


class Journal:
    """An append-only log of JSON records in a directory, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the log is empty. Takes O(log n) lookups."""
        latest, step = 0, 1
        while step:
            if self._file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def read(self, seq_no: int) -> dict:
        """Read the record with the given sequence number."""
        return self._file(seq_no).read_json()

    def add(self, seq_no: int, record: dict) -> None:
        """Append a record, raising ``ConcurrentWriteError`` if another run wrote ``seq_no``."""
        try:
            self._file(seq_no).write_json(record)
        except SinkExistsError as exc:
            raise ConcurrentWriteError(
                f"another run wrote {self._file(seq_no)} first"
            ) from exc

    def _file(self, seq_no: int) -> Location:
        return self._folder / f"{seq_no:010d}.json"
