"""Document tables: Parquet directories plus a small manifest that lists the current ones.

    <table>/_versions/0000000002.json           schema, boundaries, the directory of each split
    <table>/_data/write-<id>/_split=7/*.parquet  the documents of split 7, sorted by key

Jobs write new directories and then commit the next manifest. Readers therefore see a snapshot from
either before or after a job, a failed job leaves the table unchanged, and splits that a job does
not modify keep their files.
"""

import functools
import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from docferry.errors import SinkExistsError, SourceNotFoundError, IncompleteOutputError
from docferry.functions.keys import ALL_KEYS, KEY, KeyRange
from docferry.functions.schemas import to_storage_schema, merge_schemas
from docferry.operators.layout import ListedLayout
from docferry.runtime import unique_name
from docferry.sources.files import Journal, Location

_log = logging.getLogger(__name__)

SPLIT = "_split"
# Precedence column: the table version of an incoming document; null for one already in a split.
ARRIVAL = "_arrival"

_DATA = "_data"
_VERSIONS = "_versions"

Boundaries = Iterable[str] | None


@dataclass(frozen=True)
class Table:
    """A table snapshot. The ``with_`` methods return a new snapshot, and ``publish`` commits it.

    ``base`` is Parquet data that is not partitioned by split. It holds the documents of every split
    that has no entry in ``split_folders``; an entry of None marks a split that became empty.
    ``unsplit`` means that no boundaries have been chosen yet, and the next load will choose them.
    ``progress`` is job state that is committed atomically with the job's documents.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: ListedLayout
    unsplit: bool
    base: str | None = None
    split_folders: Mapping[int, str | None] = field(default_factory=dict)
    complete: bool = True
    progress: Mapping[str, object] = field(default_factory=dict)
    version: int = 0

    @classmethod
    def draft(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        boundaries: Boundaries = None,
    ) -> "Table":
        """Create an empty table that does not exist in storage until it is published."""
        full_path = str(Location(spark, path))
        layout = ListedLayout(boundaries or ())
        return cls(
            spark,
            full_path,
            to_storage_schema(schema),
            layout,
            unsplit=boundaries is None,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Table":
        """Open a table version (default: latest) or plain Parquet with a string ``_id`` to read."""
        location = Location(spark, path)
        table = cls._recorded(spark, location, version)
        if table is None:
            if not location.has_more_than({_DATA, _VERSIONS}):
                raise SourceNotFoundError(f"there is no table at {path}")
            return replace(
                cls.draft(spark, path, parquet_schema(spark, path)), base=str(location)
            )
        return table._if_complete()

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, unfinished: bool = False
    ) -> "Table | None":
        """Return an existing table to write to, or None if the path is available for a new one."""
        location = Location(spark, path)
        table = cls._recorded(spark, location)
        if table is None:
            if location.has_more_than({_DATA, _VERSIONS}):
                raise SinkExistsError(
                    f"{path} holds files that are not a table; see attach_table"
                )
            return None
        return table if unfinished else table._if_complete()

    @classmethod
    def _recorded(
        cls, spark: SparkSession, location: Location, version: int | None = None
    ) -> "Table | None":
        version_log = Journal(location / _VERSIONS)
        version = version_log.last_number() if version is None else version
        if not version:
            return None
        manifest = version_log.read(version)
        return cls(
            spark,
            str(location),
            StructType.fromJson(manifest["schema"]),
            ListedLayout(manifest["boundaries"] or ()),
            manifest["boundaries"] is None,
            manifest["base"],
            {int(split): folder for split, folder in manifest["split_folders"].items()},
            manifest["complete"],
            manifest["progress"],
            version,
        )

    def _if_complete(self) -> "Table":
        if not self.complete:
            raise IncompleteOutputError(
                f"{self.path} is still being copied; resume that copy first"
            )
        return self

    def publish(self, complete: bool = True, **progress: object) -> "Table":
        """Commit this snapshot, failing if another run has committed since it was read."""
        snapshot = replace(
            self,
            complete=complete,
            progress={**self.progress, **progress},
            version=self.version + 1,
        )
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "boundaries": snapshot.boundaries,
            "base": snapshot.base,
            "split_folders": snapshot.split_folders,
            "complete": snapshot.complete,
            "progress": snapshot.progress,
        }
        Journal(Location(self.spark, f"{self.path}/{_VERSIONS}")).add(
            snapshot.version, manifest
        )
        _log.info("published version %d of %s", snapshot.version, snapshot.path)
        return snapshot

    @property
    def boundaries(self) -> list[str] | None:
        """The start keys of all splits except the first, or None if not yet chosen."""
        return None if self.unsplit else self.layout.boundaries

    @property
    def folders(self) -> list[str]:
        """The full paths of all Parquet data referenced by this snapshot."""
        names = [self.base, *self.split_folders.values()]
        return [self.full_path(name) for name in names if name]

    @property
    def in_key_order(self) -> bool:
        """Whether every document is stored in its split's directory."""
        return self.base is None

    @property
    def splits_in_base(self) -> set[int]:
        """The splits whose documents are stored in ``base`` instead of their own directory."""
        return (
            set(range(self.layout.count)) - set(self.split_folders)
            if self.base
            else set()
        )

    def read(
        self, key_range: KeyRange = ALL_KEYS, splits: Collection[int] | None = None
    ) -> DataFrame:
        """Read the documents in a key range or in selected splits, pruning all other splits."""
        selected_splits = set(self.layout.splits_of(key_range))
        if splits is not None:
            selected_splits &= set(splits)
        folders = [
            self.split_folders[s]
            for s in sorted(selected_splits)
            if self.split_folders.get(s)
        ]
        base_splits = selected_splits & self.splits_in_base
        scans = [self._scan(folders)] if folders else []
        if base_splits:
            scans.append(self.layout.restrict(self._scan([self.base]), base_splits))
        documents = functools.reduce(
            DataFrame.unionByName, scans or [self._no_documents()]
        )
        return (
            documents
            if key_range == ALL_KEYS
            else documents.filter(key_range.condition())
        )

    def written_folders(self) -> list[str]:
        """List the full paths of all Parquet data in the table directory, referenced or not."""
        data_dir = Location(self.spark, f"{self.path}/{_DATA}")
        folders = []
        for write_dir in data_dir.names():
            split_dirs = [
                name
                for name in (data_dir / write_dir).names()
                if name.startswith(f"{SPLIT}=")
            ]
            folders += [f"{data_dir}/{write_dir}/{name}" for name in split_dirs] or [
                f"{data_dir}/{write_dir}"
            ]
        return folders

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self.full_path, folders)
        )

    def _no_documents(self) -> DataFrame:
        return self.spark.range(0).select().to(self.schema).limit(0)

    def full_path(self, folder: str | None) -> str | None:
        """Resolve a base or split directory. Paths inside the table are stored relative to it."""
        return (
            f"{self.path}/{folder}" if folder and folder.startswith(_DATA) else folder
        )

    def with_fields(self, schema: StructType) -> "Table":
        """Add any new fields from ``schema``. They read as null for existing documents."""
        return replace(
            self, schema=merge_schemas(self.schema, to_storage_schema(schema))
        )

    def with_base(self, documents: DataFrame) -> "Table":
        """Replace the table's entire contents with ``documents``, written without a shuffle."""
        folder, target = self._new_folder()
        documents.write.parquet(str(target))
        return replace(self, base=folder, split_folders={})

    def with_splits(self, routed_df: DataFrame, splits: Collection[int]) -> "Table":
        """Replace the contents of ``splits`` with documents that have a ``_split`` column."""
        folder, target = self._new_folder()
        routed_df.sortWithinPartitions(SPLIT, KEY).write.partitionBy(SPLIT).parquet(
            str(target)
        )
        split_dirs = [name for name in target.names() if name.startswith(f"{SPLIT}=")]
        new_folders = {
            int(name.partition("=")[2]): f"{folder}/{name}" for name in split_dirs
        }
        folders = {**self.split_folders, **dict.fromkeys(splits), **new_folders}
        base = self.base if len(folders) < self.layout.count else None
        return replace(self, base=base, split_folders=folders)

    def _new_folder(self) -> tuple[str, Location]:
        folder = f"{_DATA}/{unique_name('write')}"
        return folder, Location(self.spark, self.full_path(folder))


def parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema of plain Parquet data and validate that it has a string key column."""
    schema = spark.read.parquet(str(path)).schema
    if KEY not in schema.names or schema[KEY].dataType != StringType():
        raise ValueError(f"{path} has no string column {KEY}")
    return schema
