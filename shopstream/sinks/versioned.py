"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so each change is written to a new folder and then committed with a small,
numbered manifest that lists the table's folders. If a job fails before committing, the previous version
remains current. Data folders are immutable, so writes never affect readers of an older version.

A writer whose version number is already taken raises `FileExistsError`, which prevents silent lost updates.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shopstream.filesystem import FileSystem
from shopstream.sinks.files import partitioned_writer, read_parquet_folders

logger = logging.getLogger(__name__)

# Once a table reaches this many folders, the next write compacts them into one.
MAX_FOLDERS = 16

Progress = Mapping[str, int | str]

_PARTITION = "part"
_CHANGE_FIELDS = (
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
)


@dataclass(frozen=True)
class Version:
    """A table snapshot, including the `progress` that its writer committed with the data."""

    number: int = 0
    columns: str = ""
    keys: Sequence[str] = ()
    folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)


class VersionedStore:
    """Manages the version manifests under `path` and the data folders they reference."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str = "",
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.keys = list(keys)
        self._files = FileSystem(spark, path)

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        # Version numbers are contiguous, so exponential search finds the latest without listing every manifest.
        low, high = 0, 1
        while self._files.exists(self._version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._version_file(mid)):
                low = mid
            else:
                high = mid
        if low == 0:
            return Version()
        return Version(**json.loads(self._files.read_text(self._version_file(low))))

    def created(self) -> Self:
        """Create an empty table if none exists, so that readers can open it, and return `self`."""
        base = self.latest()
        if base.number == 0:
            self._publish(base, [], None)
        return self

    def record(self, progress: Progress) -> None:
        """Commit a new version that updates `progress` without changing the data."""
        base = self.latest()
        self._publish(base, base.folders, progress)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, for a retention policy to expire."""
        referenced = set(self.latest().folders)
        referenced_roots = {folder.partition("/")[0] for folder in referenced}
        unused = []
        for name in self._files.names_in(f"{self.path}/data"):
            if name not in referenced_roots:
                unused.append(name)
            elif name not in referenced:
                unused += [
                    folder
                    for folder in self._partitions_in(name)
                    if folder not in referenced
                ]
        return [self._data_path(folder) for folder in unused]

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:012d}.json"

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _partitions_in(self, folder: str) -> list[str]:
        names = self._files.names_in(self._data_path(folder))
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{_PARTITION}=")
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return read_parquet_folders(
            self.spark, [self._data_path(folder) for folder in folders], self._schema
        )

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        rows.to(self._schema).write.parquet(self._data_path(folder))
        return folder

    def _publish(
        self, base: Version, folders: Sequence[str], progress: Progress | None
    ) -> None:
        version = Version(
            base.number + 1,
            self.columns,
            self.keys,
            folders,
            {**base.progress, **(progress or {})},
        )
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        logger.info("published version %d of %s", version.number, self.path)


class VersionedTable(VersionedStore):
    """A versioned table that supports appends and full overwrites."""

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the result."""
        return self._scan(self.latest().folders)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        base = self.latest()
        self._publish(base, [self._write(rows)], None)

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        retain: Column | None = None,
    ) -> None:
        """Append `rows`. If this triggers compaction, existing rows that do not match `retain` are dropped."""
        base = self.latest()
        self._publish(
            base,
            [*self._merged_if_many(base.folders, retain), self._write(rows)],
            progress,
        )

    def _merged_if_many(
        self, folders: Sequence[str], retain: Column | None = None
    ) -> Sequence[str]:
        if len(folders) < MAX_FOLDERS:
            return folders
        rows = self._scan(folders)
        return [
            self._write(
                (rows if retain is None else rows.filter(retain)).hint("rebalance")
            )
        ]


class PartitionedTable(VersionedStore):
    """A versioned table partitioned by hour or day, where writes replace only the affected partitions.

    `partition` is an expression that gives a row's hour or day as an integer. Partition values (but not
    their rows) are collected to the driver, so it must be a time bucket rather than a data key.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, partition: Column):
        super().__init__(spark, path, columns)
        self._partition = partition

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values in `rows`."""
        return {row[0] for row in rows.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to `partitions`."""
        folders = self.latest().folders
        return self._scan(
            [
                f
                for f in folders
                if partitions is None or _partition_number(f) in partitions
            ]
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite `partitions` (all by default) with `rows`. Target partitions with no new rows are cleared."""
        base = self.latest()
        unchanged = [
            f
            for f in base.folders
            if partitions is not None and _partition_number(f) not in partitions
        ]
        folder = uuid.uuid4().hex
        partitioned_df = rows.to(self._schema).withColumn(_PARTITION, self._partition)
        partitioned_writer(partitioned_df, [_PARTITION]).parquet(
            self._data_path(folder)
        )
        self._publish(base, unchanged + self._partitions_in(folder), progress)


class KeyedTable(VersionedStore):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads select the latest row for each key. A key has at most one row per folder, which avoids key skew.
    """

    @property
    def _schema(self) -> StructType:
        return StructType([*StructType.fromDDL(self.columns), *_CHANGE_FIELDS])

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the keys in `among`."""
        folders = self.latest().folders
        changes = self._scan(folders)
        if among is not None:
            join_condition = [changes[key].eqNullSafe(among[key]) for key in self.keys]
            changes = changes.join(among, join_condition, "left_semi")
        return self._newest(changes, len(folders)).drop(
            *(column.name for column in _CHANGE_FIELDS)
        )

    def upsert(
        self,
        rows: DataFrame,
        delete_if: Column | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Upsert `rows`, which must have unique keys. Rows that match `delete_if` delete their key instead."""
        base = self.latest()
        folders = base.folders
        if len(folders) >= MAX_FOLDERS:
            folders = [self._write(self._newest(self._scan(folders), len(folders)))]
        is_deleted = lit(False) if delete_if is None else delete_if
        changes = rows.withColumns(
            {"_version": lit(base.number + 1), "_deleted": is_deleted}
        )
        self._publish(base, [*folders, self._write(changes)], progress)

    def _newest(self, changes: DataFrame, folder_count: int) -> DataFrame:
        if folder_count > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            changes = (
                changes.withColumn("_age", row_num)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return changes.filter(~col("_deleted"))


def open_table(spark: SparkSession, path: str) -> VersionedTable | KeyedTable:
    """Open an existing versioned table of any type for reading."""
    version = VersionedStore(spark, path).latest()
    if version.number == 0:
        raise FileNotFoundError(f"no table has been published under {path}")
    table_cls = KeyedTable if version.keys else VersionedTable
    return table_cls(spark, path, version.columns, version.keys)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of an existing table."""
    return open_table(spark, path).read()


def _partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
