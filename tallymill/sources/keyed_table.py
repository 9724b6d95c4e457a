"""A versioned Parquet table with one row per key and atomic merges."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.sources.formats import is_write_complete, write_files

_VERSION_NAME = re.compile(r"(\d+)_(snapshot|changes)_\w+")
_MAX_PENDING_CHANGES = 100
_MAX_PENDING_RATIO = 0.25

_owned_folders: dict[str, storage.OwnedFolder] = {}


class _Version(NamedTuple):
    number: int
    is_snapshot: bool
    folder: str


class KeyedTable:
    """A single-writer, merge-on-read table for upserts and running totals.

    Each merge writes a new version folder that becomes visible only once Spark commits it, so an
    interrupted merge has no effect. The first version is a full snapshot. Later versions are
    deltas, which are combined with the snapshot on read. Once there are 100 deltas or their total
    size exceeds 25% of the snapshot, the next merge compacts the table into a new snapshot.

    Args:
        combine: reduces rows with the table's schema to one per key. It must be associative, so
            that partial aggregation gives the same result, as with sums or latest records.
        retained: number of superseded snapshots to keep, with their deltas, for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        retained: int = 1,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._retained = retained

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        versions = self._current_versions()
        df = self._load(self._spark, versions)
        return self._combine(df) if len(versions) > 1 else df

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``df`` into the table.

        Streaming callers pass ``batch_id`` to keep the merge idempotent when a batch is replayed.

        Raises:
            ValueError: the table is ahead of ``batch_id``, e.g. after a stream lost its checkpoint.
        """
        versions = self._current_versions()
        last_id = versions[-1].number if versions else -1
        batch_id = last_id + 1 if batch_id is None else batch_id
        if batch_id == last_id:
            return
        if batch_id < last_id:
            raise ValueError(
                f"{self._folder} is at batch {last_id} and cannot take batch {batch_id}."
            )

        is_snapshot = self._snapshot_is_due(versions)
        if is_snapshot and versions:
            df = self._load(df.sparkSession, versions).unionByName(df)
        prefix = f"{batch_id:010d}_{'snapshot' if is_snapshot else 'changes'}"
        version_folder = storage.OwnedFolder(self._spark, self._folder, prefix)
        _owned_folders[version_folder.path] = version_folder
        write_files(self._combine(df), version_folder.path, mode="append")
        if is_snapshot:
            for folder in _owned_folders.keys() & self.superseded():
                _owned_folders.pop(folder).remove()

    def superseded(self) -> list[str]:
        """Return the version folders that predate all retained snapshots and are no longer read.

        ``merge`` deletes those written by this run. Those from earlier runs need manual cleanup.
        """
        oldest = self._current_versions(snapshots=1 + self._retained)[:1]
        return [
            v.folder for v in self._versions() if oldest and v.number < oldest[0].number
        ]

    def _versions(self) -> list[_Version]:
        matches = map(
            _VERSION_NAME.fullmatch, storage.list_names(self._spark, self._folder)
        )
        return [
            _Version(
                int(m[1]), m[2] == "snapshot", storage.join_path(self._folder, m[0])
            )
            for m in filter(None, matches)
        ]

    def _current_versions(self, snapshots: int = 1) -> list[_Version]:
        """Return the latest ``snapshots`` committed snapshots and their deltas, oldest first."""
        versions: list[_Version] = []
        for version in reversed(self._versions()):
            if snapshots and is_write_complete(self._spark, version.folder):
                versions.insert(0, version)
                snapshots -= version.is_snapshot
        return versions

    def _load(self, spark: SparkSession, versions: list[_Version]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *(version.folder for version in versions)
        )

    def _snapshot_is_due(self, versions: list[_Version]) -> bool:
        if not versions or len(versions) > _MAX_PENDING_CHANGES:
            return True
        snapshot_size, *delta_sizes = (
            storage.get_size_bytes(self._spark, v.folder) for v in versions
        )
        return sum(delta_sizes) > _MAX_PENDING_RATIO * snapshot_size
