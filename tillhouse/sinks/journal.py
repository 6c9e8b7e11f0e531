"""Safely update a Parquet table from its own rows using a write-ahead journal.

A merge cannot overwrite the files it is reading, and an interrupted overwrite would permanently
lose data. New rows are therefore staged in a journal next to the table, then either copied in
(small tables) or swapped in partition by partition (large tables). Both operations are replayed if
interrupted. The initial load, usually the largest, has no existing data to lose and is written
directly to the table location.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.sinks.tables import write_table
from tillhouse.sources.tables import create_empty_df, read_parquet

# Journal states that track the progress of the latest change.
_CREATING = "creating"
_STAGED = "staged"
_SWAPPING = "swapping"
_APPLIED = "applied"


@dataclass(frozen=True)
class JournaledTable:
    """A plain, single-writer Parquet table whose interrupted changes are replayed on recovery."""

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def recover(self) -> dict[str, Any]:
        """Complete any interrupted change and return the latest bookmark, initially empty.

        Writers must call this before reading the table.
        """
        entry = self._entry()
        if entry.get("state") == _STAGED:
            self._copy_in(entry["bookmark"])
        elif entry.get("state") == _SWAPPING:
            self._swap_in(entry["bookmark"], entry["change"], entry["folders"])
        return entry.get("bookmark", {})

    def exists(self) -> bool:
        """Return whether the initial load has completed, through this class or another writer."""
        return self._entry().get("state") != _CREATING and storage.exists(
            self.spark, self.location
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the initial load."""
        if self.exists():
            return read_parquet(self.spark, self.location, self.schema)
        return create_empty_df(self.spark, self.schema)

    def replace(self, df: DataFrame, bookmark: dict[str, Any] | None = None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        ``bookmark`` records how much input has been processed and is committed with the data.
        """
        df = df.select(*self.schema.names)
        bookmark = bookmark or {}
        if self.exists():
            write_table(df, self.in_journal("rows"))
            self._note(_STAGED, bookmark=bookmark)
            self._copy_in(bookmark)
        else:
            self._note(_CREATING)
            write_table(df, self.location, self.partition_by)
            self._note(_APPLIED, bookmark=bookmark)

    def swap(
        self, df: DataFrame, bookmark: dict[str, Any], partitions: Sequence[tuple]
    ) -> None:
        """Replace the given partitions of an existing table with ``df``, writing the data only once.

        ``partitions`` are tuples of numbers or dates; any with no rows in ``df`` end up empty. The
        replaced directories are moved to ``changes`` in the journal, where they can be expired.
        """
        change_dir = self.in_journal(f"changes/{uuid.uuid4().hex}")
        write_table(
            df.select(*self.schema.names), f"{change_dir}/new", self.partition_by
        )
        partition_glob = self._folder(["*"] * len(self.partition_by))
        existing_dirs = set(storage.find(self.spark, self.location, partition_glob))
        existed_by_dir = {
            partition_dir: partition_dir in existing_dirs
            for partition_dir in map(self._folder, partitions)
        }
        self._note(
            _SWAPPING, bookmark=bookmark, change=change_dir, folders=existed_by_dir
        )
        self._swap_in(bookmark, change_dir, existed_by_dir)

    def in_journal(self, name: str) -> str:
        """Return a path in the journal, also usable for data that a bookmark can only reference."""
        return f"{self.location.rstrip('/')}.journal/{name}"

    def _copy_in(self, bookmark: dict[str, Any]) -> None:
        staged_df = read_parquet(self.spark, self.in_journal("rows"), self.schema)
        mode = "replace_partitions" if self.partition_by else "replace"
        write_table(staged_df, self.location, self.partition_by, mode)
        self._note(_APPLIED, bookmark=bookmark)

    def _swap_in(
        self, bookmark: dict[str, Any], change_dir: str, existed_by_dir: dict[str, bool]
    ) -> None:
        """Swap in staged partitions. ``existed_by_dir`` records which ones existed before the change."""

        def swap_partition(partition_dir: str) -> None:
            backup_path = f"{change_dir}/old/{partition_dir}"
            staged_path = f"{change_dir}/new/{partition_dir}"
            if existed_by_dir[partition_dir] and not storage.exists(
                self.spark, backup_path
            ):
                storage.move(
                    self.spark, f"{self.location}/{partition_dir}", backup_path
                )
            if storage.exists(self.spark, staged_path):
                storage.move(
                    self.spark, staged_path, f"{self.location}/{partition_dir}"
                )

        storage.parallel_map(swap_partition, existed_by_dir)
        self._note(_APPLIED, bookmark=bookmark)

    def _entry(self) -> dict[str, Any]:
        return storage.read_marker(self.spark, self.in_journal("entry.json")) or {}

    def _note(self, state: str, **details: Any) -> None:
        storage.write_marker(
            self.spark, self.in_journal("entry.json"), {"state": state, **details}
        )

    def _folder(self, values: Sequence) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )
