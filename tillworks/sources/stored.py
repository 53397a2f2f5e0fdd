"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and a folder cannot be overwritten while it is being read. Each change therefore
goes to a new, numbered subfolder, which becomes visible only once Spark marks it complete. An interrupted write is
ignored and leaves the previous snapshot readable. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.schemas import Schema, to_ddl, create_literal_df
from tillworks.sources import files

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<load_id>[\w-]+)\.(?P<buckets>\d+)\.(?P<token>[0-9a-f]+)"
)


class Version(NamedTuple):
    """Metadata for a single table write. `buckets` is 0 unless its files are bucketed by key."""

    number: int
    load_id: str
    buckets: int
    token: str
    path: str


class VersionedTable(ABC):
    """Base class for tables stored as numbered version folders under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._written = files.OwnedFolders(spark)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_completed_folders(self.spark, self.path),
            ),
        )
        return sorted(self._version(*match.groups()) for match in matches)

    def load_ids(self) -> list[str]:
        """Return the IDs of the committed loads, oldest first."""
        return [version.load_id for version in self.versions()]

    def superseded(self) -> list[str]:
        """Return the folders used only by earlier snapshots, for a retention job to delete."""
        versions = self.versions()
        return [
            version.path
            for version in versions
            if version not in self._in_use(versions)
        ]

    def drop_own_history(self, keep: int) -> None:
        """Delete folders written by this instance, retaining the current snapshot and the previous `keep` snapshots."""
        versions = self.versions()
        cutoff = max(len(versions) - keep, 1)
        self._written.remove_except(
            {
                version.path
                for version in self._in_use(versions[:cutoff]) + versions[cutoff:]
            }
        )

    @abstractmethod
    def _in_use(self, versions: list[Version]) -> list[Version]:
        """Return the subset of `versions` needed to read the snapshot as of the last one."""

    def _version(
        self, number: int | str, load_id: str, buckets: int | str, token: str
    ) -> Version:
        folder = f"{int(number):08d}.{load_id}.{buckets}.{token}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"A load id may hold only letters, digits, - and _, unlike {load_id!r}"
            )
        return Version(
            int(number), load_id, int(buckets), token, f"{self.path}/{folder}"
        )

    def _next_version(
        self, versions: list[Version], load_id: str, buckets: int = 0
    ) -> Version:
        number = versions[-1].number + 1 if versions else 1
        return self._version(number, load_id, buckets, uuid.uuid4().hex[:16])

    def _versions_through(self, load_id: str | None) -> list[Version]:
        versions = self.versions()
        if load_id is None:
            return versions
        load_ids = [version.load_id for version in versions]
        if load_id not in load_ids:
            raise LookupError(f"{self.path} has no load {load_id}")
        return versions[: load_ids.index(load_id) + 1]

    def _write(self, df: DataFrame, version: Version) -> None:
        files.with_success_marker(df.write).parquet(version.path)
        self._written.add(version.path)


class ReplacedTable(VersionedTable):
    """A table that is fully refreshed on every write, such as a data mart."""

    def replace(self, df: DataFrame, load_id: str = "rebuild") -> str:
        """Replace the table's contents with `df` and return the new version's path."""
        version = self._next_version(self.versions(), load_id)
        self._write(df, version)
        return version.path

    def read(self, after: str | None = None, schema: Schema | None = None) -> DataFrame:
        """Read the snapshot as of load `after` (default: latest). With `schema`, an unwritten table reads as empty."""
        versions = self._versions_through(after)
        if versions:
            return (
                self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
            ).parquet(versions[-1].path)
        if schema:
            return create_literal_df(self.spark, schema)
        raise FileNotFoundError(f"{self.path} has not been written yet")

    def _in_use(self, versions: list[Version]) -> list[Version]:
        return versions[-1:]
