"""Merge-on-read tables with one row per key that support upserts without a full rewrite.

Updates affect keys across the whole table, so merging them in place would rewrite it on every load. Instead, the first
load becomes the base, bucketed by key, and later loads are stored as deltas until they are compacted into a new base.
Reads anti-join the base against the changed keys, so filters are pushed down to the base scan and it is never shuffled.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tillworks.operators.reshape import union_all
from tillworks.operators.upsert import (
    LOAD_NUMBER,
    MergeRules,
    merge_loads,
    build_changelog,
)
from tillworks.schemas import Schema, to_ddl, to_spark_type
from tillworks.session import get_shuffle_partitions
from tillworks.sources import catalog, files
from tillworks.sources.stored import Version, VersionedTable
from tillworks.sources.tables import conform_to_schema

# Spark reads bucketing metadata only from the catalog, so each table's base is registered in this schema.
BASES_SCHEMA = "tillworks_bases"

_COMPACTION = "compaction"
_MERGED_PREFIX = "merged-from-"

# A base has up to one bucket per shuffle partition, but each additional bucket requires this much data.
_MIN_BUCKET_BYTES = 32 << 20

# Pending loads up to this total size never trigger size-based compaction.
_NEGLIGIBLE_BYTES = 64 << 20


class _BucketedTable(VersionedTable):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        rules: MergeRules,
        partition_by: Sequence[str] = (),
        max_pending: int = 7,
        on_commit: Callable[[], None] = lambda: None,
    ):
        """`on_commit` is called after each change, while views of the previous snapshot are still readable."""
        super().__init__(spark, path)
        self.schema = schema
        self.key = key
        self.rules = rules
        self.partition_by = list(partition_by)
        self.max_pending = max_pending
        self._on_commit = on_commit

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot."""

    def exists(self) -> bool:
        """Return whether the table exists. Raise ValueError if its stored definition differs."""
        stored_definition = files.read_text(self.spark, f"{self.path}/_table.json")
        if stored_definition and json.loads(stored_definition) != self._definition():
            raise ValueError(
                f"{self.path} was created with other columns, partitions, another key or other rules"
            )
        return bool(stored_definition)

    def create_if_absent(self) -> None:
        """Write the table definition, or validate it against the stored one."""
        if not self.exists():
            files.write_text(
                self.spark,
                f"{self.path}/_table.json",
                json.dumps(self._definition(), indent=2),
            )

    def load_ids(self) -> list[str]:
        return [
            name
            for name in super().load_ids()
            if name != _COMPACTION and not name.startswith(_MERGED_PREFIX)
        ]

    def pending_batches(self) -> int:
        """Return the number of delta folders that a read must merge with the base."""
        return len(self._in_use(self.versions())[1:])

    def compact(self) -> None:
        """Compact any pending loads into a new base."""
        if len(self._in_use(self._versions_through(None))) > 1:
            self._write_base(self.read(), _COMPACTION)
        self._announce()

    def _definition(self) -> dict:
        rules = {name: rule.name for name, rule in self.rules.items()}
        return {
            "columns": self.schema,
            "key": self.key,
            "partition_by": self.partition_by,
            "rules": rules,
        }

    def _versions_through(self, load_id: str | None) -> list[Version]:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return super()._versions_through(load_id)

    def _in_use(self, versions: list[Version]) -> list[Version]:
        active = []
        for version in versions:
            active = [
                *(
                    earlier
                    for earlier in active
                    if earlier.number < _first_covered_version(version)
                ),
                version,
            ]
        if active and not active[0].buckets:
            raise LookupError(
                f"{self.path} no longer holds the state after load {versions[-1].load_id}"
            )
        return active

    def _outweighs_base(self, pending_bytes: int, base: Version) -> bool:
        return pending_bytes > _NEGLIGIBLE_BYTES and 2 * pending_bytes > files.size(
            self.spark, base.path
        )

    def _entry_prefix(self) -> str:
        return f"base_{hashlib.sha256(files.qualify_path(self.spark, self.path).encode()).hexdigest()[:16]}_"

    def _entry(self, token: str) -> str:
        return f"{BASES_SCHEMA}.{self._entry_prefix()}{token}"

    def _enter(self, base: Version, create_table: Callable[[str], None]) -> None:
        """Register the base via a staging table, so a crash before partitions are added can't expose an empty table."""
        catalog.create_schema(self.spark, BASES_SCHEMA)
        staging_table = self._entry(uuid.uuid4().hex)
        create_table(staging_table)
        self.spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {self._entry(base.token)}"
        )

    def _write_base(self, df: DataFrame, load_id: str) -> None:
        estimated_bytes = int(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        num_buckets = min(
            get_shuffle_partitions(self.spark), 1 + estimated_bytes // _MIN_BUCKET_BYTES
        )
        base = self._next_version(self.versions(), load_id, num_buckets)
        num_tasks = max(num_buckets, self.spark.sparkContext.defaultParallelism)
        repartitioned = df.repartition(
            num_tasks, *self.partition_by, pmod(F.hash(self.key), lit(num_buckets))
        )
        writer = files.with_success_marker(repartitioned.write).format("parquet")
        writer = writer.partitionBy(self.partition_by).bucketBy(num_buckets, self.key)
        self._enter(
            base,
            lambda name: writer.saveAsTable(
                name, path=files.qualify_path(self.spark, base.path)
            ),
        )
        self._written.add(base.path)

    def _base_name(self, base: Version) -> str:
        """Return the base's catalog name, re-registering it if the catalog did not persist across sessions."""

        def create_table(name: str) -> None:
            partition_sql = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(self.schema)}) USING parquet {partition_sql} CLUSTERED BY ({self.key}) "
                f"INTO {base.buckets} BUCKETS LOCATION {files.to_sql_location(self.spark, base.path)}"
            )
            if partition_sql:
                self.spark.catalog.recoverPartitions(name)

        table_name = self._entry(base.token)
        if not self.spark.catalog.tableExists(table_name):
            self._enter(base, create_table)
        return table_name

    def _announce(self) -> None:
        """Call `on_commit` so views can be refreshed, then drop superseded bases from the catalog."""
        self._on_commit()
        base = next(iter(self._in_use(self.versions())), None)
        if base and base.number > 1 and self.spark.catalog.databaseExists(BASES_SCHEMA):
            for name in catalog.list_table_names(
                self.spark, BASES_SCHEMA, self._entry_prefix()
            ):
                if not name.endswith(base.token):
                    self.spark.sql(f"DROP TABLE IF EXISTS {BASES_SCHEMA}.{name}")


def _first_covered_version(version: Version) -> int:
    """Return the number of the earliest version whose rows are included in `version`."""
    if version.buckets:
        return 0
    return (
        int(version.load_id.removeprefix(_MERGED_PREFIX))
        if version.load_id.startswith(_MERGED_PREFIX)
        else version.number
    )


class KeyedTable(_BucketedTable):
    """A table for nightly loads. Each load looks up its keys once and stores a changelog of removed and added rows."""

    def upsert(self, batch: DataFrame, load_id: str) -> None:
        """Atomically upsert a batch with unique, non-null keys. Skip the load if it is already committed."""
        self.upsert_all({load_id: batch})

    def upsert_all(
        self, batches: Mapping[str, DataFrame], rules: MergeRules | None = None
    ) -> None:
        """Upsert the batches, keyed by load ID, in order using a single table scan."""
        self.create_if_absent()
        committed = set(self.load_ids())
        new_loads = {
            name: conform_to_schema(df, self.schema)
            for name, df in batches.items()
            if name not in committed
        }
        if new_loads and not self.versions():
            first_load_id = next(iter(new_loads))
            self._write_base(new_loads.pop(first_load_id), first_load_id)
        if new_loads:
            self._write_changes(new_loads, rules or self.rules)
            base, *pending = self._in_use(self.versions())
            pending_bytes = sum(files.size(self.spark, load.path) for load in pending)
            if len(pending) > self.max_pending or self._outweighs_base(
                pending_bytes, base
            ):
                self._write_base(self.read(), _COMPACTION)
        self._announce()

    def as_sql(self, after: str | None = None) -> str:
        """Return SQL for the snapshot as of load `after` (default: latest), for any session with the same catalog."""
        versions = self._in_use(self._versions_through(after))
        if not versions:
            nulls = (
                f"CAST(NULL AS {to_spark_type(sql_type)}) AS `{name}`"
                for name, sql_type in self.schema.items()
            )
            return f"SELECT {', '.join(nulls)} LIMIT 0"
        base, *pending = versions
        columns = ", ".join(f"own.`{name}`" for name in self.schema)
        key = catalog.quote_identifier(self.key)
        if not pending:
            return f"SELECT {columns} FROM {self._base_name(base)} own"
        folders = ",".join(load.path.rpartition("/")[2] for load in pending)
        path_glob = f"{files.literal_path(files.qualify_path(self.spark, self.path))}/{{{folders}}}"
        return f"""
            WITH added AS (SELECT * FROM parquet.{catalog.quote_identifier(path_glob)} WHERE sign = 1)
            SELECT /*+ SHUFFLE_HASH(later) */ {columns} FROM {self._base_name(base)} own
            ANTI JOIN added later ON later.{key} = own.{key}
            UNION ALL
            SELECT {columns} FROM added own
            ANTI JOIN added later ON later.{key} = own.{key} AND later.{LOAD_NUMBER} > own.{LOAD_NUMBER}"""

    def read(self, after: str | None = None) -> DataFrame:
        """Read the snapshot as of load `after` (default: latest)."""
        return self.spark.sql(self.as_sql(after))

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows that a load removed (`sign` -1) and added (`sign` 1); an update produces one of each."""
        load = self._versions_through(load_id)[-1]
        if load.buckets:
            return self.read(load_id).withColumn("sign", lit(1))
        return self.spark.read.schema(to_ddl(self.schema | {"sign": "int"})).parquet(
            files.literal_path(load.path)
        )

    def preview(self, batches: Sequence[DataFrame], rules: MergeRules) -> DataFrame:
        """Return the changelog that upserting the batches would produce, with the load numbers they would get."""
        numbered_batches = enumerate(batches, self.versions()[-1].number + 1)
        loads = union_all(
            df.withColumn(LOAD_NUMBER, lit(number)) for number, df in numbered_batches
        )
        matched = self.read().join(
            loads.select(self.key).hint("shuffle_hash"), self.key, "left_semi"
        )
        changes = build_changelog(
            loads.unionByName(matched.withColumn(LOAD_NUMBER, lit(0))), self.key, rules
        )
        return changes.filter(col(LOAD_NUMBER) > 0)

    def _write_changes(
        self, batches: Mapping[str, DataFrame], rules: MergeRules
    ) -> None:
        """Stage the changes for all loads in one job, then commit each load in order."""
        changes = self.preview(list(batches.values()), rules)
        versions = self.versions()
        staging_folders = files.OwnedFolders(self.spark)
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        changes.withColumn("load", col(LOAD_NUMBER)).write.partitionBy("load").parquet(
            staging_path
        )
        staging_folders.add(staging_path)
        for load_id in batches:
            versions.append(load := self._next_version(versions, load_id))
            if files.exists(self.spark, f"{staging_path}/load={load.number}"):
                files.rename(
                    self.spark, f"{staging_path}/load={load.number}", load.path
                )
                files.mark_completed(self.spark, load.path)
                self._written.add(load.path)
            else:
                self._write(changes.limit(0), load)
        staging_folders.remove_except(())


class StreamedTable(_BucketedTable):
    """A table for frequent small loads, which are appended without a key lookup and merged on read.

    Above `max_pending` delta folders, the small ones are merged together. The base is rewritten only once the deltas
    reach half its size, so a row is rewritten a logarithmic number of times however long the stream runs.
    """

    def upsert(self, batch: DataFrame, load_id: str) -> None:
        """Atomically upsert a batch with unique, non-null keys. Skip the load if it is already committed."""
        self.create_if_absent()
        versions = self.versions()
        df = conform_to_schema(batch, self.schema)
        if not versions:
            self._write_base(df, load_id)
        elif all(version.load_id != load_id for version in versions):
            base, *pending = self._in_use(
                [*versions, self._append(df, versions, load_id)]
            )
            if len(pending) > self.max_pending:
                self._tidy(base, pending)

    def read(self) -> DataFrame:
        versions = self._in_use(self._versions_through(None))
        if not versions:
            return self._read_loads([]).drop(LOAD_NUMBER)
        base = self.spark.table(self._base_name(versions[0]))
        if len(versions) == 1:
            return base
        loads = self._read_loads(versions[1:])
        upserted_keys = loads.select(self.key).hint("shuffle_hash")
        matched = base.join(upserted_keys, self.key, "left_semi").withColumn(
            LOAD_NUMBER, lit(0)
        )
        merged = conform_to_schema(
            merge_loads(loads.unionByName(matched), self.key, self.rules), self.schema
        )
        return merged.unionByName(base.join(upserted_keys, self.key, "left_anti"))

    def _read_loads(self, loads: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema | {LOAD_NUMBER: "int"}))
        return reader.parquet(*(files.literal_path(load.path) for load in loads))

    def _append(self, df: DataFrame, versions: list[Version], load_id: str) -> Version:
        version = self._next_version(versions, load_id)
        self._write(
            df.withColumn(LOAD_NUMBER, lit(version.number)).hint("rebalance"), version
        )
        return version

    def _tidy(self, base: Version, pending: list[Version]) -> None:
        sizes = [files.size(self.spark, load.path) for load in pending]
        if self._outweighs_base(sum(sizes), base):
            self.compact()
            return
        while len(pending) > 2 and sizes[0] > sum(sizes[1:]):
            pending, sizes = pending[1:], sizes[1:]
        merged = conform_to_schema(
            merge_loads(self._read_loads(pending), self.key, self.rules), self.schema
        )
        self._append(
            merged, pending, f"{_MERGED_PREFIX}{_first_covered_version(pending[0])}"
        )
