"""Tests for stored tables with atomic commits."""

from pathlib import Path

import pytest

from tests.support import inject_read_failure, create_df, collect_sorted_rows
from tillworks.operators.upsert import ADD, build_replace_rules
from tillworks.sources import keyed as keyed_tables
from tillworks.sources.keyed import BASES_SCHEMA, KeyedTable, StreamedTable
from tillworks.sources.stored import ReplacedTable

SCHEMA = {"id": "string", "net": "int", "cost": "int"}


@pytest.fixture
def keyed(spark, tmp_path):
    path = tmp_path / "a table's folder"
    return lambda **options: KeyedTable(
        spark, path, SCHEMA, "id", build_replace_rules(["net"]), **options
    )


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(spark, SCHEMA, rows)


def test_upsert_inserts_full_rows_and_updates_only_configured_columns(keyed, batch):
    table = keyed()
    table.create_if_absent()
    assert collect_sorted_rows(table.read()) == []
    table.upsert(batch(("a", 10, 6), ("b", 10, 6)), "first")
    table.upsert(batch(("a", 20, 12), ("c", 30, 18)), "second")
    table.upsert(batch(("c", None, 1)), "third")
    assert collect_sorted_rows(table.read()) == [
        ("a", 20, 6),
        ("b", 10, 6),
        ("c", None, 18),
    ]
    assert collect_sorted_rows(table.read(after="second")) == [
        ("a", 20, 6),
        ("b", 10, 6),
        ("c", 30, 18),
    ]
    assert collect_sorted_rows(table.changes("second")) == [
        ("a", 10, 6, -1),
        ("a", 20, 6, 1),
        ("c", 30, 18, 1),
    ]
    assert collect_sorted_rows(table.changes("third")) == [
        ("c", 30, 18, -1),
        ("c", None, 18, 1),
    ]


def test_replaying_earlier_load_is_idempotent(keyed, batch):
    for load_id, net in [("first", 1), ("second", 2), ("first", 1)]:
        keyed().upsert(batch(("a", net, 0)), load_id)
    assert collect_sorted_rows(keyed().read()) == [("a", 2, 0)]


def test_failed_upsert_is_not_visible_and_can_be_retried(keyed, batch):
    table = keyed()
    table.upsert(batch(("a", 1, 0)), "first")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(inject_read_failure(batch(("a", 2, 0))), "second")
    writer_without_marker = batch(("a", 9, 9)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/00000002.second.0.0123abcd")
    assert collect_sorted_rows(table.read()) == [("a", 1, 0)]
    table.upsert(batch(("a", 2, 0)), "second")
    assert collect_sorted_rows(table.read()) == [("a", 2, 0)]


def list_base_tables(spark):
    return {
        row.tableName for row in spark.sql(f"SHOW TABLES IN {BASES_SCHEMA}").collect()
    }


def test_compaction_leaves_one_catalog_entry_and_table_is_readable_without_it(
    spark, keyed, batch
):
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {BASES_SCHEMA}")
    table = keyed(max_pending=2, partition_by=["cost"])
    existing_entries = list_base_tables(spark)
    for load in range(5):
        table.upsert(batch(("a", load, None), (f"k{load}", load, load)), f"load{load}")
    assert (table.pending_batches(), len(table.superseded())) == (1, 4)
    (catalog_entry,) = list_base_tables(spark) - existing_entries
    spark.sql(f"DROP TABLE {BASES_SCHEMA}.{catalog_entry}")
    expected = [("a", 4, None)] + [(f"k{load}", load, load) for load in range(5)]
    assert collect_sorted_rows(keyed(partition_by=["cost"]).read()) == expected


def test_large_base_is_rewritten_by_large_load_but_not_by_many_small_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_NEGLIGIBLE_BYTES", 0)
    table = StreamedTable(spark, tmp_path, SCHEMA, "id", {"net": ADD}, max_pending=30)

    def upsert_and_get_base_load_id(row_count, cost):
        df = spark.range(row_count, numPartitions=1).selectExpr(
            "md5(string(id)) AS id", "1 AS net", f"{cost} AS cost"
        )
        table.upsert(df, f"load{cost}")
        table.drop_own_history(keep=1)
        return [version.load_id for version in table.versions() if version.buckets][-1]

    assert upsert_and_get_base_load_id(100_000, 0) == "load0" and {
        upsert_and_get_base_load_id(2, cost) for cost in range(1, 101)
    } == {"load0"}
    assert table.pending_batches() <= 30
    assert collect_sorted_rows(table.read().groupBy("net", "cost").count()) == [
        (1, 0, 99_998),
        (101, 0, 2),
    ]
    table.max_pending = 1
    assert upsert_and_get_base_load_id(100_001, 101) == "compaction"
    assert collect_sorted_rows(table.read().groupBy("net", "cost").count()) == [
        (1, 101, 1),
        (2, 0, 99_998),
        (102, 0, 2),
    ]


def test_table_rejects_mismatched_merge_rules_and_unsafe_load_ids(spark, keyed, batch):
    keyed().create_if_absent()
    with pytest.raises(ValueError, match="other rules"):
        KeyedTable(
            spark, keyed().path, SCHEMA, "id", build_replace_rules(["cost"])
        ).read()
    with pytest.raises(ValueError, match="load id"):
        keyed().upsert(batch(), "../elsewhere")


def test_failed_replace_preserves_previous_version(spark, tmp_path, batch):
    table = ReplacedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(batch(("a", 1, 1)))
    table.replace(batch(("b", 2, 2)))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(inject_read_failure(batch(("c", 3, 3))))
    assert collect_sorted_rows(table.read()) == [("b", 2, 2)]


def test_writer_drops_only_its_own_old_versions(spark, tmp_path, batch):
    previous_run_path = ReplacedTable(spark, tmp_path).replace(batch(("a", 0, 0)))
    table = ReplacedTable(spark, tmp_path)
    current_run_paths = [table.replace(batch(("a", load, 0))) for load in range(3)]
    table.drop_own_history(keep=1)
    assert [
        Path(path).exists() for path in (previous_run_path, *current_run_paths)
    ] == [True, False, True, True]
