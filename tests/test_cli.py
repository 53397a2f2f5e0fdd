"""End-to-end tests that run CLI commands in sequence, as a user would."""

import json

import pytest

from tests.support import make_sale, write_parquet
from tillworks import cli, session
from tillworks.schemas import EXTRACT, MESSAGE_REPAIRS


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


def test_builds_marts_reports_and_streaming_metrics_from_generated_data(
    run, tmp_path, capsys
):
    assert run("generate @data --sales 321 --orders 123 --events 77") == 0
    assert run("load-extract @data/raw_transactions.parquet @warehouse @output") == 0
    assert run("test-staging @warehouse") == 0
    assert "|321 " in capsys.readouterr().out
    write_parquet(
        tmp_path / "inbox/batch_date=2025-01-02/sales.parquet",
        EXTRACT,
        [make_sale("NEW", category=None)],
    )
    (tmp_path / "inbox/batch_date=2025-01-02/_SUCCESS").touch()
    assert run("load-deliveries @inbox @warehouse --date 2025-01-02") == 0
    assert (
        run("compact @warehouse")
        == run("compact @warehouse")
        == run("recover @output @warehouse")
        == 0
    )
    assert len(list(tmp_path.glob("warehouse/fact_sales/*.compaction.*"))) == 1
    assert run("test-staging @warehouse") == cli.EXIT_TESTS_FAILED
    assert (
        run("snapshot-orders @data @snapshots")
        == run("report-orders @snapshots @reports")
        == 0
    )
    assert (
        "|123 " in capsys.readouterr().out
        and len(list(tmp_path.glob("reports/*.csv"))) == 6
    )
    assert run("stream @data/sale_messages.parquet @live @checkpoints") == 0
    assert "|77      |77 " in capsys.readouterr().out
    write_parquet(tmp_path / "repairs.parquet", MESSAGE_REPAIRS, [])
    assert run("replay @repairs.parquet @live @checkpoints") == 0
    assert "|77      |77 " in capsys.readouterr().out


@pytest.fixture
def own_shared_folder(tmp_path_factory, monkeypatch):
    """Redirect the shared directory to a temporary one that no other process uses."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(session, "shared_folder", lambda spark: str(shared_dir))
    return shared_dir


def test_job_prints_untruncated_reports_and_cleans_up_work_dirs(
    run, own_shared_folder, tmp_path, capsys
):
    lines = (
        f"S{n},2025-01-06 08:02:00,C1,P1,Cap,Sports,R{n},Online,Cash,{100 - n},1,0,SP1,ST1"
        for n in range(60)
    )
    (tmp_path / "sales_raw_20250107_030000.csv").write_text("\n".join(lines))
    assert run("load-extract @ @warehouse @output --landed") == 0
    assert "|R59 " in capsys.readouterr().out and not any(own_shared_folder.iterdir())


@pytest.mark.parametrize(
    "command",
    ["test-staging", "refresh-marts", "refresh-months", "load-deliveries @mistyped"],
)
def test_missing_directory_raises_file_not_found(run, command):
    with pytest.raises(FileNotFoundError):
        run(f"{command} @warehouse")


def test_query_saves_all_rows(spark, run, data_root, tmp_path):
    assert run(f"query check_foreign_keys {data_root}/sf0.001 --save @result") == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4
