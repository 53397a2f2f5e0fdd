"""Tests for streaming consumers across micro-batches, restarts and batch replays. All messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from operator import methodcaller

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    event,
    create_df,
    collect_sorted_rows,
    make_sale,
    run_sql_spec,
    write_parquet,
)
from tillworks.schemas import INPUT_TABLES, MESSAGE_REPAIRS, SALE_EVENTS, SALE_MESSAGES
from tillworks.session import temporary_settings
from tillworks.streaming import consumers, metrics, queries, sinks
from tillworks.streaming.decode import decode
from tillworks.streaming.deliveries import DeliveredSales
from tillworks.streaming.inputs import file_stream, kafka_records_to_messages
from tillworks.streaming.live import LiveJob

START = datetime(2025, 1, 1, 10)


class MicroBatchSource:
    """A file stream source that reads each added Parquet file as one micro-batch."""

    def __init__(self, spark, base_dir, schema=SALE_EVENTS):
        self.folder = base_dir / "feed"
        self.schema = schema
        self.folder.mkdir()
        self.stream = file_stream(
            spark, self.folder, schema, options={"maxFilesPerTrigger": "1"}
        )

    def add(self, rows):
        staging_path = self.folder / ".arriving"
        write_parquet(staging_path, self.schema, rows)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def delete_last_commits(checkpoint_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_simulated_crash(source, rows, checkpoint_dir, run_job):
    source.add(rows[2::3])
    source.add(rows[1::3])
    run_job()
    delete_last_commits(checkpoint_dir)
    source.add(rows[0::3])
    return run_job()


@pytest.mark.parametrize(
    ("kind", "table", "results"),
    [
        (
            consumers.Ingest,
            "sale_messages",
            {"stream_ingest": "events", "stream_dead_letters": "dead_letters"},
        ),
        (consumers.DeduplicatedEvents, "sale_events", {"stream_unique_events": "read"}),
        (consumers.AlertExport, "sale_events", {"stream_high_value_alerts": "read"}),
        (consumers.AuditLog, "sale_events", {"stream_audit_log": "read"}),
        (consumers.RunningTotals, "sale_events", {"stream_running_totals": "read"}),
        (
            consumers.RevenuePerLabel,
            "sale_events",
            {"stream_revenue_by_dimension": "read"},
        ),
        (consumers.KpiBoard, "sale_events", {"stream_kpi_snapshot": "read"}),
        (consumers.WindowedRevenue, "sale_events", {"stream_windowed_revenue": "read"}),
        (consumers.AlertBursts, "sale_events", {"stream_alert_bursts": "read"}),
        (DeliveredSales, "transaction_batches", {"stream_fact_upsert": "read"}),
    ],
)
def test_consumer_matches_sql_spec_across_batches_and_crash(
    spark, tmp_path, odd_dir, kind, table, results
):
    source = MicroBatchSource(spark, tmp_path, INPUT_TABLES[table])
    output_dir = tmp_path / "output"
    checkpoint_dir = tmp_path / "checkpoint"
    run_with_simulated_crash(
        source,
        generate_edge_case_tables()[table],
        checkpoint_dir,
        lambda: kind(spark, output_dir).drain(source.stream, checkpoint_dir),
    )
    for query_name, method_name in results.items():
        actual_df = methodcaller(method_name)(kind(spark, output_dir)).drop(
            metrics.OVERFLOW_COLUMN
        )
        assert_same_rows(
            collect_sorted_rows(actual_df), run_sql_spec(query_name, odd_dir)[1]
        )
    if kind is DeliveredSales:
        null_id_count = sum(
            row["transaction_id"] is None for row in generate_edge_case_tables()[table]
        )
        assert kind(spark, output_dir).quarantined().count() == null_id_count


def test_long_run_compacts_batches_and_expires_old_state(
    spark, tmp_path, odd_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "STATES_KEPT", 1)
    source = MicroBatchSource(spark, tmp_path)
    consumer = consumers.WindowedRevenue(spark, tmp_path / "windows")
    for batch_id in range(6):
        source.add(generate_edge_case_tables()["sale_events"][batch_id::6])
    consumer.drain(source.stream, tmp_path / "checkpoint")
    assert_same_rows(
        collect_sorted_rows(consumer.read().drop(metrics.OVERFLOW_COLUMN)),
        run_sql_spec("stream_windowed_revenue", odd_dir)[1],
    )
    retained_prefixes = sorted(
        marker.parent.name.split(".")[1][:7]
        for marker in tmp_path.glob("windows/*/_SUCCESS")
    )
    assert retained_prefixes == ["batch_0", "batch_5", "merged-", "merged-"]


def test_live_job_recovers_from_crash(spark, tmp_path, odd_dir):
    source = MicroBatchSource(spark, tmp_path, SALE_MESSAGES)
    checkpoint_dir = tmp_path / "checkpoints"

    def run_job():
        return LiveJob(spark, tmp_path / "output", checkpoint_dir).run(source.stream)

    summary = run_with_simulated_crash(
        source, generate_edge_case_tables()["sale_messages"], checkpoint_dir, run_job
    )
    assert (
        collect_sorted_rows(summary.drop(metrics.OVERFLOW_COLUMN))
        == run_sql_spec("sale_stream_run", odd_dir)[1]
    )


def test_repairs_apply_exactly_once_across_batches_crash_and_replay(
    spark, tmp_path, odd_dir
):
    source = MicroBatchSource(spark, tmp_path, SALE_MESSAGES)
    checkpoint_dir = tmp_path / "checkpoints"
    job = LiveJob(spark, tmp_path / "output", checkpoint_dir)
    repairs = generate_edge_case_tables()["message_repairs"]
    source.add(generate_edge_case_tables()["sale_messages"])
    job.run(source.stream)
    job.replay(create_df(spark, MESSAGE_REPAIRS, repairs[:100]))
    delete_last_commits(checkpoint_dir)
    job.repairs.accept(create_df(spark, MESSAGE_REPAIRS, repairs))
    summary = job.run(source.stream).first()
    outcomes = job.repairs.outcomes()
    assert_same_rows(
        collect_sorted_rows(outcomes), run_sql_spec("dead_letter_replay", odd_dir)[1]
    )
    valid_events = outcomes.filter("outcome != 'dead'")
    assert (
        collect_sorted_rows(job.audit.read())
        == collect_sorted_rows(valid_events, *SALE_EVENTS)
        and summary.total_events == valid_events.count()
    )
    assert (
        summary.alerts
        == summary.high_value
        == valid_events.filter("is_high_value").count()
    )
    assert valid_events.filter("repair_id >= 100 AND is_high_value").count() > 0
    assert (
        job.repairs.open_dead_letters().count()
        == summary.messages - summary.total_events
    )


def test_out_of_range_amount_is_counted_logged_and_reported_without_failing(
    spark, tmp_path
):
    source = MicroBatchSource(spark, tmp_path, SALE_MESSAGES)
    for message_id, net_revenue in enumerate(["1e18", "25"]):
        source.add(
            [
                (
                    message_id,
                    0,
                    START,
                    f'{{"event_id": "E{message_id}", "net_revenue": {net_revenue}}}',
                )
            ]
        )
        job = LiveJob(spark, tmp_path / "output", tmp_path / "checkpoints")
        summary = job.run(source.stream)
    assert collect_sorted_rows(
        summary, "total_events", "total_revenue", "outsized", "events_logged"
    ) == [(2, 25, 1, 2)]
    assert collect_sorted_rows(job.outsized.read(), "event_id", "net_revenue") == [
        ("E0", 1e18)
    ]


@pytest.mark.parametrize(
    "aggregate",
    [metrics.revenue_per_label, metrics.windowed_revenue, metrics.alert_slots],
)
def test_aggregates_exclude_and_count_out_of_range_amounts(spark, aggregate):
    events = create_df(
        spark,
        SALE_EVENTS,
        [
            event("E", net_revenue=amount)
            for amount in (1e308, -1e18, 5e12, float("nan"))
        ],
    )
    assert set(collect_sorted_rows(aggregate(events), "net_revenue", "outsized")) == {
        (5 * 10**12, 2)
    }


@pytest.mark.parametrize(
    ("kind", "total"),
    [
        (consumers.KpiBoard, "total_revenue"),
        (consumers.WindowedRevenue, "net_revenue"),
        (consumers.AlertBursts, "net_revenue"),
    ],
)
def test_total_exceeding_64_bits_is_exact_and_reversible(spark, tmp_path, kind, total):
    source = MicroBatchSource(spark, tmp_path)
    consumer = kind(spark, tmp_path / "output")
    large_amount = 9 * 10**13
    for net_revenue, expected in [
        (large_amount, 2000 * large_amount + Decimal("0.07")),
        (-large_amount, Decimal("0.14")),
    ]:
        source.add(
            [
                event("E", net_revenue=amount, is_high_value=True)
                for amount in [float(net_revenue)] * 2000 + [0.07]
            ]
        )
        consumer.drain(source.stream, tmp_path / "checkpoint")
        assert set(collect_sorted_rows(consumer.read(), total, "outsized")) == {
            (expected, 0)
        }


def test_delivered_sale_with_out_of_range_amount_is_quarantined(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, INPUT_TABLES["transaction_batches"])
    consumer = DeliveredSales(spark, tmp_path / "output")
    source.add(
        [
            make_sale("A", unit_price_ghs=1e18, batch_date=START.date()),
            make_sale("B", batch_date=START.date()),
        ]
    )
    consumer.drain(source.stream, tmp_path / "checkpoint")
    assert [
        collect_sorted_rows(df, "transaction_id")
        for df in (consumer.quarantined(), consumer.read())
    ] == [[("A",)], [("B",)]]


def test_row_count_is_exact_when_progress_history_is_truncated(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    for batch_id in range(6):
        source.add([event(f"E{batch_id}")])
    with temporary_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}
    ):
        assert (
            consumers.AuditLog(spark, tmp_path / "log").drain(
                source.stream, tmp_path / "checkpoint"
            )
            == 6
        )


def test_duplicates_are_dropped_before_single_state_store(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    source.add([event("E1")] * 5000)
    query = consumers.DeduplicatedEvents(spark, tmp_path / "output").start(
        source.stream, tmp_path / "checkpoint"
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 0)


def test_live_job_publishes_and_reports_progress_until_interrupted(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, SALE_MESSAGES)
    reports = []
    settings_before = spark.conf.getAll

    def on_report(report):
        if not reports:
            alert_payload = (
                '{"event_id": "E1", "net_revenue": 600, "is_high_value": true}'
            )
            source.add([(1, 0, START, alert_payload), (2, 0, START, "{")])
        reports.append(report)
        assert report.elapsed_seconds < 120
        if report.events == report.alerts == report.events_logged == 1:
            assert collect_sorted_rows(job.summary()) == [
                (2, 1, 1, 0, 600, 0, "N/A", "N/A", "N/A", 0, 1, 1)
            ]
            raise InterruptedError

    job = LiveJob(
        spark,
        tmp_path / "output",
        tmp_path / "checkpoints",
        "200 milliseconds",
        on_report,
        0.5,
    )
    with pytest.raises(InterruptedError):
        job.run(source.stream)
    assert reports[0].events == 0 and not any(report.is_final for report in reports)
    assert not spark.streams.active and spark.conf.getAll == settings_before


def test_final_report_counts_all_events(spark, odd_dir):
    events = generate_edge_case_tables()["sale_events"]
    final_report = queries.stream_progress(spark, odd_dir).collect()[-1]
    assert (final_report.events, final_report.events_logged) == (
        len(events),
        len(events),
    )
    assert final_report.alerts == sum(row["is_high_value"] is True for row in events)
    assert final_report.is_final and final_report.events_per_second == pytest.approx(
        final_report.events / final_report.elapsed_seconds
    )


EXPECTED_REJECT_REASONS = {
    ' {"event_id": "7", "net_revenue": 1e2, "quantity": -0, "other": {"quantity": "x"}, "unreadable": 1}\n': None,
    '{"event_id": "E", "region": "true", "category": "{}", "seal": 1, "Quantity": "x", "timestamp": null}': None,
    "": "empty",
    " ": "not_an_object",
    '"text"': "not_an_object",
    '[{"event_id": "E"}]': "not_an_object",
    '{"event_id": "E"}]': "not_an_object",
    '{"event_id": "E"},{"seal": 1}': "not_an_object",
    '{"event_id": "E",}': "not_an_object",
    "{'event_id': 'E'}": "not_an_object",
    '{"event_id": "E", "net_revenue": NaN}': "not_an_object",
    '{"event_id": "E", "note": "\\q"}': "not_an_object",
    "{}": "no_event_id",
    '{"event_id": 7, "quantity": "x"}': "no_event_id",
    '{"quantity": {"event_id": "E"}}': "no_event_id",
    '{"quantity": [1], "event_id": "E"}': "bad_field",
    '{"event_id": "E", "quantity": 2.0}': "bad_field",
    '{"event_id": "E", "quantity": 3000000000}': "bad_field",
    '{"event_id": "E", "net_revenue": "NaN"}': "bad_field",
    '{"event_id": "E", "net_revenue": ""}': "bad_field",
    '{"event_id": "E", "is_discounted": "true"}': "bad_field",
    '{"event_id": "E", "is_discounted": 1}': "bad_field",
    '{"event_id": "E", "region": false}': "bad_field",
    '{"event_id": "E", "region":  {"a": 1, "a": 2}}': "bad_field",
    '{"event_id": "E", "timestamp": 1735725600}': "bad_field",
    '{"event_id": "E", "timestamp": ""}': "bad_field",
}


def test_decode_assigns_expected_reject_reasons(spark):
    assert (
        dict(
            collect_sorted_rows(
                decode(
                    create_df(spark, "payload string", zip(EXPECTED_REJECT_REASONS))
                ),
                "payload",
                "reason",
            )
        )
        == EXPECTED_REJECT_REASONS
    )


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records = [
        (b"{}", partition, offset, START.replace(tzinfo=UTC))
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages = kafka_records_to_messages(create_df(spark, schema, records))
    assert (
        dict(messages.dtypes) == SALE_MESSAGES
        and messages.select("message_id").distinct().count() == 4
    )
    assert messages.first()[2:] == (START, "{}")


def test_alert_export_writes_no_file_until_first_alert(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    consumer = consumers.AlertExport(spark, tmp_path / "alerts")
    source.add([event("E1", net_revenue=900.0)])
    assert consumer.drain(source.stream, tmp_path / "checkpoint") == 0
    assert not list(tmp_path.rglob("*.csv"))
    source.add([event("E2", is_high_value=True)])
    assert consumer.drain(source.stream, tmp_path / "checkpoint") == 1
    assert [path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")] == [
        ",".join(SALE_EVENTS)
    ]


def test_audit_log_writes_all_fields_in_topic_format(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    expected_event = event("E1", region=None, category="")
    source.add([expected_event])
    assert (
        consumers.AuditLog(spark, tmp_path / "log").drain(
            source.stream, tmp_path / "checkpoint"
        )
        == 1
    )
    (line,) = (
        line
        for path in tmp_path.glob("log/*.json")
        for line in path.read_text().splitlines()
    )
    expected_event["timestamp"] = expected_event.pop("event_timestamp").isoformat()
    assert json.loads(line) == expected_event


def test_late_alert_merges_two_bursts(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    consumer = consumers.AlertBursts(spark, tmp_path / "bursts")
    for minute_offsets, expected in (((0, 10, 5000), [1, 1, 1]), ((5,), [1, 3])):
        source.add(
            [
                event(
                    "E",
                    is_high_value=True,
                    event_timestamp=START + timedelta(minutes=m),
                )
                for m in minute_offsets
            ]
        )
        consumer.drain(source.stream, tmp_path / "checkpoint")
        assert collect_sorted_rows(consumer.read(), "alerts") == list(zip(expected))


def test_kpi_snapshot_breaks_ties_by_ascending_label(spark):
    events = [
        event("E1", region="b"),
        event("E2", region="B"),
        event("E3", region=None, net_revenue=900.0),
    ]
    assert (
        metrics.kpi_snapshot(
            metrics.totals_per_label(create_df(spark, SALE_EVENTS, events))
        )
        .first()
        .top_region
        == "B"
    )


def test_fill_in_amounts_is_idempotent(spark):
    filled_events = metrics.fill_in_amounts(
        create_df(spark, SALE_EVENTS, generate_edge_case_tables()["sale_events"])
    )
    assert collect_sorted_rows(
        metrics.fill_in_amounts(filled_events)
    ) == collect_sorted_rows(filled_events)
