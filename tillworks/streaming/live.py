"""The live job: decode the topic once and fan out valid events to the alert export, KPI board and audit log."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillworks.schemas import Schema
from tillworks.streaming.consumers import (
    AlertExport,
    AuditLog,
    Ingest,
    KpiBoard,
    OverflowEvents,
)
from tillworks.streaming.progress import REPORT_SECONDS, ProgressLog
from tillworks.streaming.repairs import RepairStore

logger = logging.getLogger(__name__)

LIVE_REPORT: Schema = {
    "elapsed_seconds": "double",
    "events": "bigint",
    "alerts": "bigint",
    "events_logged": "bigint",
    "events_per_second": "double",
    "is_final": "boolean",
}


class LiveReport(NamedTuple):
    """Consumer progress metrics for the current run."""

    elapsed_seconds: float
    events: int
    alerts: int
    events_logged: int
    events_per_second: float
    is_final: bool


class LiveJob:
    """Runs the consumers of one topic, writing results under `output` and checkpoints under `checkpoints`.

    With a trigger `interval` such as "10 seconds", the job runs until it is interrupted or a consumer fails. Without
    one, it processes the available data and returns. In both modes, `report` is called periodically and at the end.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoints: str,
        interval: str | None = None,
        report: Callable[[LiveReport], object] = logger.info,
        report_seconds: float = REPORT_SECONDS,
    ):
        self.ingest = Ingest(spark, f"{output}/decoded")
        self.alerts = AlertExport(spark, f"{output}/alerts")
        self.board = KpiBoard(spark, f"{output}/kpi_board")
        self.audit = AuditLog(spark, f"{output}/audit_log")
        self.outsized = OverflowEvents(spark, f"{output}/outsized_events")
        self.repairs = RepairStore(self.ingest, f"{output}/replayed")
        self._checkpoints = checkpoints
        self._interval = interval
        self._report = report
        self._report_seconds = report_seconds

    def run(self, messages: DataFrame) -> DataFrame:
        """Decode and consume a stream of topic messages, and return the `summary`."""
        with ProgressLog(messages.sparkSession) as progress_log, ExitStack() as stack:
            ingest_query = self.ingest.start(
                messages, f"{self._checkpoints}/ingest", self._interval
            )
            stack.callback(ingest_query.stop)
            if self._interval is None:
                ingest_query.awaitTermination()
            self._feed(self._accepted_events(), progress_log, {"ingest": ingest_query})
        return self.summary()

    def replay(self, repairs: DataFrame) -> DataFrame:
        """Accept and consume repaired messages, and return the `summary`. Call only while the job is stopped."""
        self.repairs.accept(repairs)
        self.consume(self._accepted_events())
        return self.summary()

    def consume(self, events: DataFrame) -> None:
        """Run the consumers on decoded events. If one of them fails, all are stopped."""
        with ProgressLog(events.sparkSession) as progress_log:
            self._feed(events, progress_log, {})

    def _accepted_events(self) -> DataFrame:
        return self.ingest.events(as_stream=True).unionByName(
            self.repairs.events(as_stream=True).drop("repair_id")
        )

    def _feed(
        self,
        events: DataFrame,
        progress_log: ProgressLog,
        queries: dict[str, StreamingQuery],
    ) -> None:
        consumers = {
            "board": self.board,
            "alerts": self.alerts,
            "audit": self.audit,
            "outsized": self.outsized,
        }
        with ExitStack() as stack:
            for name, consumer in consumers.items():
                queries[name] = consumer.start(
                    events, f"{self._checkpoints}/{name}", self._interval
                )
                stack.callback(queries[name].stop)
            for elapsed, counts, is_final in progress_log.watch(
                queries, self._report_seconds
            ):
                rate = counts["board"] / elapsed
                self._report(
                    LiveReport(
                        elapsed,
                        counts["board"],
                        counts["alerts"],
                        counts["audit"],
                        rate,
                        is_final,
                    )
                )

    def summary(self) -> DataFrame:
        """Return one row covering all runs: the message count, the KPIs, and the alert and audit log row counts."""

        def count_rows(df: DataFrame, alias: str):
            return df.agg(count("*")).scalar().alias(alias)

        return self.board.read().select(
            count_rows(self.ingest.read(), "messages"),
            "*",
            count_rows(self.alerts.read(), "alerts"),
            count_rows(self.audit.read(), "events_logged"),
        )
