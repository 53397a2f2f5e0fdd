"""Periodic progress reporting for running consumers."""

from __future__ import annotations

import threading
import time
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

REPORT_SECONDS = 10.0

_POLL_SECONDS = 0.05
_LAST_EVENT_TIMEOUT_SECONDS = 120
_ROW_COUNT_METRIC = "taken"


class Progress(NamedTuple):
    """The number of rows each consumer has processed since monitoring started."""

    elapsed_seconds: float
    taken: dict[str, int]
    is_final: bool


def observe_row_count(stream: DataFrame) -> DataFrame:
    """Attach the observed metric that `ProgressLog` reports, which counts rows without a second scan."""
    return stream.observe(_ROW_COUNT_METRIC, count(lit(1)).alias("rows"))


def _await_termination(queries: list[StreamingQuery], deadline: float) -> bool:
    """Return True once all queries terminate, or False if the deadline passes first. Raise if any query fails."""
    while True:
        all_terminated = not any(query.isActive for query in queries)
        for query in queries:
            if error := query.exception():
                raise error
        if all_terminated or time.monotonic() >= deadline:
            return all_terminated
        time.sleep(_POLL_SECONDS)


class ProgressLog(StreamingQueryListener):
    """Accumulates micro-batch row counts for the queries started inside its `with` block."""

    def __init__(self, spark: SparkSession):
        self._streams = spark.streams
        self._rows = Counter()
        self._ended = defaultdict(threading.Event)
        self._lock = threading.Lock()

    def __enter__(self) -> ProgressLog:
        self._streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        self._streams.removeListener(self)

    def _end_of(self, run_id: object) -> threading.Event:
        with self._lock:
            return self._ended[str(run_id)]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if observed := event.progress.observedMetrics.get(_ROW_COUNT_METRIC):
            self._rows[str(event.progress.runId)] += observed["rows"]

    def onQueryTerminated(self, event) -> None:
        self._end_of(event.runId).set()

    def watch(
        self,
        queries: Mapping[str, StreamingQuery],
        report_seconds: float = REPORT_SECONDS,
    ) -> Iterator[Progress]:
        """Yield progress for the named queries every `report_seconds`, and once more after they all terminate."""
        start_time = time.monotonic()
        all_terminated = False
        while not all_terminated:
            all_terminated = _await_termination(
                list(queries.values()), time.monotonic() + report_seconds
            )
            # Listener events are ordered but asynchronous, so a count is final only after the termination event.
            termination_events = (
                self._end_of(query.runId) for query in queries.values()
            )
            if all_terminated and not all(
                event.wait(_LAST_EVENT_TIMEOUT_SECONDS) for event in termination_events
            ):
                raise TimeoutError(
                    "The queries have ended, but Spark has not delivered their last progress"
                )
            row_counts = {
                name: self._rows[query.runId] for name, query in queries.items()
            }
            yield Progress(time.monotonic() - start_time, row_counts, all_terminated)
