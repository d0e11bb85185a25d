"""Callbacks for idle triggers, where a streaming query finds no new data."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

# A query started with this setting emits an event for every idle trigger.
IDLE_PROGRESS_CONF = {"spark.sql.streaming.noDataProgressEventInterval": "0ms"}


def register_idle_callback(
    spark: SparkSession, query: StreamingQuery, callback: Callable[[], object]
) -> None:
    """Invoke ``callback`` on each idle trigger while the query is active. Spark logs any errors."""
    spark.streams.addListener(_IdleListener(spark, query, callback))


class _IdleListener(StreamingQueryListener):
    def __init__(
        self, spark: SparkSession, query: StreamingQuery, callback: Callable[[], object]
    ):
        self._streams = spark.streams
        self._query = query
        self._work = callback
        self._last_start = datetime.min.replace(tzinfo=UTC)

    def onQueryIdle(self, event) -> None:
        # Coalesce all triggers that fired during the previous callback into a single call.
        is_due = datetime.fromisoformat(event.timestamp) > self._last_start
        if is_due and str(event.runId) == self._query.runId and self._query.isActive:
            self._last_start = datetime.now(UTC)
            self._work()

    def onQueryTerminated(self, event) -> None:
        if not self._query.isActive:
            self._streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass
