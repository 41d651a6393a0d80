"""Metrics collected while a table is written, without an extra scan."""

from collections.abc import Mapping
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

from starmart.storage.scratch import materialize

_METRICS_TIMEOUT_SECONDS = 60


class ObservedDataFrame:
    """A DataFrame with observed metrics. Run an action on ``rows``, then call ``figures`` to get them.

    Avoid a shuffle between ``rows`` and the action: retried tasks are only guaranteed to be
    counted once in a job's final stage.
    """

    def __init__(self, rows: DataFrame, aggregates: Mapping[str, Column]):
        self._source = rows
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    def figures(self) -> dict:
        """Return the metrics by name, falling back to a separate aggregation if the action reported none."""
        return self._observed() or self._source.agg(*self._aggregates).first().asDict()

    def materialize(self) -> tuple[DataFrame, dict]:
        """Materialize the DataFrame in scratch storage and return it with its metrics."""
        return materialize(self.rows), self.figures()

    def _observed(self) -> dict:
        """Return the observed metrics, or an empty dict if they are unavailable.

        ``Observation.get`` raises if Spark optimized away an empty plan, and blocks forever if an
        overloaded listener bus dropped the event, so it is called from a thread with a timeout.
        """
        metrics = {}

        def fetch_metrics() -> None:
            with suppress(Py4JJavaError):
                metrics.update(self._observation.get)

        fetch_thread = Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(_METRICS_TIMEOUT_SECONDS)
        return metrics
