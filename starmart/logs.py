"""Helpers for logging a job's findings."""

import logging

from pyspark.sql import DataFrame

_MAX_LOGGED_ROWS = 20


def warn_if_any(logger: logging.Logger, title: str, findings: DataFrame) -> None:
    """Log a warning with the first few findings, if there are any."""
    rows = findings.take(_MAX_LOGGED_ROWS + 1)
    if rows:
        lines = [
            " | ".join(str(value) for value in row if value is not None)
            for row in rows[:_MAX_LOGGED_ROWS]
        ]
        logger.warning(
            "%s:\n  %s%s",
            title,
            "\n  ".join(lines),
            "\n  and more" if len(rows) > _MAX_LOGGED_ROWS else "",
        )
