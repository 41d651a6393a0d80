"""Date and time attributes of dates and timezone-naive timestamps.

Several Spark functions (``date_format``, ``date_trunc``, ``timestampdiff``) convert their argument
using the session time zone, which shifts timestamps inside a daylight-saving gap. These helpers
avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    get,
    lit,
    make_dt_interval,
    month,
    quarter,
    split,
    trunc,
    weekday,
    weekofyear,
    year,
)

MONTH_NAMES = "January February March April May June July August September October November December"
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

# The four six-hour bands of the day, starting at midnight.
TIME_BANDS = ("Madrugada", "Mañana", "Tarde", "Noche")


def _nth_word(words: str, index: Column) -> Column:
    return get(split(lit(words), " "), index)


def date_attributes(date: Column) -> dict[str, Column]:
    """Return the date hierarchy columns. ``semana`` is the ISO week, while ``anio`` is the calendar year."""
    return {
        "anio": year(date),
        "trimestre": quarter(date),
        "mes": month(date),
        "nombre_mes": _nth_word(MONTH_NAMES, month(date) - 1),
        "semana": weekofyear(date),
        "dia": dayofmonth(date),
        "nombre_dia": _nth_word(WEEKDAY_NAMES, weekday(date)),
    }


def time_band(hour: Column) -> Column:
    """Map an hour (0-23) to its time-of-day band."""
    return _nth_word(" ".join(TIME_BANDS), (hour / 6).cast("int"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timezone-naive timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)
