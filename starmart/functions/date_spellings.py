"""Parsers for additional date formats, which are opt-in because they are easily misinterpreted."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from starmart.functions.parsing import parse_timestamp

_SHORT_YEAR_PATTERN = r"\A\s*+(\d\d?+/\d\d?+/)(\d\d)(?!\d)"
_AM_PM_PATTERN = (
    r"\A\s*+(\d\d?+/\d\d?+/\d{4} (?:0?[1-9]|1[0-2]):\d\d(?::\d\d)?+) ([AP])M\s*+\z"
)
_EXCEL_SERIAL_PATTERN = r"\A\s*+(\d{5})(?:(\.\d{1,30}+)\d*+)?\s*+\z"
# Day zero for Excel serial dates.
_EXCEL_EPOCH = "1899-12-30"


def _parse_short_year(text: Column) -> Column:
    return when(
        text.rlike(_SHORT_YEAR_PATTERN),
        parse_timestamp(regexp_replace(text, _SHORT_YEAR_PATTERN, r"$1\20$2")),
    )


def _parse_am_pm(text: Column) -> Column:
    timestamp = parse_timestamp(regexp_extract(text, _AM_PM_PATTERN, 1))
    pm_offset = when(regexp_extract(text, _AM_PM_PATTERN, 2) == "P", 12).otherwise(0)
    return timestamp + make_dt_interval(
        hours=hour(timestamp) % 12 + pm_offset - hour(timestamp)
    )


def _parse_excel_serial(text: Column) -> Column:
    days = regexp_extract(text, _EXCEL_SERIAL_PATTERN, 1).try_cast("int")
    fraction = concat(lit("0"), regexp_extract(text, _EXCEL_SERIAL_PATTERN, 2)).cast(
        "decimal(31,30)"
    )
    seconds = F.round(fraction * lit(86_400).cast("decimal(5,0)"))
    return lit(_EXCEL_EPOCH).cast("timestamp_ntz") + make_dt_interval(
        days=days, secs=seconds
    )


# Examples: 31/1/2024 17:05, 1/31/24 17:05 (always 20yy), 1/31/2024 5:05 PM, 45322.7118 (to the nearest second).
DATE_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "day_first": lambda text: parse_timestamp(text, day_first=True),
    "short_year": _parse_short_year,
    "am_pm": _parse_am_pm,
    "serial": _parse_excel_serial,
}


def parse_first_matching_format(text: Column, date_formats: Sequence[str]) -> Column:
    """Return a struct of ``time`` and format name (``spelling``) for the first format that parses, or null."""
    if unknown := [name for name in date_formats if name not in DATE_PARSERS]:
        raise ValueError(
            f"Unknown date spellings {unknown}; there are {list(DATE_PARSERS)}."
        )
    results = [
        struct(DATE_PARSERS[name](text).alias("time"), lit(name).alias("spelling"))
        for name in date_formats
    ]
    candidates = array(*results).cast(
        "array<struct<time: timestamp_ntz, spelling: string>>"
    )
    return get(F.filter(candidates, lambda candidate: candidate["time"].isNotNull()), 0)
