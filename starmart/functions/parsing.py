"""String parsers that return null for invalid input.

Spark's casts accept values that are invalid in a sales export (a bare year, a zone offset,
non-ASCII digits), so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"(?:[ T]\d\d?+:\d\d(?::\d\d)?+)?+"
_TIMESTAMP_PATTERN = rf"\A\s*+(?:\d\d?+/\d\d?+/{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d){_TIME_OF_DAY_PATTERN}\s*+\z"
_SLASH_DATE_PATTERN = r"\A\s*+(\d++)/(\d++)/(\d++)"

_MANTISSA_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\A\s*+[+-]?+{_MANTISSA_PATTERN}(?:[eE][+-]?+0*\d{{1,4}})?\s*+\z"
# Zero with a huge exponent, or any number with a huge negative one: both are zero but too expensive to cast.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A\s*+[+-]?+(?:(?:0+\.?0*|\.0+)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}})\s*+\z"


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """Parse ``M/d/yyyy`` or ``yyyy-MM-dd``, with an optional ``H:mm[:ss]``, as ``timestamp_ntz``.

    The result is timezone-naive, so timestamps inside a daylight-saving gap are not shifted.
    With ``day_first``, slash-separated dates are parsed as ``d/M/yyyy``.
    """
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        _to_iso_order(text, day_first).try_cast("timestamp_ntz"),
    )


def _to_iso_order(text: Column, day_first: bool) -> Column:
    """Reorder a well-formed timestamp string to year-month-day. Only leading whitespace requires the slower regex."""
    first = substring_index(text, "/", 1)
    year_and_time = substring_index(text, "/", -1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    month, day = (second, first) if day_first else (first, second)
    reordered = concat(
        substring(year_and_time, 1, 4),
        lit("-"),
        month,
        lit("-"),
        day,
        substr(year_and_time, lit(5)),
    )
    regex_fallback = regexp_replace(
        text, _SLASH_DATE_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    # Whitespace sorts before digits, so text >= "0" means there is no leading whitespace.
    return (
        when(~text.contains("/"), text)
        .when(text >= "0", reordered)
        .otherwise(regex_fallback)
    )


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number in plain or scientific notation, rounding half away from zero to the type's scale."""
    return coalesce(
        when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(decimal_type)),
    )


def is_fractional(number: Column) -> Column:
    """Check whether a decimal (up to 28 integer digits, scale up to 10) has a non-zero fraction; false for null.

    A wider cast would lose the last decimal place in the comparison, and modulo needs a long division per row.
    """
    return ~number.eqNullSafe(number.try_cast("decimal(28,0)"))
