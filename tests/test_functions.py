"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, concat_ws, lit

from starmart.functions import calendar, geography, money, parsing, text
from starmart.session import create_local_dataframe


def evaluate(spark, value_type, cases, expression) -> dict:
    """Apply a column expression to each key of ``cases`` and return the results keyed by input."""
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {value_type}"
    )
    return dict(
        zip(cases, input_df.select(expression(col("value"))).toArrow()[0].to_pylist())
    )


def test_timestamp_parsing_is_strict_and_timezone_naive(spark):
    cases = {
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        " 01/02/2011T08:26:05\r\n": datetime(2011, 1, 2, 8, 26, 5),
        "\x0b2024-02-29\x0c": datetime(2024, 2, 29),
        "2024-03-31 1:30": datetime(2024, 3, 31, 1, 30),
        "10/10/1582": datetime(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "13/1/2024",
        "2024-1-5",
        "2024",
        "1/5/2024 8",
        "1/5/2024 8:5",
        "1/5/2024 8:00:60",
    ]
    invalid += [
        "1/5/2024  8:00",
        "2024-01-05 08:00:00.5",
        "2024-01-05T08:00Z",
        "\xa01/5/2024",
        "1/5/2024\u2028",
        "now",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert evaluate(spark, "string", cases, parsing.parse_timestamp) == cases


def test_day_first_applies_only_to_slash_separated_dates(spark):
    cases = {
        "13/1/2024": datetime(2024, 1, 13),
        "1/13/2024": None,
        "2024-01-05": datetime(2024, 1, 5),
    }
    assert (
        evaluate(
            spark,
            "string",
            cases,
            lambda value: parsing.parse_timestamp(value, day_first=True),
        )
        == cases
    )


def test_parse_decimal_rounds_half_away_from_zero_or_returns_null(spark):
    valid = {
        "+3": "3",
        ".75": "0.75",
        "5.": "5",
        "1E2": "100",
        " -0.0005\t": "-0.001",
        "1e-00003": "0.001",
    }
    valid |= {
        "0e50": "0",
        "7e-99999999999": "0",
        "999999999.9994": "999999999.999",
        "0" * 60 + "1": "1",
    }
    invalid = [
        "999999999.9995",
        "1e99999999999",
        "1,200",
        "12 pcs",
        "inf",
        "NaN",
        "",
        ".",
        "1e",
        "٣",
        "1d",
        "\x001",
        None,
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate(
            spark,
            "string",
            cases,
            lambda value: parsing.parse_decimal(value, "decimal(12,3)"),
        )
        == cases
    )


def test_fractions_are_detected_at_any_scale_and_magnitude(spark):
    integers = ["0", "-417", "9" * 28]
    fractional = ["12.5", "-0.4", "417.0000000001", "9" * 28 + ".5"]
    cases = {
        Decimal(number): number in fractional for number in integers + fractional
    } | {None: False}
    assert evaluate(spark, "decimal(38,10)", cases, parsing.is_fractional) == cases


def test_mean_just_below_half_a_penny_rounds_down(spark):
    cases = {
        Decimal("4999999999.9999999"): 0.0,
        Decimal("5000000000"): 0.01,
        None: None,
    }
    assert (
        evaluate(
            spark,
            "decimal(37,7)",
            cases,
            lambda total: money.to_report_mean(total, lit(10**12)),
        )
        == cases
    )


def test_date_attributes_use_iso_week_and_calendar_year(spark):
    (actual,) = evaluate(
        spark,
        "date",
        [date(2023, 1, 1)],
        lambda day: concat_ws(" ", *calendar.date_attributes(day).values()),
    ).values()
    assert actual == "2023 1 1 January 52 1 Sunday"


def test_time_bands_change_at_hour_boundaries(spark):
    cases = {
        0: "Madrugada",
        5: "Madrugada",
        6: "Mañana",
        11: "Mañana",
        12: "Tarde",
        17: "Tarde",
        18: "Noche",
        23: "Noche",
    }
    assert evaluate(spark, "int", cases, calendar.time_band) == cases


def test_region_lookup_matches_exactly_and_accepts_custom_mapping(spark):
    cases = {
        "EIRE": "Europa del Este",
        "france": "Otra Región",
        "France ": "Otra Región",
        None: "Otra Región",
    }
    assert evaluate(spark, "string", cases, geography.lookup_region) == cases
    custom_cases = {"EIRE": "Islas", "France": "Otra Región"}
    assert (
        evaluate(
            spark,
            "string",
            custom_cases,
            lambda country: geography.lookup_region(country, {"Islas": ["EIRE"]}),
        )
        == custom_cases
    )


def test_normalise_preserves_accents_and_non_breaking_spaces(spark):
    cases = {
        " crème \t brûlée\n": "CRÈME BRÛLÉE",
        "a\xa0b": "A\xa0B",
        "straße": "STRASSE",
        "\n": "",
        None: None,
    }
    assert evaluate(spark, "string", cases, text.normalise) == cases
