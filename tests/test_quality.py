"""Tests that the data quality checks detect missing, duplicate and anomalous data."""

from datetime import date, timedelta

import pytest
from starmart.quality import completeness
from tests.rows import create_enriched_df, make_line, create_raw_df, collect_sorted_rows

LINES = [
    make_line(),
    make_line(quantity=None),
    make_line(quantity="2"),
    make_line(invoicedate="2/1/2024"),
]


def test_gap_check_separates_undated_from_missing_invoices_and_logs_invalid_numbers(
    spark, caplog
):
    lines = [
        make_line(invoiceno=invoice_no)
        for invoice_no in ("1", "C2", "6", "8", "A-9", "9" * 19)
    ]
    gaps_df = completeness.find_invoice_number_gaps(
        create_raw_df(spark, [*lines, make_line(invoiceno="4", invoicedate=None)])
    )
    assert collect_sorted_rows(gaps_df) == [(3, 5, 3, 1), (7, 7, 1, 0)]
    assert "2 invoices have a number that is not of the sequence" in caplog.text


def test_duplicate_invoice_check_ignores_anonymous_customers(spark):
    customer_ids = [None, "guest", "7", "7", "8"]
    lines = [
        make_line(
            invoiceno=str(day), invoicedate=f"1/{day}/2024", customerid=customer_id
        )
        for day, customer_id in enumerate(customer_ids, 1)
    ]
    assert collect_sorted_rows(
        completeness.find_duplicate_invoices(create_enriched_df(spark, lines))
    ) == [("4", "3", 7, 86_400, 1, 2.5)]


def test_daily_volume_check_flags_missing_low_and_high_days(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(70)]
    anomalous_counts = {days[57]: 0, days[58]: 1, days[59]: 13}
    daily_counts = {
        day: 0 if day.weekday() == 5 else 4 for day in days
    } | anomalous_counts
    lines_df = create_enriched_df(
        spark,
        [
            make_line(invoicedate=str(day))
            for day, count in daily_counts.items()
            for _ in range(count)
        ],
    )
    anomalies_df = completeness.check_daily_volume(lines_df).filter(
        "status NOT IN ('ok', 'unknown')"
    )
    assert collect_sorted_rows(anomalies_df, "fecha", "status") == list(
        zip(anomalous_counts, ["missing", "low", "high"])
    )
