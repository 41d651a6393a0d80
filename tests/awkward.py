"""Edge-case rows for the tests. All data is synthetic, including the malformed text."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import make_feed_row, make_line

_LONG_NAME = " ".join(f"WORD{index}" for index in range(40))

EDGE_CASE_LINES = [
    # Timestamps in a daylight-saving gap, outliers, and slightly malformed values.
    make_line(invoiceno="X1", customerid="9001", invoicedate="3/31/2024 1:30"),
    make_line(
        invoiceno="CX1",
        customerid="9001",
        invoicedate="2024-04-01T1:30:00",
        quantity="-1",
    ),
    make_line(
        invoiceno="CX2",
        customerid="9001",
        invoicedate="2024-04-01 01:30:01",
        quantity="-1",
    ),
    make_line(
        invoiceno="X2", customerid="9002", invoicedate="\t1/1/2021\n", country="Brazil"
    ),
    make_line(
        invoiceno="X2",
        customerid="9002",
        invoicedate="12/31/2024 23:59:59",
        country="Japan",
    ),
    *[
        make_line(invoicedate=text)
        for text in (
            "",
            " ",
            "2024-1-5",
            "1/5/24",
            "1/5/2024 24:00",
            "0000-01-01",
            None,
        )
    ],
    # Session gaps of exactly 30 minutes and of 30 minutes plus one second.
    *[
        make_line(invoiceno="X3", customerid="9003", invoicedate=f"6/1/2024 {time}")
        for time in ("9:00", "9:30", "10:00:01")
    ],
    # Numeric edge cases: rounding, overflow and malformed values.
    *[
        make_line(quantity=text)
        for text in (
            "0.0005",
            "-0.0005",
            "1e3",
            "5.",
            "999999999.9995",
            "",
            "1_000",
            "٣",
            "0",
        )
    ],
    *[
        make_line(unitprice=text)
        for text in ("0.005", "-1", "0", "12.5", "12.5001", "0.5", "0.4999", None)
    ],
    *[
        make_line(customerid=text)
        for text in (
            "0",
            "-5",
            "1e2",
            "9223372036854775807",
            "9223372036854775808",
            " ",
        )
    ],
    # Near-duplicate or empty stock codes, descriptions and countries.
    *[
        make_line(stockcode=code, description=f"CODE {code}")
        for code in ("", " ", "a1", "A1 ", "é", "e\u0301", "😀", "～")
    ],
    make_line(stockcode=None, description=None, invoiceno=""),
    make_line(stockcode="Q1", description=' "QUOTED", BACK\\SLASH\r\nNEXT\rLINE\n '),
    make_line(stockcode="Q2", description=""),
    make_line(stockcode="Q3", description="NAMED"),
    make_line(stockcode="Q3", description=None, quantity=None),
    make_line(stockcode="Q4", description=_LONG_NAME),
    make_line(stockcode="Q5", description="red  TIN\tjug jug"),
    *[
        make_line(customerid="9004", country=country)
        for country in (" united  kingdom", "", "EIRE", None)
    ],
    # The same order under three invoice numbers, and an undated invoice numbered between them.
    *[
        make_line(invoiceno=invoice_no, customerid="9009", stockcode=code)
        for invoice_no in ("7", "8", "12")
        for code in "PQ"
    ],
    make_line(invoiceno="C10", invoicedate=None),
    # A customer with only a cancellation, and exact duplicates.
    make_line(invoiceno="CX4", customerid="9005", stockcode="Q6", quantity=None),
    *[
        make_line(invoiceno="cX5", customerid="9006", quantity=text)
        for text in ("6", "6.0", "+6")
    ],
]
EDGE_CASE_FEED_ROWS = [
    make_feed_row(
        3, 1, invoiceno="X2", stockcode="N1", description="NEW", customerid="9007"
    ),
    make_feed_row(
        2,
        3,
        invoiceno="X2",
        stockcode="N1",
        description=None,
        customerid="9007",
        country=None,
    ),
    make_feed_row(
        2,
        3,
        invoiceno="X2",
        stockcode="N1",
        description=None,
        customerid="9007",
        country=None,
    ),
    make_feed_row(1, 5, invoiceno="X3", invoicedate="pending"),
    make_feed_row(4, 5, datetime(2024, 1, 6, 10), invoiceno="X6", stockcode=None),
    make_feed_row(
        5, 5, datetime(2024, 1, 6, 10, 0, 0, 1), invoiceno="X6", quantity="many"
    ),
]
EDGE_CASE_CATALOG_ROWS = [
    {"stockcode": "L1", "description": f"{_LONG_NAME} EXTRA", "category": ""},
    {"stockcode": "L3", "description": "JUG TIN RED SMALL", "category": None},
    {"stockcode": "L2", "description": "JUG TIN RED LARGE", "category": None},
    {"stockcode": "L4", "description": "SIN DESCRIPCIÓN", "category": None},
]
EDGE_CASE_CRM_RECORDS = [
    dict(
        zip(
            (
                "record_id",
                "customerid",
                "changed_at",
                "account_type",
                "country",
                "is_deleted",
            ),
            record,
        )
    )
    for record in [
        (-1, "9001", datetime(2024, 3, 31, 1, 30), "Mayorista", None, None),
        (-2, "9001", datetime(2024, 3, 31, 1, 30), "Minorista", "USA", False),
        (-3, "9003.0", datetime(2024, 6, 1, 9, 0, 0, 1), None, "Canada", False),
        (-4, " 9003", datetime(2024, 6, 1, 10), "Minorista", "Japan", True),
        (-5, "9003.5", datetime(2024, 7, 1), "Minorista", "Japan", False),
        (-8, "9002.0000000001", datetime(2020, 1, 1), "Minorista", "Canada", False),
        (-6, "0", datetime(2020, 1, 1), "Minorista", "Japan", False),
        (-7, "9008", None, "Minorista", "Japan", False),
    ]
]


def write_data_dir(source_dir: str, target_dir: Path) -> str:
    """Copy the source tables and add the edge-case rows, placing the lines at both ends of the source order."""
    lines = [
        {"line_pos": index - 5 if index < 5 else 10**15 + index, **line}
        for index, line in enumerate(EDGE_CASE_LINES)
    ]
    extra_rows = {
        "invoice_lines": lines,
        "invoice_feed": EDGE_CASE_FEED_ROWS,
        "product_catalog": EDGE_CASE_CATALOG_ROWS,
        "crm_records": EDGE_CASE_CRM_RECORDS,
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows[::-1], table.schema), table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
