"""Tests for building, refreshing, validating and exporting a warehouse against hand-computed results."""

import csv
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest
from starmart.quality.jobs import landing_gate
from starmart.sources.jobs import ingest_with_fallback
from starmart.warehouse.build import NothingToLoadError, build_warehouse
from starmart.warehouse.validation import get_validation_results
from tests.comparison import connect_duckdb
from tests.export_files import build_csv, create_landing_area
from tests.rows import collect_sorted_rows

# Synthetic sales records. Each exercises one rule; the last has the earliest timestamp.
RECORDS = [
    "1001,A1,MUG OLD,6,12/1/2010 8:26,2.50,100,United Kingdom",
    "1001,A1,MUG OLD,6,12/1/2010 8:26,2.50,100,United Kingdom",
    '1002,10,"7"" FRAME, CAFÉ",2,1/2/2011 5:59,10.00,200.0,EIRE',
    "C1003,A1,MUG OLD,-2,1/2/2011 6:00,2.50,100,United Kingdom",
    "1004,9,LAMP,1,1/3/2011 11:59,40.00,,France",
    "1005,9,NA,3,1/3/2011 12:00,40.00,guest,Brazil",
    "1006,,NO CODE,1,1/3/2011 17:59,7.00,300,Greece",
    "c1007,a1,SMALL MUG,-1,3/27/2011 1:30,4.00,400,",
    "1008,B2,TRAY,abc,3/27/2011 18:00,3.00,500,USA",
    "1009,Z9,DROPPED,5,not a date,1.00,600,Israel",
    "1010,A1,MUG NEW,4,11/30/2010 23:59,2.50,100,Japan",
]
EXPECTED_TABLES = {
    "DIM_FECHA": [
        (1, date(2010, 11, 30), 2010, 4, 11, "November", 48, 30, "Tuesday"),
        (2, date(2010, 12, 1), 2010, 4, 12, "December", 48, 1, "Wednesday"),
        (3, date(2011, 1, 2), 2011, 1, 1, "January", 52, 2, "Sunday"),
        (4, date(2011, 1, 3), 2011, 1, 1, "January", 1, 3, "Monday"),
        (5, date(2011, 3, 27), 2011, 1, 3, "March", 12, 27, "Sunday"),
    ],
    "DIM_HORA": [
        (1, 1, 30, "Madrugada"),
        (2, 5, 59, "Madrugada"),
        (3, 6, 0, "Mañana"),
        (4, 8, 26, "Mañana"),
        (5, 11, 59, "Mañana"),
        (6, 12, 0, "Tarde"),
        (7, 17, 59, "Tarde"),
        (8, 18, 0, "Noche"),
        (9, 23, 59, "Noche"),
    ],
    "DIM_PRODUCTO": [
        (1, "10", '7" FRAME, CAFÉ'),
        (2, "9", "SIN DESCRIPCIÓN"),
        (3, "A1", "MUG NEW"),
        (4, "B2", "TRAY"),
        (5, "a1", "SMALL MUG"),
    ],
    "DIM_CLIENTE": [
        (1, 0, "Desconocido", "Brazil", "América del Sur"),
        (2, 100, "Registrado", "Japan", "Asia-Pacífico"),
        (3, 200, "Registrado", "EIRE", "Europa del Este"),
        (4, 300, "Registrado", "Greece", "Otra Región"),
        (5, 400, "Registrado", None, "Otra Región"),
        (6, 500, "Registrado", "USA", "América del Norte"),
    ],
    "FACT_VENTAS": [
        (1, "1001", 2, 4, 3, 2, 6, 2.5, 15, 0),
        (2, "1001", 2, 4, 3, 2, 6, 2.5, 15, 0),
        (3, "1002", 3, 2, 1, 3, 2, 10, 20, 0),
        (4, "C1003", 3, 3, 3, 2, -2, 2.5, -5, 1),
        (5, "1004", 4, 5, 2, 1, 1, 40, 40, 0),
        (6, "1005", 4, 6, 2, 1, 3, 40, 120, 0),
        (7, "1006", 4, 7, None, 4, 1, 7, 7, 0),
        (8, "c1007", 5, 1, 5, 5, -1, 4, -4, 0),
        (9, "1008", 5, 8, 4, 6, None, 3, None, 0),
        (10, "1010", 1, 9, 3, 2, 4, 2.5, 10, 0),
    ],
}
EXPECTED_REPORTS = {
    "null_foreign_keys": [(0, 0, 1, 0)],
    "cancellation_summary": [(0, 9, 223, 28.88), (1, 1, -5, 5)],
    "revenue_by_region": [
        ("América del Sur", 2, 160),
        ("Asia-Pacífico", 4, 35),
        ("Europa del Este", 1, 20),
        ("Otra Región", 2, 3),
        ("América del Norte", 1, None),
    ],
    "sales_by_time_band": [
        ("Mañana", 4, 65),
        ("Madrugada", 2, 16),
        ("Noche", 2, 10),
        ("Tarde", 2, 127),
    ],
    "top_products": [
        ("9", "SIN DESCRIPCIÓN", 2, 160),
        ("A1", "MUG NEW", 3, 40),
        ("10", '7" FRAME, CAFÉ', 1, 20),
        ("a1", "SMALL MUG", 1, -4),
        ("B2", "TRAY", 1, None),
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from a single CSV file and return the build result."""
    build_dir = tmp_path_factory.mktemp("build")
    create_landing_area(build_dir, {"sales.csv": build_csv(*RECORDS)})
    return build_warehouse(
        spark, str(build_dir / "sales.csv"), str(build_dir / "warehouse")
    )


def test_build_records_audit_metrics(built):
    assert list(built.audit.values()) == [
        11,
        1,
        10,
        datetime(2010, 11, 30, 23, 59),
        datetime(2011, 3, 27, 18),
        1,
        2,
    ]
    assert built.warehouse.audit()["rows_dropped"] == 1


def test_build_persists_validation_results(built):
    results = get_validation_results(built.warehouse)
    assert {
        name: [tuple(row) for row in results.read(name).collect()]
        for name in EXPECTED_REPORTS
    } == EXPECTED_REPORTS
    assert collect_sorted_rows(built.validation, "check_no", "status") == [
        (check_no, "ok") for check_no in range(1, 8)
    ]


def test_build_writes_nothing_without_valid_source_folder(spark, tmp_path):
    source_path = create_landing_area(
        tmp_path / "landing", {"a/notes.txt": b"x", "b/a.csv": b""}
    )
    with pytest.raises(NothingToLoadError, match=source_path):
        build_warehouse(spark, source_path, str(tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError, match="absent"):
        build_warehouse(spark, str(tmp_path / "absent"), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()
