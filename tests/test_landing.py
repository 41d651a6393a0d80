"""Tests for landing file ingestion and the folder-level quality gate."""

import csv
import io
import random
import re
from collections import Counter
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from starmart.plans.staging import stage
from starmart.quality import gate
from starmart.quality.jobs import landing_gate
from starmart.session import create_local_dataframe
from starmart.sources import jobs
from starmart.sources.archive import unpack
from starmart.sources.exports import MISSING_VALUE_TOKENS
from starmart.sources.landing import extract
from starmart.sources.tables import ARCHIVE_SCHEMA, EXPORT_HEADER, TEXT_COLUMNS
from starmart.sources.xlsx import FirstSheetReader
from tests.export_files import (
    HEADER,
    RECORD,
    build_csv,
    create_landing_area,
    build_text_cells_xml,
    build_text_workbook,
    build_workbook,
)
from tests.rows import collect_sorted_rows


def parse_with_csv_module(content: bytes) -> list[tuple]:
    reader = csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    column_names = [name.strip() for name in header]
    if not set(EXPORT_HEADER) <= set(column_names):
        return []
    rows = [
        [dict(zip(column_names, record)).get(name, "") for name in EXPORT_HEADER]
        for record in records
    ]
    return [
        (row_no, *[None if cell in MISSING_VALUE_TOKENS else cell for cell in row])
        for row_no, row in enumerate(rows, 1)
    ]


def generate_edge_case_csv(seed: int) -> bytes:
    """Generate a synthetic, well-formed CSV with special characters, mixed line endings and ragged rows."""
    rng = random.Random(seed)
    tokens = [
        "a",
        "É",
        "\x85",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "NA",
        "\0",
        "\n\n",
        "long\n" * 60,
    ]
    header = rng.sample([*EXPORT_HEADER, "Channel"], 9)
    records = [
        ",".join(rng.choice(["{}", " {} ", '"{}"']).format(name) for name in header)
    ]
    for _ in range(40):
        cells = [
            "".join(rng.choices(tokens, k=rng.randint(0, 2)))
            for _ in range(rng.choice([0, 1, 5, 9, 9, 9]))
        ]
        quoted = [
            (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set(',"\r\n') or rng.random() < 0.2
                else cell
            )
            for cell in cells
        ]
        records.append(",".join(quoted))
    text = "".join(
        record + rng.choice(["\n", "\r\n"]) for record in ["", *records]
    ) + rng.choice(["", "last"])
    return text.encode("latin-1")


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_csv_parsing_matches_csv_module(request, session, tmp_path):
    contents = {f"[{seed}] é+%.csv": generate_edge_case_csv(seed) for seed in range(3)}
    rows_df = extract(
        request.getfixturevalue(session),
        create_landing_area(tmp_path, contents),
        ["csv"],
    ).rows
    expected = [
        (name, *row)
        for name, content in contents.items()
        for row in parse_with_csv_module(content)
    ]
    assert (
        collect_sorted_rows(rows_df, "file_name", "row_no", *TEXT_COLUMNS) == expected
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_quote_in_unquoted_field_is_literal(request, session, tmp_path):
    inch_mark_record = RECORD.replace("MUG", '7" FRAME')
    multiline_record = RECORD.replace("MUG", '"A\nB"')
    content = build_csv(
        *[RECORD] * 9,
        inch_mark_record,
        *[RECORD] * 9,
        multiline_record,
        inch_mark_record,
        multiline_record,
        inch_mark_record,
        *[RECORD] * 9,
    )
    rows_df = extract(
        request.getfixturevalue(session),
        create_landing_area(tmp_path, {"a.csv": content}),
        ["csv"],
    ).rows
    assert collect_sorted_rows(
        rows_df, "row_no", *TEXT_COLUMNS
    ) == parse_with_csv_module(content)


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_corrupt_file_and_bom_handling_is_independent_of_file_splitting(
    request, session, tmp_path
):
    # The corruption in these files is synthetic.
    records = [RECORD] * 20
    unclosed_quote_record = RECORD.replace("MUG", '"MUG')
    contents = {
        "blank/a.csv": b"\r\n" * 300,
        "cut_in_field/a.csv": build_csv(*records, RECORD[:10]),
        "cut_in_quotes/a.csv": build_csv(*records, '1001,A1,"7"" FRA'),
        "marked/a.csv": b"\xef\xbb\xbf" + build_csv(*records),
        "open_header/a.csv": b'"' + build_csv(*records),
        "unclosed/a.csv": build_csv(*records, unclosed_quote_record, *records),
    }
    extracted = extract(
        request.getfixturevalue(session),
        create_landing_area(tmp_path, contents),
        ["csv"],
    )
    assert collect_sorted_rows(
        gate.summarize_folder_status(extracted, gate.find_blocking_errors(extracted)),
        "folder",
        "rows_read",
        "status",
    ) == [
        ("blank", 0, "bad_file"),
        ("cut_in_field", 21, "ok"),
        ("cut_in_quotes", 0, "bad_file"),
        ("marked", 20, "ok"),
        ("open_header", 0, "bad_file"),
        ("unclosed", 0, "bad_file"),
    ]


def test_archived_csv_parsing_matches_csv_module(spark, medium_dir):
    archive = (
        pq.read_table(f"{medium_dir}/landing_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    csv_files = [file for file in archive if file["file_name"].endswith(".csv")]
    expected = [
        (file["file_id"], *row)
        for file in csv_files
        for row in parse_with_csv_module(file["file_bytes"])
    ]
    assert collect_sorted_rows(jobs.ingest_csv_files(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>2.5499999999999998</v></c>", "2.55"),
        ("<c><v>417.0</v></c>", "417"),
        ("<c><v>1E+21</v></c>", "1000000000000000000000"),
        ("<c><v>-1.5E-7</v></c>", "-0.00000015"),
        ('<c s="1"><v>45296.416666666</v></c>', "2024-01-05 10:00:00"),
        ('<c s="2"><v>45296.999999</v></c>', "2024-01-06 00:00:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="3"><v>45296</v></c>', "45296"),
        ('<c t="s"><v>0</v></c>', " RED MUG\r"),
        ('<c t="str"><f>A1</f><v>computed</v></c>', "computed"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
    ],
)
def test_xlsx_cell_is_converted_to_text(cell, text):
    shared_strings = (
        "<si><r><t> RED</t></r><r><t> MUG_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert list(
        FirstSheetReader(
            build_workbook(f"<row>{cell}</row>", shared=shared_strings)
        ).rows()
    )[1] == (2, {1: text})


def test_ingests_first_sheet_of_archived_workbooks(spark, medium_dir):
    """There is no reference XLSX parser, so check row counts against the sheet XML and validate values through staging."""
    rows_df = jobs.ingest_workbooks(spark, medium_dir)
    files = pq.read_table(f"{medium_dir}/landing_files.parquet").to_pylist()
    contents = {file["file_id"]: file["file_bytes"] for file in files}
    for file_id, count in collect_sorted_rows(rows_df.groupBy("file_id").count()):
        archive = ZipFile(io.BytesIO(contents[file_id]))
        sheets = [
            archive.read(name) for name in archive.namelist() if "worksheets/" in name
        ]
        assert count + 1 in [
            len(re.findall(rb"<row[^>]*><c", sheet)) for sheet in sheets
        ]
    assert (
        stage(rows_df)
        .dropna(subset=["invoice_no", "cantidad", "precio_unitario"])
        .count()
        > 0.97 * rows_df.count()
    )


def test_supports_1904_date_system():
    content = build_workbook('<row><c s="1"><v>1.5</v></c></row>', from_1904=True)
    assert list(FirstSheetReader(content).rows())[1] == (2, {1: "1904-01-02 12:00:00"})


def test_workbook_rows_keep_their_sheet_position(spark, tmp_path):
    rows_xml = f'<row r="2">{build_text_cells_xml(["x", " Peru", "NA"])}</row><row r="3"><c s="1"/></row>'
    rows_xml += '<row r="7"><c r="I7"><v>5</v></c></row><row r="8"><c r="AB8"><v>1</v></c></row>'
    header = ["Channel", *[f" {name} " for name in reversed(EXPORT_HEADER)]]
    extracted = extract(
        spark,
        create_landing_area(tmp_path, {"a.xlsx": build_workbook(rows_xml, header)}),
    )
    assert collect_sorted_rows(
        extracted.rows, "row_no", "invoiceno", "customerid", "country"
    ) == [
        (1, None, None, " Peru"),
        (6, "5", None, None),
        (7, None, None, None),
    ]


def test_each_folder_gets_first_matching_status(spark, tmp_path):
    workbook = build_text_workbook(RECORD.split(","))
    null_invoice_record = RECORD.replace("1001", "NULL")
    fractional_customer_record = RECORD.replace(",100,", ",417.0000000001,")
    contents = {
        "both/a.xlsx": workbook,
        "both/b.csv": build_csv(null_invoice_record),
        "csv/a.csv": build_csv(RECORD, RECORD, ",,TOTAL,2,,,12.5,"),
        "csv/b.XLSX": workbook,
        # Deliberately truncated workbook.
        "damaged/a.xlsx": workbook[:200],
        "damaged/b.csv": build_csv(RECORD),
        "empty/a.csv": b"",
        "empty/b.csv": build_csv(null_invoice_record),
        "fractional/a.csv": build_csv(fractional_customer_record),
        "header/a.csv": build_csv(),
        "lacking/a.csv": build_csv(RECORD, header=HEADER.replace("Country", "country")),
        "nested/neither/a.txt": b"",
        "null/a.csv": build_csv(fractional_customer_record, null_invoice_record),
    }
    extracted = extract(spark, create_landing_area(tmp_path, contents))
    errors_df = gate.find_blocking_errors(extracted)
    assert collect_sorted_rows(gate.summarize_folder_status(extracted, errors_df)) == [
        ("both", "xlsx", 1, 1, 1, "ok"),
        ("csv", "csv", 1, 3, 2, "ok"),
        ("damaged", "xlsx", 1, 0, 0, "bad_file"),
        ("empty", "csv", 2, 1, 1, "bad_file"),
        ("fractional", "csv", 1, 1, 1, "fractional_customer"),
        ("header", "csv", 1, 0, 0, "ok"),
        ("lacking", "csv", 1, 0, 0, "bad_file"),
        ("nested/neither", None, 0, 0, 0, "no_source"),
        ("null", "csv", 1, 2, 2, "null_invoice"),
    ]
    assert {
        ("empty", "a.csv", None, "bad_file", "empty file"),
        ("lacking", "a.csv", None, "bad_file", "lacks columns: Country"),
        ("nested/neither", None, None, "no_source", "no *.xlsx or *.csv file"),
        ("null", "a.csv", 2, "null_invoice", None),
    } < set(
        collect_sorted_rows(
            errors_df, "folder", "file_name", "row_no", "reason", "detail"
        )
    )


def test_unpack_round_trips_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        ("..", "../up.csv"),
        ("", "_hidden.csv"),
        ("a/b", ".csv"),
        ("_A é+%41", "9~x:*?.csv"),
        ("x", "y._COPYING_"),
    ]
    archive = [
        (file_id, *name, build_csv(RECORD)) for file_id, name in enumerate(names, -1)
    ]
    root = tmp_path / "deep" / "landing área"
    assert unpack(
        create_local_dataframe(spark, archive, ARCHIVE_SCHEMA), str(root)
    ) == len(names)
    assert all(root in file.parents for file in tmp_path.rglob("*") if file.is_file())
    extracted = extract(spark, str(root))
    assert collect_sorted_rows(extracted.files, "file_id", "folder", "file_name") == [
        file[:3] for file in archive
    ]
    assert extracted.refused_files().isEmpty()


def test_archive_is_extracted_and_validated_per_folder(spark, medium_dir):
    archive = pq.read_table(f"{medium_dir}/landing_files.parquet").to_pylist()
    workbook_folders = {
        file["folder"] for file in archive if file["file_name"].endswith(".xlsx")
    }
    fallback_files = [
        file
        for file in archive
        if file["file_name"].endswith(".csv") and file["folder"] not in workbook_folders
    ]
    expected = [
        (file["file_id"], *row)
        for file in fallback_files
        for row in parse_with_csv_module(file["file_bytes"])
    ]
    ingested_rows = collect_sorted_rows(jobs.ingest_with_fallback(spark, medium_dir))
    assert Counter(row[2:] for row in ingested_rows) == Counter(
        expected + collect_sorted_rows(jobs.ingest_workbooks(spark, medium_dir))
    )

    rows_read = Counter(row[0] for row in ingested_rows)
    gate_results = collect_sorted_rows(
        landing_gate(spark, medium_dir), "folder", "rows_read"
    )
    assert gate_results == sorted(
        {(file["folder"], rows_read[file["folder"]]) for file in archive}
    )
