"""Decode Excel exports in parallel, one workbook at a time per task.

Spark has no Excel data source and zip archives are not splittable, so this is the only reader that
runs Python. XLSX limits a sheet to 1,048,576 rows, which bounds memory use per task.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.sources import xlsx
from starmart.sources.exports import (
    MISSING_COLUMNS_ERROR_PREFIX,
    UNREADABLE_ERROR_PREFIX,
)
from starmart.sources.tables import EXPORT_HEADER, TEXT_COLUMNS
from starmart.sources.xlsx import FirstSheetReader

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 20_000
_SHEET_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        *[(name, pa.string()) for name in ("problem", *TEXT_COLUMNS)],
    ]
)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode workbooks into rows. The input must have ``file`` and ``content`` columns."""
    schema = from_arrow_schema(_SHEET_SCHEMA).add(files.schema["file"])
    return files.select("file", "content").mapInArrow(_decode_batches, schema)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, content in enumerate(batch["content"]):
            rows = _decode_workbook(content.as_py())
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                chunk = rows[start : start + _ROWS_PER_BATCH]
                output_batch = pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=_SHEET_SCHEMA
                )
                yield output_batch.append_column(
                    "file", batch["file"].take([index] * len(chunk))
                )


def _decode_workbook(content: bytes) -> list[tuple]:
    try:
        return _read_sheet_rows(content)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception during zip, XML or number parsing.
        return [_make_file_status_row(f"{UNREADABLE_ERROR_PREFIX}{error!r}")]


def _read_sheet_rows(content: bytes) -> list[tuple]:
    rows = FirstSheetReader(content).rows()
    first_row_number, first_row = next(rows, (1, {}))
    header = first_row if first_row_number == 1 else {}
    header_positions = {
        name.strip(): column for column, name in reversed(header.items()) if name
    }
    if missing_columns := [
        name for name in EXPORT_HEADER if name not in header_positions
    ]:
        return [
            _make_file_status_row(
                MISSING_COLUMNS_ERROR_PREFIX + ", ".join(missing_columns)
            )
        ]
    columns = [header_positions[name] for name in EXPORT_HEADER]
    return [
        _make_file_status_row(None),
        *[
            (row_number - 1, None, *map(values.get, columns))
            for row_number, values in rows
        ],
    ]


def _make_file_status_row(error_message: str | None) -> tuple:
    return (0, error_message, *[None] * len(TEXT_COLUMNS))
