"""Constants and helpers shared by the CSV and workbook readers.

A reader turns files into *decoded rows*: ``file``, ``row_no``, ``problem`` and the eight text
columns. ``file`` holds source metadata and is passed through unchanged. Row 0 is the file's status
row. If its ``problem`` is set, the file is rejected and has no other rows.
"""

from pyspark.sql import DataFrame

from starmart.sources.tables import TEXT_COLUMNS

EMPTY_FILE_ERROR = "empty file"
UNREADABLE_ERROR_PREFIX = "unreadable: "
UNCLOSED_QUOTE_ERROR = f"{UNREADABLE_ERROR_PREFIX}a quote is not closed"
MISSING_COLUMNS_ERROR_PREFIX = "lacks columns: "

# Cell values treated as null in an export. These match the default NA values in pandas.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def to_landing_rows(decoded_rows: DataFrame) -> DataFrame:
    """Flatten decoded rows for storage, replacing exact matches of missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    text_exprs = [
        f"IF({name} IN ({tokens}), NULL, {name}) AS {name}" for name in TEXT_COLUMNS
    ]
    return decoded_rows.selectExpr("file.*", "row_no", "problem", *text_exprs)
