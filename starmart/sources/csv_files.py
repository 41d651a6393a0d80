"""Read Latin-1 CSV exports using each file's own header, preserving row numbers.

``spark.read.csv`` is unsuitable: it applies one header to all files, and in multiline mode it alters
quoted line breaks and reads each file in a single task. Records are parsed with built-in
expressions instead. Small files are parsed in the scan task, without a shuffle. Large files are
split across tasks by ``csv_splits``. Both paths give the same result: they skip a UTF-8
byte-order mark and reject a file that ends inside quotes, since its record boundaries are ambiguous.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    expr,
    get,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
)

from starmart.operators.lookup import lookup_join
from starmart.session import get_conf_bytes
from starmart.sources.csv_splits import (
    ENDS_INSIDE_QUOTES_PATTERN,
    FIELD_PATTERN,
    read_records,
)
from starmart.sources.exports import (
    EMPTY_FILE_ERROR,
    MISSING_COLUMNS_ERROR_PREFIX,
    UNCLOSED_QUOTE_ERROR,
)
from starmart.sources.tables import EXPORT_HEADER, TEXT_COLUMNS
from starmart.storage.scratch import materialize

ENCODING = "ISO-8859-1"
_MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def is_large_file(spark: SparkSession) -> Column:
    """Check whether a file's ``length`` exceeds the single-task limit. A large file's ``content`` is never used."""
    return col("length") > min(
        _MAX_WHOLE_FILE_BYTES,
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )


def decode_csv_files(files: DataFrame) -> DataFrame:
    """Decode CSV files into rows, given their ``file``, ``uri``, ``path``, ``length`` and ``content``."""
    is_large = is_large_file(files.sparkSession)
    records = _read_whole_file_records(files.filter(~is_large))
    if large_paths := [
        row.path for row in files.filter(is_large).select("path").collect()
    ]:
        records = records.unionByName(
            _read_split_file_records(files.filter(is_large), large_paths)
        )
    parsed_records = records.filter("problem IS NULL OR row_no = 0").withColumn(
        "fields", _fields(col("record"))
    )
    text_columns = [
        _unquote_field(expr(f"get(fields, positions[{index}] - 1)")).alias(name)
        for index, name in enumerate(TEXT_COLUMNS)
    ]
    return parsed_records.select("file", "row_no", "problem", *text_columns)


def _fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})")
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def _add_column_positions(
    files: DataFrame, header: Column, has_unclosed_quote: Column
) -> DataFrame:
    """Add the 1-based ``positions`` of the eight required columns in each file, and any error as ``problem``."""
    header_names = transform(
        _fields(header),
        lambda name: regexp_replace(_unquote_field(name), r"(?U)\A\s+|\s+\z", ""),
    )
    required_columns = lit(list(EXPORT_HEADER))
    missing_columns = array_except(required_columns, "names")
    error_message = (
        when(has_unclosed_quote, UNCLOSED_QUOTE_ERROR)
        .when(col("names").isNull(), EMPTY_FILE_ERROR)
        .when(
            size(missing_columns) > 0,
            concat(
                lit(MISSING_COLUMNS_ERROR_PREFIX), array_join(missing_columns, ", ")
            ),
        )
    )
    positions = transform(
        required_columns, lambda name: array_position("names", name).cast("int")
    )
    return (
        files.withColumn("names", header_names)
        .withColumns({"positions": positions, "problem": error_message})
        .drop("names")
    )


def _read_whole_file_records(files: DataFrame) -> DataFrame:
    first_byte = when(
        startswith("content", lit(BOM_UTF8)), len(BOM_UTF8) + 1
    ).otherwise(1)
    matches = regexp_extract_all(
        decode(substr("content", first_byte), ENCODING), lit(_RECORD_PATTERN), 0
    )
    records_by_file = files.select(
        "file", array_remove(array_remove(matches, ""), "\r").alias("records")
    )
    # An unclosed quote can only be in the file's last record that contains a quote.
    last_quoted_record = try_element_at(
        F.filter("records", lambda record: record.contains('"')), lit(-1)
    )
    records = _add_column_positions(
        records_by_file,
        get("records", 0),
        last_quoted_record.rlike(ENDS_INSIDE_QUOTES_PATTERN),
    ).select(
        "file",
        "positions",
        "problem",
        posexplode_outer("records").alias("row_no", "record"),
    )
    return records.withColumn("row_no", coalesce("row_no", lit(0)).cast("bigint"))


def _read_split_file_records(files: DataFrame, paths: list[str]) -> DataFrame:
    records, malformed_files = read_records(
        files.sparkSession, paths, ENCODING, _MAX_WHOLE_FILE_BYTES
    )
    headers = files.select("uri", "file").join(
        records.filter("row_no = 0"), "uri", "left"
    )
    headers = headers.join(
        malformed_files.withColumn("is_broken", lit(True)), "uri", "left"
    )
    layouts = _add_column_positions(headers, col("record"), col("is_broken"))
    layouts = materialize(layouts.select("uri", "file", "positions", "problem"))
    data_rows = lookup_join(records.filter("row_no > 0"), layouts, ["uri"])
    return data_rows.unionByName(
        layouts.withColumn("row_no", lit(0)), allowMissingColumns=True
    ).drop("uri")
