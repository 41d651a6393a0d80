"""Read records from CSV files that are too large for one task and may contain quoted line breaks.

Spark's text source can split a file at any line, but whether a line starts a record depends on all
preceding quotes. Each line is a quote state transition with two parts: it may set the state
regardless of earlier lines (``settles``), and it may toggle it (``flips``). Consecutive transitions
compose into one of the same form, so a first pass summarizes each split, giving the second pass
every split's initial state (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    expr,
    last,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starmart.operators.lookup import lookup_join
from starmart.session import use_default_settings
from starmart.storage.files import escape_glob
from starmart.storage.scratch import materialize

# Matches one field. Quoting can only begin at the start of a field, and literal quotes are escaped by doubling.
FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'

ENDS_INSIDE_QUOTES_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'
_SPLIT_KEY = ["uri", "split"]


def read_records(
    spark: SparkSession, paths: list[str], encoding: str, max_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the raw records (``uri``, 0-based ``row_no``, ``record``) and the URIs of malformed files.

    Empty lines are skipped. A file is malformed, and yields no records, if a quote is not closed within
    ``max_length`` characters. This is detected from line lengths, before any multiline record is assembled.
    """
    # Both passes must use the same splits, even if executors are added or removed between them.
    with use_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        lines = materialize(
            _number_records_within_splits(_lines(spark, paths, encoding))
        )

    splits = lines.groupBy(*_SPLIT_KEY).agg(F.max("record_no").alias("records"))
    record_offset = F.sum("records").over(
        Window.partitionBy("uri").orderBy("split")
    ) - col("records")
    lines = lookup_join(
        lines,
        materialize(splits.select(*_SPLIT_KEY, record_offset.alias("offset"))),
        _SPLIT_KEY,
    )
    lines = lines.withColumn("row_no", col("offset") + col("record_no") - 1)

    is_unterminated = (F.min("ends_inside") == 1) | (
        F.sum(length("text") + 1) > max_length
    )
    multiline_checks = (
        lines.filter("NOT is_whole")
        .groupBy("uri", "row_no")
        .agg(is_unterminated.alias("never_ends"))
    )
    malformed_files = materialize(
        multiline_checks.filter("never_ends").select("uri").distinct()
    )
    lines = lookup_join(lines, malformed_files, ["uri"], "left_anti")

    ordered_lines = sort_array(collect_list(struct("split", "line", "text")))["text"]
    multiline_records = (
        lines.filter("NOT is_whole")
        .groupBy("uri", "row_no")
        .agg(array_join(ordered_lines, "\n").alias("record"))
    )
    return (
        materialize(multiline_records).union(
            lines.filter("is_whole").select("uri", "row_no", "text")
        ),
        malformed_files,
    )


def _lines(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """Read each line with its position and quote state transition."""
    lines = spark.read.text([escape_glob(path) for path in paths], lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        decode(col("value").cast("binary"), encoding).alias("text"),
    )
    has_quote = col("text").contains('"')
    end_states = {
        "if_outside": has_quote & col("text").rlike(ENDS_INSIDE_QUOTES_PATTERN),
        "if_inside": ~has_quote
        | concat(lit('"'), "text").rlike(ENDS_INSIDE_QUOTES_PATTERN),
    }
    transition_exprs = [
        "IF(if_outside = if_inside, int(if_inside), NULL) AS settles",
        "int(if_outside > if_inside) AS flips",
    ]
    return lines.withColumns(end_states).selectExpr(*lines.columns, *transition_exprs)


def _add_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` flags (0 or 1) to consecutive lines or splits."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Take the last state set by ``settles`` and subtract the flips before it, which no longer apply.
    base_state = last(col("settles") - col("earlier_flips"), ignorenulls=True).over(
        preceding_window
    )
    return (
        transitions.withColumn(
            "earlier_flips", coalesce(F.sum("flips").over(preceding_window), lit(0))
        )
        .withColumn(
            "starts_inside",
            (coalesce(base_state, initial_state) + col("earlier_flips")) % 2,
        )
        .withColumn(
            "ends_inside", (coalesce("settles", "starts_inside") + col("flips")) % 2
        )
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """First pass: determine whether each split starts inside quotes."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        expr("max(struct(line, settles)) FILTER (WHERE settles IS NOT NULL)").alias(
            "settling"
        ),
        expr("collect_list(line) FILTER (WHERE flips = 1)").alias("flipping"),
    )
    trailing_flips_expr = (
        "size(filter(flipping, line -> line > coalesce(settling.line, -1))) AS flips"
    )
    splits = splits.selectExpr(*_SPLIT_KEY, "settling.settles", trailing_flips_expr)
    splits = _add_quote_state(
        splits, Window.partitionBy("uri").orderBy("split"), lit(0)
    )
    return materialize(
        splits.select(*_SPLIT_KEY, col("starts_inside").alias("split_starts_inside"))
    )


def _number_records_within_splits(lines: DataFrame) -> DataFrame:
    """Second pass: assign each line a 1-based ``record_no`` in its split. Record 0 began in an earlier split."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    starts_record = col("starts_inside") == 0
    record_no = count_if(starts_record).over(
        split_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_complete_record = starts_record & (col("ends_inside") == 0)
    return (
        _add_quote_state(
            lines.join(_compute_split_start_states(lines), _SPLIT_KEY),
            split_window,
            col("split_starts_inside"),
        )
        .filter(~(starts_record & col("text").isin("", "\r")))
        .select(
            *_SPLIT_KEY,
            "line",
            "text",
            record_no.alias("record_no"),
            is_complete_record.alias("is_whole"),
            "ends_inside"
        )
    )
