"""The fact table: one row per enriched line, with natural keys replaced by surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starmart.operators.lookup import Lookup, join_lookups
from starmart.plans.dimensions import DIMENSIONS, Dimension
from starmart.session import map_concurrently
from starmart.storage.scratch import materialize

FACT_TABLE = "FACT_VENTAS"
FACT_KEY = "venta_key"
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
MEASURES = ("cantidad", "precio_unitario", "valor_bruto", "indicador_cancelacion")
FACT_COLUMNS = (FACT_KEY, "invoice_no", *FOREIGN_KEYS, *MEASURES)
NATURAL_KEYS = tuple(
    column for dimension in DIMENSIONS for column in dimension.natural_key
)
# Enriched line columns required to build the fact table and the four dimensions.
LINE_COLUMNS = (
    "invoice_no",
    *NATURAL_KEYS,
    *(column for dimension in DIMENSIONS for column in dimension.tracked),
    *MEASURES,
)

DimensionTables = Mapping[Dimension, DataFrame]


def count_lines_per_member(
    lines: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the line ``count`` per member of each dimension, with the other dimensions' keys set to null."""
    natural_keys = [dimension.natural_key for dimension in dimensions]
    return lines.groupingSets(
        natural_keys, *(column for key in natural_keys for column in key)
    ).count()


def build_key_tables(lines: DataFrame) -> DimensionTables:
    """Build a materialized natural-to-surrogate key mapping for each dimension, scanning ``lines`` once."""
    members = materialize(count_lines_per_member(lines).drop("count"))

    def build_key_table(dimension: Dimension) -> DataFrame:
        key_table = dimension.number(
            members.filter(dimension.is_named()).select(*dimension.natural_key)
        )
        return materialize(key_table) if dimension.is_bounded else key_table

    return dict(
        zip(
            DIMENSIONS,
            map_concurrently(lines.sparkSession, build_key_table, DIMENSIONS),
        )
    )


def add_surrogate_keys(
    lines: DataFrame,
    dimensions: DimensionTables,
    key_counts: DimensionTables | None = None,
) -> DataFrame:
    """Look up each dimension's surrogate key, or null if unmatched. Lines and dimensions must be materialized.

    ``key_counts`` holds the line ``count`` per natural key, for the dimensions where it is known.
    """
    key_counts = key_counts or {}
    key_tables = {
        dimension: table.select(*dimension.natural_key, dimension.key)
        for dimension, table in dimensions.items()
    }
    unbounded_lookups = [
        Lookup(key_tables[dimension], dimension.natural_key, key_counts.get(dimension))
        for dimension in key_tables
        if not dimension.is_bounded
    ]
    joined = join_lookups(lines, unbounded_lookups)
    for dimension in key_tables:
        if dimension.is_bounded:
            joined = joined.join(
                broadcast(key_tables[dimension]), list(dimension.natural_key), "left"
            )
    return joined


def build_facts(
    numbered_lines: DataFrame,
    dimensions: DimensionTables,
    lineage_cols: Sequence[str] = (),
    key_counts: DimensionTables | None = None,
) -> DataFrame:
    """Build fact rows from lines that already have the fact key, appending any ``lineage_cols``."""
    return add_surrogate_keys(numbered_lines, dimensions, key_counts).select(
        *FACT_COLUMNS, *lineage_cols
    )


def null_key_counts() -> dict[str, Column]:
    """Return aggregates that count the nulls in each foreign key. They evaluate to null, not 0, on empty input."""
    return {
        f"nulos_{key}": F.sum(col(key).isNull().cast("int")) for key in FOREIGN_KEYS
    }
