"""Star schema interface for quality checks and reports.

Checks and reports target ``Star`` and run on either implementation: ``StoredStar`` reads the
five warehouse tables, and ``LineStar`` computes the same results directly from enriched lines,
without the cost of assigning surrogate keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from starmart.operators.lookup import Lookup
from starmart.plans.dimensions import DIMENSIONS, SOURCE_ORDER, Dimension
from starmart.plans.enrichment import read_lines
from starmart.plans.facts import (
    FACT_COLUMNS,
    FACT_KEY,
    FACT_TABLE,
    DimensionTables,
    count_lines_per_member,
)
from starmart.storage.scratch import materialize

TABLE_KEYS = {
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    FACT_TABLE: FACT_KEY,
}

# Columns whose number of distinct values grows with the number of lines.
_HIGH_CARDINALITY_COLUMNS = {"invoice_no", "stock_code", "customer_id"}


def _aggregate_lines(lines: DataFrame, by: Sequence[str], *extra_aggs) -> DataFrame:
    return lines.groupBy(*by).agg(
        count("*").alias("line_count"),
        F.sum("valor_bruto").alias("amount"),
        *extra_aggs
    )


def _roll_up_totals(totals: DataFrame, by: Sequence[str], *extra_aggs) -> DataFrame:
    return totals.groupBy(*by).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("amount").alias("amount"),
        *extra_aggs
    )


class Star(ABC):
    """A sales fact table with its date, time, product and customer dimensions."""

    @property
    @abstractmethod
    def facts(self) -> DataFrame:
        """The fact table."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return the natural keys and attributes of a dimension."""

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return the name (``tabla``) and row count (``total``) of each of the five tables."""

    @abstractmethod
    def totals(self, *by: str) -> DataFrame:
        """Return ``line_count`` and the exact ``amount``, grouped by the given fact and dimension columns."""


class StoredStar(Star):
    """A star schema backed by the five warehouse tables."""

    def __init__(self, facts: DataFrame, dimensions: DimensionTables):
        self._facts = facts
        self.dimensions = dimensions
        self.tables = {
            **{dimension.table: table for dimension, table in dimensions.items()},
            FACT_TABLE: facts,
        }

    @property
    def facts(self) -> DataFrame:
        return self._facts

    def members(self, dimension: Dimension) -> DataFrame:
        return self.dimensions[dimension].select(*dimension.columns)

    def sizes(self) -> DataFrame:
        return self.extents().drop("max_key")

    def extents(self) -> DataFrame:
        """Return ``sizes`` plus the maximum surrogate key of each table."""
        table_stats = [
            table.agg(
                lit(name).alias("tabla"),
                count("*").alias("total"),
                F.max(TABLE_KEYS[name]).alias("max_key"),
            )
            for name, table in self.tables.items()
        ]
        return reduce(DataFrame.unionByName, table_stats)

    def totals(self, *by: str) -> DataFrame:
        """Compute totals, pre-aggregating facts by foreign key so that only aggregated rows are joined."""
        required_dims = [
            dimension for dimension in DIMENSIONS if set(by) & set(dimension.columns)
        ]
        grain = [
            *(dimension.key for dimension in required_dims),
            *(name for name in by if name in self.facts.columns),
        ]
        return _roll_up_totals(
            self._describe(_aggregate_lines(self.facts, grain), required_dims), by
        )

    def flat(self) -> DataFrame:
        """Return the fact table denormalised with the columns of all four dimensions."""
        dim_columns = [
            column for dimension in DIMENSIONS for column in dimension.columns
        ]
        return self._describe(self.facts, DIMENSIONS).select(
            *self.facts.columns, *dim_columns
        )

    def sql(self, query: str) -> DataFrame:
        """Register the five tables as temporary views under their own names and run a Spark SQL query."""
        for name, table in self.tables.items():
            table.createOrReplaceTempView(name)
        return self.facts.sparkSession.sql(query)

    def _describe(self, df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
        for dimension in dimensions:
            table = self.dimensions[dimension].select(dimension.key, *dimension.columns)
            if dimension.is_bounded:
                df = df.join(broadcast(table), dimension.key, "left")
            else:
                df = Lookup(table, [dimension.key]).join(df, keys_like=self.facts)
        return df


class LineStar(Star):
    """A star schema view over enriched lines, equivalent to what loading them would store."""

    def __init__(self, lines: DataFrame, order: Sequence[str] = SOURCE_ORDER):
        self._lines = lines
        self._order = order

    @property
    def facts(self) -> DataFrame:
        """The fact table, using the source position as the fact key and natural keys as the foreign keys."""
        keys = {FACT_KEY: struct(*self._order)}
        for dimension in DIMENSIONS:
            keys[dimension.key] = when(
                dimension.is_named(), struct(*dimension.natural_key)
            )
        return self._lines.withColumns(keys).select(*FACT_COLUMNS)

    def members(self, dimension: Dimension) -> DataFrame:
        return dimension.members(self._lines, self._order)

    def sizes(self) -> DataFrame:
        """Compute all row counts in a single pass, using one grouping set per dimension."""
        members = count_lines_per_member(self._lines)
        dim_counts = [
            count(dimension.natural_key[0]).alias(dimension.table)
            for dimension in DIMENSIONS
        ]
        fact_count = coalesce(
            F.sum(when(col("fecha").isNotNull(), col("count"))), lit(0)
        )
        return members.agg(*dim_counts, fact_count.alias(FACT_TABLE)).unpivot(
            [], list(TABLE_KEYS), "tabla", "total"
        )

    def totals(self, *by: str) -> DataFrame:
        """Compute totals, taking tracked attributes from each member's last line as the stored dimension does."""
        tracked_dims = [
            dimension for dimension in DIMENSIONS if set(by) & set(dimension.tracked)
        ]
        lines = self._lines
        for dimension in DIMENSIONS:
            if set(by) & set(dimension.attributes):
                lines = lines.withColumns(dimension.derive())
        if len(tracked_dims) == 1 and set(by) & _HIGH_CARDINALITY_COLUMNS <= set(
            tracked_dims[0].natural_key
        ):
            return self._totals_in_one_pass(lines, by, tracked_dims[0])
        if tracked_dims:
            # Materialize so that the source is converted only once for members, hot keys and totals.
            dim_columns = [
                column for dimension in tracked_dims for column in dimension.columns
            ]
            lines = materialized = materialize(
                lines.select(
                    *dict.fromkeys([*by, *dim_columns, *self._order, "valor_bruto"])
                )
            )
        for dimension in tracked_dims:
            member_lookup = Lookup(
                materialize(dimension.members(materialized, self._order)),
                dimension.natural_key,
            )
            lines = member_lookup.join(
                lines.drop(*dimension.attributes), keys_like=materialized
            )
        return _aggregate_lines(lines, by)

    def _totals_in_one_pass(
        self, lines: DataFrame, by: Sequence[str], dimension: Dimension
    ) -> DataFrame:
        """Aggregate and find each member's last line in one pass. Window size is bounded by the date range."""
        tracked_columns = [name for name in by if name in dimension.tracked]
        grain = list(
            dict.fromkeys(
                [
                    *dimension.natural_key,
                    *(name for name in by if name not in tracked_columns),
                ]
            )
        )
        # Grouping by the strings and aggregating only numbers lets Spark use a hash aggregate instead of a sort.
        position = struct(*self._order) if len(self._order) > 1 else self._order[0]
        partial_totals = _aggregate_lines(
            lines, [*grain, *tracked_columns], F.max(position).alias("_position")
        )
        totals = _roll_up_totals(
            partial_totals,
            grain,
            F.max(struct("_position", *tracked_columns)).alias("_last"),
        )
        latest = when(
            dimension.is_named(),
            F.max("_last").over(Window.partitionBy(*dimension.natural_key)),
        )
        totals = totals.withColumn("_last", latest).withColumns(
            {name: col("_last")[name] for name in tracked_columns}
        )
        return _roll_up_totals(totals, by)


def read_star(spark: SparkSession, data_dir: str) -> LineStar:
    """Read the landing table in ``data_dir`` as a ``LineStar``."""
    return LineStar(read_lines(spark, data_dir))
