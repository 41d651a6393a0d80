"""The four dimensions of the sales star schema and the logic to build them from enriched lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, format_string, lit, row_number

from starmart.functions.calendar import date_attributes, time_band
from starmart.operators.ordering import Order, add_row_numbers
from starmart.operators.ranking import get_latest_per_key, get_latest_state_per_key
from starmart.plans.enrichment import customer_type

# Default description for a product whose latest line has none.
NO_DESCRIPTION = "SIN DESCRIPCIÓN"

SOURCE_ORDER = ("line_pos",)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per distinct natural key in the invoice lines.

    Attributes:
        table: Table name in the warehouse.
        key: Surrogate key column, which is also the fact table's foreign key.
        natural_key: Invoice line columns that identify a member.
        attributes: Non-key columns, in output order.
        tracked: Attributes taken from a member's latest line in source order.
        derive: Returns expressions for the derived attributes and defaults for tracked ones.
        label: Returns an expression that formats the natural key as a string.
        is_bounded: Whether cardinality is limited by the calendar or time of day, regardless of input size.
        is_optional: Whether the natural key, and therefore the fact's foreign key, is nullable.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    derive: Callable[[], dict[str, Column]]
    label: Callable[[], Column]
    tracked: tuple[str, ...] = ()
    is_bounded: bool = False
    is_optional: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names except the surrogate key."""
        return (*self.natural_key, *self.attributes)

    def is_named(self) -> Column:
        """Return whether a line has a non-null natural key."""
        return col(self.natural_key[0]).isNotNull()

    def named_lines(self, lines: DataFrame) -> DataFrame:
        """Return the lines that have a natural key for this dimension."""
        return lines.filter(self.is_named()) if self.is_optional else lines

    def members(
        self,
        lines: DataFrame,
        order_by: Sequence[str] = SOURCE_ORDER,
        per: Sequence[str] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the deduplicated dimension members, without surrogate keys.

        ``per`` adds columns to the grain, producing one version of a member per group. ``keep`` lists
        additional columns to take from the latest line.
        """
        keyed_lines = self.named_lines(lines)
        grain = [*self.natural_key, *per]
        if keep:
            members = get_latest_per_key(
                keyed_lines, grain, order_by, [*self.tracked, *keep]
            )
        elif self.tracked:
            members = get_latest_state_per_key(
                keyed_lines, grain, order_by, self.tracked
            )
        else:
            members = keyed_lines.select(*grain).distinct()
        return members.withColumns(self.derive()).select(*self.columns, *per, *keep)

    def number(
        self, members: DataFrame, order_by: Order | None = None, after: int = 0
    ) -> DataFrame:
        """Add consecutive surrogate keys as the first column, in natural key order by default."""
        order_by = order_by or self.natural_key
        if self.is_bounded:
            numbered = members.withColumn(
                self.key,
                row_number().over(Window.orderBy(*order_by)).cast("bigint") + after,
            )
        else:
            numbered = add_row_numbers(members, order_by, self.key, after)
        return numbered.select(self.key, *members.columns)

    def build(
        self, lines: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
    ) -> DataFrame:
        """Build the dimension table from enriched lines."""
        return self.number(self.members(lines, order_by))


DATE = Dimension(
    table="DIM_FECHA",
    key="fecha_key",
    natural_key=("fecha",),
    attributes=(
        "anio",
        "trimestre",
        "mes",
        "nombre_mes",
        "semana",
        "dia",
        "nombre_dia",
    ),
    derive=lambda: date_attributes(col("fecha")),
    label=lambda: col("fecha").cast("string"),
    is_bounded=True,
)
TIME = Dimension(
    table="DIM_HORA",
    key="hora_key",
    natural_key=("hora", "minuto"),
    attributes=("franja_horaria",),
    derive=lambda: {"franja_horaria": time_band(col("hora"))},
    label=lambda: format_string("%02d:%02d", "hora", "minuto"),
    is_bounded=True,
)
PRODUCT = Dimension(
    table="DIM_PRODUCTO",
    key="producto_key",
    natural_key=("stock_code",),
    attributes=("descripcion",),
    tracked=("descripcion",),
    derive=lambda: {"descripcion": coalesce("descripcion", lit(NO_DESCRIPTION))},
    label=lambda: col("stock_code"),
    is_optional=True,
)
CUSTOMER = Dimension(
    table="DIM_CLIENTE",
    key="cliente_key",
    natural_key=("customer_id",),
    attributes=("tipo_cliente", "country", "region"),
    tracked=("country", "region"),
    derive=lambda: {"tipo_cliente": customer_type(col("customer_id"))},
    label=lambda: col("customer_id").cast("string"),
)
DIMENSIONS = (DATE, TIME, PRODUCT, CUSTOMER)
