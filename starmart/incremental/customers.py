"""Customer history derived from sales lines and CRM account changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    when,
    year,
)

from starmart.functions.geography import REGIONS, Regions, lookup_region
from starmart.functions.money import to_report_amount
from starmart.functions.parsing import is_fractional
from starmart.incremental.members import stored_value, upsert_members
from starmart.operators.asof import asof_join
from starmart.operators.ranking import get_latest_per_key
from starmart.plans.dimensions import CUSTOMER
from starmart.plans.enrichment import (
    customer_type,
    filter_registered_customers,
    parse_customer_id,
)
from starmart.plans.staging import cast_source_column
from starmart.storage.scratch import scratch_scope
from starmart.storage.snapshot import Snapshot

# Records can arrive late, so order by change timestamp and use the record ID only as a tiebreaker.
_CHANGE_ORDER = ("changed_at", "record_id")
_ACCOUNT_STATE_COLUMNS = ("account_type", "country", "is_live")


def build_country_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each registered customer's country.

    Each day's country comes from its latest line. ``valid_to`` is exclusive, and null for the current version.
    """
    lines_with_country = filter_registered_customers(
        lines.filter(col("country").isNotNull())
    )
    daily_countries = get_latest_per_key(
        lines_with_country,
        ["customer_id", "fecha"],
        ["invoice_date", "line_pos"],
        ["country", "region"],
    )
    window = Window.partitionBy("customer_id").orderBy("fecha")
    changes = daily_countries.withColumn(
        "moved", ~col("country").eqNullSafe(lag("country").over(window))
    ).filter("moved")
    valid_to = lead("fecha").over(window)
    return changes.select(
        "customer_id",
        row_number().over(window).alias("version_no"),
        "country",
        "region",
        col("fecha").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def filter_valid_account_changes(crm_records: DataFrame) -> DataFrame:
    """Return the CRM records that have a change timestamp and a registered customer ID."""
    parsed_id = when(~is_fractional(col("customer_id")), parse_customer_id())
    changes = (
        crm_records.filter(col("changed_at").isNotNull())
        .withColumn("customer_id", cast_source_column("customerid"))
        .withColumns(
            {"customer_id": parsed_id, "is_live": ~col("is_deleted").eqNullSafe(True)}
        )
    )
    return filter_registered_customers(changes).select(
        "customer_id", *_CHANGE_ORDER, *_ACCOUNT_STATE_COLUMNS
    )


def get_current_accounts(crm_records: DataFrame) -> DataFrame:
    """Return each account's current state from its latest valid CRM record."""
    return get_latest_per_key(
        filter_valid_account_changes(crm_records),
        ["customer_id"],
        _CHANGE_ORDER,
        _ACCOUNT_STATE_COLUMNS,
    )


def with_account_columns(customers: DataFrame) -> DataFrame:
    """Add the columns required by ``merge_accounts`` to the customer dimension.

    ``sales_country`` preserves the country from the sales lines as a fallback if the account closes.
    """
    return customers.withColumns(
        {
            "account_type": lit(None).cast("string"),
            "in_crm": lit(False),
            "sales_country": col("country"),
        }
    )


def merge_accounts(
    snapshot: Snapshot, crm_records: DataFrame, regions: Regions = REGIONS
) -> None:
    """Upsert each account's latest record from the full change log into the customer dimension.

    Active accounts are inserted even if they have no sales. Merging the same log again writes no rows.
    """
    accounts = get_current_accounts(crm_records)
    is_live = col("is_live")
    country = coalesce(when(is_live, col("country")), stored_value("sales_country"))

    def apply_account_state(members: DataFrame) -> DataFrame:
        return members.filter(
            is_live | stored_value(CUSTOMER.key).isNotNull()
        ).withColumns(
            {
                "tipo_cliente": customer_type(col("customer_id")),
                "country": country,
                "region": lookup_region(country, regions),
                "account_type": when(is_live, col("account_type")),
                "in_crm": is_live,
                "sales_country": stored_value("sales_country"),
            }
        )

    with scratch_scope(snapshot.spark):
        upsert_members(snapshot, CUSTOMER, accounts, apply_account_state)
    snapshot.publish()


def revenue_as_of(
    lines: DataFrame, crm_records: DataFrame, regions: Regions = REGIONS
) -> DataFrame:
    """Aggregate yearly revenue by the customer's region and account type as of the time of sale.

    Lines with no active account at that time fall back to their own region.
    """
    sales = lines.groupBy("customer_id", "invoice_date", "region")
    sales = sales.agg(count("*").alias("lines"), F.sum("valor_bruto").alias("amount"))
    accounts = filter_valid_account_changes(crm_records)
    joined = asof_join(
        sales, accounts, ["customer_id"], "invoice_date", _CHANGE_ORDER, "account"
    )
    in_crm = col("account.is_live").eqNullSafe(True)
    group_keys = [
        year("invoice_date").alias("anio"),
        in_crm.alias("in_crm"),
        when(in_crm, lookup_region(col("account.country"), regions))
        .otherwise(col("region"))
        .alias("region"),
        when(in_crm, col("account.account_type")).alias("account_type"),
    ]
    return joined.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        to_report_amount(F.sum("amount")).alias("amount"),
    )
