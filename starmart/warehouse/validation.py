"""Post-load checks that validate a warehouse before downstream use."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import NumericType

from starmart.operators.metrics import ObservedDataFrame
from starmart.plans.star import StoredStar
from starmart.quality import checks
from starmart.reports import revenue
from starmart.session import map_concurrently, create_local_dataframe
from starmart.storage.snapshot import Snapshot
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# A SQL query over the five star schema tables, or a function that takes the star schema.
Check = str | Callable[[StoredStar], DataFrame]

STANDARD_CHECKS: Mapping[str, Check] = {
    "table_counts": checks.table_counts,
    "null_foreign_keys": checks.null_foreign_keys,
    "amount_consistency": checks.amount_consistency,
    "cancellation_summary": revenue.cancellation_summary,
    "revenue_by_region": revenue.by_region,
    "sales_by_time_band": revenue.by_time_band,
    "top_products": revenue.top_products,
}
SUMMARY_TABLE = "validation_summary"
_SUMMARY_SCHEMA = "check_no int, check_name string, status string, row_count bigint, control_total double, error_text string"


def get_validation_results(warehouse: Warehouse) -> Snapshot:
    """Return the latest validation snapshot: the summary, and a table named after each completed check."""
    return Snapshot(warehouse.spark, f"{warehouse.path}/validation")


def validate(
    warehouse: Warehouse, suite: Mapping[str, Check] = STANDARD_CHECKS
) -> DataFrame:
    """Run the checks on the stored tables, persist their results, and return one summary row per check.

    A check that raises does not stop the others; it is recorded as ``failed`` with its error message.
    ``control_total``, the sum of a result's last column, makes two runs easy to compare.
    """
    star = warehouse.star()
    results = get_validation_results(warehouse)
    results.clear()

    def run_check(name: str) -> tuple:
        check = suite[name]
        try:
            result_df = star.sql(check) if isinstance(check, str) else check(star)
            observed = ObservedDataFrame(
                result_df,
                {
                    "row_count": count("*"),
                    "control_total": _control_total_expr(result_df),
                },
            )
            results.replace(name, observed.rows)
        except Exception as error:
            log.error("Check %s failed: %s", name, error)
            return name, "failed", None, None, f"{type(error).__name__}: {error}"
        return name, "ok", *observed.figures().values(), None

    summary_rows = [
        (check_no, *outcome)
        for check_no, outcome in enumerate(
            map_concurrently(warehouse.spark, run_check, suite), 1
        )
    ]
    summary_df = results.replace(
        SUMMARY_TABLE,
        create_local_dataframe(warehouse.spark, summary_rows, _SUMMARY_SCHEMA),
    )
    results.publish()
    return summary_df.orderBy("check_no")


def _control_total_expr(df: DataFrame) -> Column:
    if not isinstance(df.schema[-1].dataType, NumericType):
        return F.sum(lit(None).cast("double"))
    return F.sum(df[len(df.columns) - 1].try_cast("decimal(38,10)")).cast("double")
