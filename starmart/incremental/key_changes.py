"""Track surrogate key changes between full refreshes, which regenerate every dimension's keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmart.incremental.deliveries import current_lines
from starmart.plans.dimensions import Dimension
from starmart.plans.enrichment import enrich
from starmart.plans.facts import NATURAL_KEYS, DimensionTables
from starmart.plans.staging import stage
from starmart.session import map_concurrently
from starmart.storage.scratch import materialize


def natural_keys_before_and_after(raw: DataFrame, feed: DataFrame) -> list[DataFrame]:
    """Materialize the natural keys of all lines with a valid date, before and after applying the feed."""

    def materialize_natural_keys(lines: DataFrame) -> DataFrame:
        return materialize(enrich(stage(lines)).select(*NATURAL_KEYS))

    return map_concurrently(
        raw.sparkSession, materialize_natural_keys, [raw, current_lines(raw, feed)]
    )


def build_key_mapping(old: DimensionTables, new: DimensionTables) -> DataFrame:
    """Map old to new surrogate keys for every member in either set of dimensions."""
    return reduce(
        DataFrame.unionByName,
        [
            _build_dimension_key_mapping(dimension, old[dimension], new[dimension])
            for dimension in old
        ],
    )


def _build_dimension_key_mapping(
    dimension: Dimension, old: DataFrame, new: DataFrame
) -> DataFrame:
    join_keys = list(dimension.natural_key)
    surrogate_key = col(dimension.key)
    old_key = col("old_key")
    new_key = col("new_key")
    change_kind = (
        when(old_key.isNull(), "added")
        .when(new_key.isNull(), "removed")
        .when(old_key == new_key, "same")
    )
    members = old.select(*join_keys, surrogate_key.alias("old_key")).join(
        new.select(*join_keys, surrogate_key.alias("new_key")), join_keys, "full"
    )
    return members.select(
        lit(dimension.table).alias("tabla"),
        dimension.label().alias("natural_key"),
        old_key,
        new_key,
        change_kind.otherwise("moved").alias("change_kind"),
    )
