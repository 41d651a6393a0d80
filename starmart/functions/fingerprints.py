"""Row hashes and order-independent dataset fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so follow each value with a null indicator.
    return xxhash64(*[part for name in columns for part in (col(name), isnull(name))])


def fingerprint_of_hashes(hashes: Column) -> Column:
    """Compute ``fingerprint`` from precomputed ``row_hash`` values."""
    return concat_ws(
        ":",
        count("*").cast("string"),
        F.sum(hashes.cast("decimal(28,0)")).cast("string"),
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent string containing the row count and the sum of row hashes."""
    return fingerprint_of_hashes(row_hash(columns))
