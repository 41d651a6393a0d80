"""Tests for incrementally merging feed batches and master data into stored tables."""

from datetime import datetime

import pytest

from starmart.incremental import customers, products, summary
from starmart.plans.dimensions import CUSTOMER, PRODUCT
from starmart.session import create_local_dataframe
from starmart.sources.tables import CRM_SCHEMA
from starmart.storage.snapshot import ensure_tables
from tests.rows import (
    make_feed_row,
    create_enriched_df,
    create_feed_df,
    make_line,
    collect_sorted_rows,
)


def test_product_upsert_preserves_surrogate_key_and_tracks_description_changes(spark):
    initial_df = products.with_audit_columns(
        PRODUCT.build(create_enriched_df(spark, [make_line(stockcode="M")]))
    )
    snapshot = ensure_tables(spark, None, {PRODUCT.table: lambda: initial_df})
    updates = [
        (1, "M", "MUG"),
        (1, "A", "JUG"),
        (2, "M", "CUP"),
        (3, "M", None),
        (3, "A", "JUG"),
    ]
    rows = [
        make_feed_row(pos, batch, stockcode=code, description=description)
        for pos, (batch, code, description) in enumerate(updates)
    ]
    assert products.upsert_products(snapshot, create_feed_df(spark, rows)) == [1, 2, 3]
    assert collect_sorted_rows(snapshot.read(PRODUCT.table)) == [
        (1, "M", "SIN DESCRIPCIÓN", None, 2, 3),
        (2, "A", "JUG", 1, 0, None),
    ]


def test_closing_crm_account_restores_original_customer_country(spark):
    initial_df = customers.with_account_columns(
        CUSTOMER.build(
            create_enriched_df(spark, [make_line(customerid="5", country="Spain")])
        )
    )
    snapshot = ensure_tables(spark, None, {CUSTOMER.table: lambda: initial_df})
    change_log = [
        (1, "5", datetime(2024, 1, 1), "Mayorista", "Japan", False),
        (2, "5", datetime(2024, 2, 1), None, "USA", True),
    ]
    columns = ("cliente_key", "country", "region", "account_type", "in_crm")

    customers.merge_accounts(
        snapshot, create_local_dataframe(spark, change_log[:1], CRM_SCHEMA)
    )
    assert collect_sorted_rows(snapshot.read(CUSTOMER.table), *columns) == [
        (1, "Japan", "Asia-Pacífico", "Mayorista", True)
    ]
    customers.merge_accounts(
        snapshot, create_local_dataframe(spark, change_log, CRM_SCHEMA)
    )
    assert collect_sorted_rows(snapshot.read(CUSTOMER.table), *columns) == [
        (1, "Spain", "Europa Occidental", None, False)
    ]

    files = snapshot.read(CUSTOMER.table).inputFiles()
    customers.merge_accounts(
        snapshot, create_local_dataframe(spark, change_log, CRM_SCHEMA)
    )
    assert snapshot.read(CUSTOMER.table).inputFiles() == files
