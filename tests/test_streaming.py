"""Tests for streaming jobs under out-of-order data, restarts and failures."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.dimensions import CUSTOMER, PRODUCT
from starmart.plans.enrichment import enrich
from starmart.plans.staging import stage
from starmart.sources.jobs import ingest_csv_files
from starmart.storage.snapshot import Snapshot, ensure_tables
from starmart.streaming import cancellations, feed, landing, sessions
from starmart.streaming.runtime import create_foreach_batch_job
from tests.export_files import RECORD, build_csv, create_landing_area
from tests.rows import (
    make_feed_row,
    create_enriched_df,
    create_feed_df,
    make_line,
    create_raw_df,
    collect_sorted_rows,
)


class StreamingJobHarness:
    """Run a streaming job on a file source, restarting it for each input batch."""

    def __init__(self, spark, folder, job):
        self.spark, self.job = spark, job
        self.inbox = str(folder / "inbox")
        self.path = str(folder / "tables")

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.inbox)
        return self.job(
            self.spark.readStream.schema(df.schema).parquet(self.inbox), self.path
        ).catch_up()

    def table(self, name, *columns):
        return collect_sorted_rows(Snapshot(self.spark, self.path).read(name), *columns)


def with_enriched_input(job):
    return lambda raw_df, path: job(enrich(stage(raw_df)), path)


@pytest.mark.parametrize("fails_after_publishing", [False, True])
def test_failed_micro_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, fails_after_publishing
):
    def publish_and_fail(snapshot, original_publish=Snapshot.publish):
        if fails_after_publishing:
            original_publish(snapshot)
        raise OSError("made to fail")

    def create_job(stream_df, path):
        return create_foreach_batch_job(
            stream_df.dropDuplicates(["feed_pos"]),
            path,
            lambda snapshot, batch_df: snapshot.append("log", batch_df),
        )

    harness = StreamingJobHarness(spark, tmp_path, create_job)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Snapshot, "publish", publish_and_fail)
        harness.deliver(create_feed_df(spark, [make_feed_row(1, 1)]))
    harness.deliver(create_feed_df(spark, [make_feed_row(1, 1), make_feed_row(2, 1)]))
    assert harness.table("log", "feed_pos") == [(1,), (2,)]


def test_retried_rows_are_deduplicated_after_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feed.enrich_exactly_once)
    rows = [make_feed_row(1, 1), make_feed_row(2, 1, invoicedate=None)]
    harness.deliver(create_feed_df(spark, rows))
    harness.deliver(
        create_feed_df(
            spark, [*rows, make_feed_row(3, 1), make_feed_row(4, 1, invoicedate="soon")]
        )
    )
    assert harness.table(feed.ENRICHED_TABLE, "feed_pos") == [(1,), (3,)]
    assert feed.get_undated_row_count(Snapshot(spark, harness.path)) == 2


def test_delivery_audit_accumulates_across_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feed.audit_deliveries)
    rows = [make_feed_row(1, 1, invoiceno="C1"), make_feed_row(2, 1, invoicedate=None)]
    harness.deliver(create_feed_df(spark, rows))
    harness.deliver(
        create_feed_df(
            spark, [*rows, make_feed_row(3, 1, invoicedate="1/4/2024 11:59")]
        )
    )
    event_time_range = datetime(2024, 1, 4, 11, 59), datetime(2024, 1, 5, 10)
    assert harness.table(feed.AUDIT_TABLE) == [(1, 5, 2, 1, 2, 1, 1, *event_time_range)]


def test_out_of_order_batch_does_not_overwrite_newer_invoice(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feed.maintain_invoice_totals)
    harness.deliver(create_feed_df(spark, [make_feed_row(5, 2, quantity="2")]))
    harness.deliver(
        create_feed_df(
            spark,
            [
                make_feed_row(1, 1, quantity="9"),
                make_feed_row(5, 2, quantity="2"),
                make_feed_row(6, 2),
            ],
        )
    )
    assert harness.table(feed.INVOICE_TOTALS_TABLE) == [("1001", 2, 2, 2, 0, 7.5)]


def test_customer_upsert_ignores_stale_update(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feed.upsert_customers)
    initial_df = feed.add_feed_position(
        CUSTOMER.build(create_enriched_df(spark, [make_line(customerid="100")]))
    )
    ensure_tables(spark, harness.path, {CUSTOMER.table: lambda: initial_df})
    harness.deliver(
        create_feed_df(spark, [make_feed_row(1, 2, customerid="50", country=None)])
    )
    harness.deliver(
        create_feed_df(
            spark,
            [
                make_feed_row(9, 1, customerid="50", country="Japan"),
                make_feed_row(8, 1, customerid="7"),
            ],
        )
    )
    assert harness.table(
        CUSTOMER.table, "cliente_key", "customer_id", "country", "last_feed_pos"
    ) == [
        (1, 100, "France", None),
        (2, 50, None, 1),
        (3, 7, "France", 8),
    ]


def test_unresolved_line_is_resolved_once_product_exists(spark, tmp_path):
    lines_df = create_enriched_df(
        spark, [make_line(stockcode="A1"), make_line(stockcode="B2")]
    )
    products_df = PRODUCT.build(lines_df)
    customers_df = CUSTOMER.build(lines_df)
    initial_products_df = products_df.filter("stock_code = 'A1'")
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        lambda stream_df, path: feed.resolve_keys(
            stream_df, initial_products_df, customers_df, path
        ),
    )
    harness.deliver(
        create_feed_df(
            spark,
            [
                make_feed_row(feed_pos, 1, stockcode=code)
                for feed_pos, code in enumerate(["A1", "B2", "C3"])
            ],
        )
    )

    for expected in ([(1,)], []):
        snapshot = Snapshot(spark, harness.path)
        assert (
            collect_sorted_rows(
                feed.reprocess_unresolved_lines(snapshot, products_df, customers_df),
                "feed_pos",
            )
            == expected
        )
        snapshot.publish()
    assert harness.table(feed.RESOLVED_TABLE, "stock_code", "producto_key") == [
        ("A1", 1),
        ("B2", 2),
    ]
    assert harness.table(feed.UNRESOLVED_TABLE, "stock_code") == [("C3",)]


def test_late_arriving_line_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, with_enriched_input(sessions.track_sessions)
    )
    harness.deliver(
        create_raw_df(
            spark,
            [
                make_line(invoicedate=f"1/5/2024 {time_str}")
                for time_str in ("8:00", "9:35", "10:00", "11:00")
            ],
        )
    )
    assert len(harness.table(sessions.SESSIONS_TABLE)) == 3
    harness.deliver(
        create_raw_df(
            spark,
            [make_line(line_pos=9, invoiceno="1002", invoicedate="1/5/2024 10:30")],
        )
    )
    assert harness.table(sessions.SESSIONS_TABLE) == [
        (100, datetime(2024, 1, 5, 8), datetime(2024, 1, 5, 8), 1, 1, 2.5),
        (100, datetime(2024, 1, 5, 9, 35), datetime(2024, 1, 5, 11), 4, 2, 10.0),
    ]


def test_cancellation_alert_is_emitted_once_when_purchases_arrive_late(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, with_enriched_input(cancellations.alert_quick_cancellations)
    )
    harness.deliver(
        create_raw_df(
            spark, [make_line(line_pos=5, invoiceno="C1", invoicedate="1/6/2024 10:00")]
        )
    )
    assert harness.table(cancellations.ALERTS_TABLE) == []
    for position in (1, 2):
        harness.deliver(
            create_raw_df(
                spark, [make_line(line_pos=position, invoicedate="1/5/2024 10:00")]
            )
        )
        assert harness.table(cancellations.ALERTS_TABLE, "line_pos") == [(5,)]


def test_rejected_file_is_recorded_without_stopping_stream(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "tables")
    for contents in (
        {"a/bad.csv": build_csv("1", header="InvoiceNo"), "a/empty.csv": b""},
        {"b/good.csv": build_csv(RECORD)},
    ):
        landing.stage_arriving_files(
            spark, create_landing_area(landing_dir, contents), output_path
        ).catch_up()
    snapshot = Snapshot(spark, output_path)
    assert collect_sorted_rows(
        snapshot.read(landing.STAGING_TABLE), "folder", "file_name", "row_no"
    ) == [("b", "good.csv", 1)]
    assert collect_sorted_rows(snapshot.read(landing.REFUSED_TABLE), "file_name") == [
        ("bad.csv",),
        ("empty.csv",),
    ]


def test_large_input_file_is_split(splitting_spark, tmp_path):
    contents = {
        "large.csv": build_csv(*[RECORD.replace("MUG", '"A\nB"')] * 30),
        "small.csv": build_csv(RECORD),
    }
    output_path = str(tmp_path / "tables")
    landing.stage_arriving_files(
        splitting_spark,
        create_landing_area(tmp_path / "landing", contents),
        output_path,
    ).catch_up()
    staged_rows = collect_sorted_rows(
        Snapshot(splitting_spark, output_path).read(landing.STAGING_TABLE),
        "file_name",
        "row_no",
        "descripcion",
    )
    assert staged_rows == [
        *[("large.csv", row_no, "A\nB") for row_no in range(1, 31)],
        ("small.csv", 1, "MUG"),
    ]
