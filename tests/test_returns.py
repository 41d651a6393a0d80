"""Tests for return allocation against a row-by-row FIFO reference implementation."""

import random
from collections import Counter, defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

from starmart.plans.enrichment import read_lines
from starmart.reports.jobs import returns_allocation
from starmart.storage.snapshot import Snapshot
from tests.rows import make_line, create_raw_df, collect_sorted_rows


def reference_return_allocations(lines) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected FIFO allocations and daily totals in plain Python."""
    purchase_queues = defaultdict(deque)
    daily_totals = defaultdict(Counter)
    allocations = []
    for row in sorted(
        lines,
        key=lambda row: (row.invoice_date, row.indicador_cancelacion, row.line_pos),
    ):
        queue = (
            purchase_queues[row.customer_id, row.stock_code]
            if row.customer_id and row.stock_code is not None
            else deque()
        )
        if row.indicador_cancelacion and (unallocated_units := abs(row.cantidad or 0)):
            while unallocated_units and queue:
                purchase, available_units = queue.popleft()
                units = min(unallocated_units, available_units)
                queue.extendleft(
                    [(purchase, available_units - units)] * (available_units > units)
                )
                allocations.append((row.line_pos, purchase.line_pos, units))
                daily_totals[purchase.fecha].update(
                    returned=units, net=-units * (purchase.precio_unitario or 0)
                )
                unallocated_units -= units
            daily_totals[row.fecha].update(rest=unallocated_units)
        elif not row.indicador_cancelacion and (row.cantidad or 0) > 0:
            queue.append((row, row.cantidad))
            daily_totals[row.fecha].update(
                sold=row.cantidad, gross=row.valor_bruto or 0, net=row.valor_bruto or 0
            )

    def format_totals(totals: Counter) -> list[float]:
        amounts = [
            Decimal(totals[name]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for name in ("gross", "net")
        ]
        return [
            float(value)
            for value in (totals["sold"], totals["returned"], totals["rest"], *amounts)
        ]

    return sorted(allocations), sorted(
        (day, *format_totals(totals)) for day, totals in daily_totals.items()
    )


def test_returns_are_allocated_in_fifo_order(spread_spark, tmp_path):
    rng = random.Random(5)
    lines = [
        make_line(
            invoiceno=rng.choice(["1", "1", "C2"]),
            stockcode=rng.choice(["A", "A", "A", "a", None]),
            customerid=rng.choice(["7", "7", "7", "8", None]),
            invoicedate=f"1/{rng.randint(1, 28)}/2024 {rng.randint(9, 10)}:00",
            quantity=rng.choice(["1", "2", "2.505", "9", "-1", "-12", "0", None]),
            unitprice=rng.choice(["2.5", "0.0149", "-1", None]),
        )
        for _ in range(600)
    ]
    create_raw_df(spread_spark, lines).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    expected_allocations, expected_daily_totals = reference_return_allocations(
        read_lines(spread_spark, str(tmp_path)).collect()
    )
    output_path = str(tmp_path / "returns")
    assert (
        collect_sorted_rows(
            returns_allocation(spread_spark, str(tmp_path), output_path)
        )
        == expected_daily_totals
    )
    allocations_df = Snapshot(spread_spark, output_path).read("allocations")
    assert (
        collect_sorted_rows(allocations_df, "return_pos", "purchase_pos", "units")
        == expected_allocations
        and len(expected_allocations) > 100
    )
