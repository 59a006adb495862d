"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plangap.crosscheck import crosscheck_sql
from plangap.sources.pins import ParameterMismatchError
from plangap.streaming.alerts import (
    alert_log,
    open_alerts_table,
    stream_exception_alerts,
)
from plangap.streaming.crossings import stream_overspend_crossings
from plangap.streaming.ingest import quarantine_table, stream_sales_ingest
from plangap.streaming.revenue import (
    cells_table,
    stream_revenue_variance,
    stream_trailing_revenue,
)
from plangap.streaming.revisions import invalid_revisions_table, stream_plan_revisions
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import (
    add_file,
    cost_plan,
    department,
    event,
    expense,
    money,
    product,
    region,
    revenue_plan,
    revision,
    sale,
    utc,
    write_model,
)

STREAMED_TABLES = (
    "fact_sales",
    "actual_opex",
    "sales_feed",
    "revenue_revisions",
    "opex_revisions",
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_sales_ingest, "transactions"),
        (stream_revenue_variance, "cells"),
        (stream_exception_alerts, "open"),
        (stream_overspend_crossings, "crossings"),
        (stream_trailing_revenue, "windows"),
        (stream_plan_revisions, "cells"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, data_dir, output_dir, stop_before_publishing, job, table
):
    tables = generate_edge_case_tables()
    rng = random.Random(8)
    rows = {
        name: rng.sample(tables[name], len(tables[name])) for name in STREAMED_TABLES
    }
    source = write_model(data_dir, **tables | {name: rows[name][0::4] for name in rows})

    def add_input_files(part: int) -> None:
        for name in rows:
            add_file(source, name, rows[name][part::4])

    def run_stream():
        return job(spark, source, output_dir=output_dir, files_per_batch=1)

    add_input_files(1)
    add_input_files(2)
    with stop_before_publishing(f"/{table}/.*batch-2"):
        run_stream()
    with stop_before_publishing(f"/{table}/.*batch-3", or_just_after=True):
        run_stream()
    assert_matches_sql(run_stream(), source, crosscheck_sql(job))
    add_input_files(3)
    assert_matches_sql(run_stream(), source, crosscheck_sql(job))
    assert_matches_sql(run_stream(), source, crosscheck_sql(job))


@pytest.mark.parametrize("job", [stream_exception_alerts, stream_overspend_crossings])
def test_stream_restart_rejects_changed_threshold_or_plan(
    spark, data_dir, output_dir, job
):
    source = write_model(
        data_dir,
        dim_department=[department(1)],
        budget_opex=[cost_plan(1, 1, 100)],
        actual_opex=[expense(1, 1, 150)],
    )
    assert job(spark, source, output_dir=output_dir, threshold=20).count() == 1
    with pytest.raises(ParameterMismatchError, match="another threshold;"):
        job(spark, source, output_dir=output_dir, threshold=60)
    add_file(source, "budget_opex", [cost_plan(1, 1, 50)])
    with pytest.raises(ParameterMismatchError, match="another plan;"):
        job(spark, source, output_dir=output_dir, threshold=20.0)


def test_stale_event_does_not_restore_voided_transaction(spark, data_dir, output_dir):
    invalid_event = event(9, None, utc(2025, 3, 1))
    source = write_model(data_dir, dim_product=[product(1, 10, 4)])
    steps = [
        ([event(2, 7, utc(2025, 3, 2), quantity=2), invalid_event], [(7, 2, 20)]),
        ([event(3, 7, utc(2025, 3, 3), is_void=True), invalid_event], []),
        ([event(1, 7, utc(2025, 3, 1)), event(2, 7, utc(2025, 3, 2), quantity=2)], []),
        ([event(4, 7, utc(2025, 3, 3), quantity=5)], [(7, 4, 50)]),
    ]
    for events, expected in steps:
        add_file(source, "sales_feed", events)
        current_df = stream_sales_ingest(spark, source, output_dir=output_dir)
        assert (
            collect_rows(current_df, "transaction_id", "event_id", "net_revenue")
            == expected
        )
    quarantined_df = quarantine_table(spark, f"{output_dir}/sales_ingest").read()
    assert collect_rows(quarantined_df, "event_id", "reason") == [(9, "missing_field")]


def test_alert_transitions_are_logged_exactly_once(
    spark, data_dir, output_dir, stop_before_publishing
):
    source = write_model(
        data_dir,
        dim_region=[region(1)],
        dim_department=[department(1)],
        budget_revenue=[revenue_plan(1, 1, 100)],
        budget_opex=[cost_plan(1, 1, 100), cost_plan(1, 2, 100)],
    )
    for revenue, opex in ((50, 120), (50, -20), (50, 0)):
        add_file(source, "fact_sales", [sale(1, 20250110, revenue)])
        add_file(source, "actual_opex", [expense(1, 1, opex)])

    def run_stream():
        return stream_exception_alerts(
            spark, source, output_dir=output_dir, files_per_batch=1
        )

    with stop_before_publishing("/open/.*batch-3"):
        run_stream()
    assert collect_rows(run_stream(), "area", "actual") == [("Revenue", 150)]
    log_df = alert_log(spark, f"{output_dir}/exception_alerts/2025").read()
    assert_same_rows(
        collect_rows(log_df, "batch_id", "area", "event"),
        [
            (1, "Revenue", "raised"),
            (2, "OpEx", "raised"),
            (3, "Revenue", "cleared"),
            (3, "OpEx", "cleared"),
            (4, "Revenue", "raised"),
        ],
    )


def test_budgeted_cells_are_initialized_before_first_input_file(
    spark, data_dir, output_dir
):
    add_file(data_dir, "dim_region", [region(1)])
    add_file(data_dir, "budget_revenue", [revenue_plan(1, 1, 100)])
    (data_dir / "fact_sales.parquet").mkdir()
    cells_df = stream_revenue_variance(spark, str(data_dir), output_dir=output_dir)
    assert collect_rows(cells_df) == [(1, 1, 100, 0, 0, None, -100.0)]
    add_file(data_dir, "fact_sales", [sale(1, 20250110, 30)])
    cells_df = stream_revenue_variance(spark, str(data_dir), output_dir=output_dir)
    assert collect_rows(cells_df, "budget", "actual", "n_lines") == [(100, 30, 1)]


def test_late_arriving_line_updates_or_removes_threshold_crossing(
    spark, data_dir, output_dir
):
    source = write_model(data_dir, budget_opex=[cost_plan(1, 1, 100)])
    steps = [
        ((20, 110), [(20, 110, 110)]),
        ((25, -60), [(20, 110, 50)]),
        ((10, 106), [(10, 106, 156)]),
        ((5, -111), []),
    ]
    for (day, amount), expected in steps:
        line = expense(1, 1, amount, actual_id=day, posted_at=utc(2025, 1, day))
        add_file(source, "actual_opex", [line])
        result_df = stream_overspend_crossings(spark, source, output_dir=output_dir)
        assert (
            collect_rows(result_df, "actual_id", "spend_at_crossing", "final_actual")
            == expected
        )


def test_late_arriving_line_scans_only_its_period_and_bucket(
    spark, data_dir, output_dir
):
    years = 2024, 2025
    cells = [
        (unit, month, 100, year)
        for unit in range(20)
        for month in (1, 2)
        for year in years
    ]
    budgets, actuals = (
        [make_row(*cell) for cell in cells] for make_row in (cost_plan, expense)
    )
    source = write_model(data_dir, budget_opex=budgets, actual_opex=actuals)
    assert stream_overspend_crossings(spark, source, output_dir=output_dir).isEmpty()

    # Corrupt the files of every other period and bucket so that scanning one fails the test.
    n_readable_rows = 0
    for file in Path(output_dir, "overspend_crossings", "lines").rglob("*.parquet"):
        department_ids = pq.ParquetFile(file).read()["department_id"].to_pylist()
        if "year=2024/month=1/" in str(file) and 7 in department_ids:
            n_readable_rows += len(department_ids)
        else:
            file.write_bytes(b"unreadable")
    add_file(source, "actual_opex", [expense(7, 1, 6, 2024, posted_at=utc(2026, 1, 1))])
    result_df = stream_overspend_crossings(spark, source, output_dir=output_dir)
    assert collect_rows(result_df, "department_id", "spend_at_crossing") == [(7, 106)]
    assert n_readable_rows < len(actuals) / 8


def test_revisions_raise_and_clear_alerts_once_without_reprocessing_sales(
    spark, data_dir, output_dir, stop_before_publishing
):
    row = revenue_plan(1, 1, 100)
    state_dir = f"{output_dir}/plan_revisions/2025"
    sales = [sale(1, 20250110, 100), sale(1, 20250210, 50)]
    source = write_model(
        data_dir, dim_region=[region(1)], budget_revenue=[row], fact_sales=sales
    )

    def run_stream():
        cells_df = stream_plan_revisions(spark, source, output_dir=output_dir)
        return collect_rows(
            cells_df, "month", "approved_budget", "budget", "actual", "is_alert"
        )

    assert run_stream() == [(1, 100, 100, 100, False)]
    # Corrupt the sales file to verify that later runs do not read it again.
    (data_dir / "fact_sales.parquet" / "part-00000.parquet").write_bytes(b"unreadable")

    doubled = revision(row, 2, budgeted_revenue=money(200))
    invalid = revision(row, 9, month=13)
    add_file(source, "revenue_revisions", [doubled, invalid, invalid])
    with stop_before_publishing("/revisions/"):
        run_stream()
    assert run_stream() == [(1, 100, 200, 100, True)]
    assert collect_rows(open_alerts_table(spark, state_dir).read(), "variance_pct") == [
        (-50.0,)
    ]

    rescheduled = revision(row, 3, month=2, budgeted_revenue=money(50))
    stale = revision(row, 1, is_removed=True)
    add_file(source, "revenue_revisions", [rescheduled, doubled, stale, invalid])
    assert run_stream() == [(2, None, 50, 50, False)]
    assert open_alerts_table(spark, state_dir).read().isEmpty()
    log_rows = collect_rows(
        alert_log(spark, state_dir).read(), "batch_id", "month", "event"
    )
    assert sorted(log_rows) == [(2, 1, "raised"), (3, 1, "cleared")]
    assert collect_rows(invalid_revisions_table(spark, state_dir).read(), "month") == [
        (13,)
    ]


def test_polling_stream_processes_new_files_until_stopped(spark, data_dir, output_dir):
    source = write_model(
        data_dir, budget_revenue=[revenue_plan(1, 1, 100)], dim_region=[region(1)]
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not cells_table(spark, f"{output_dir}/revenue_variance/2025").has_batch(
            batch_id
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = {"output_dir": output_dir, "poll_seconds": 1}
        future = pool.submit(stream_revenue_variance, spark, source, **options)
        try:
            wait_for_batch(1)
            add_file(source, "fact_sales", [sale(1, 20250110, 30)])
            wait_for_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result(), "budget", "actual") == [(100, 30)]
