"""Tests for the warehouse load jobs: outputs, idempotency and recovery from interruptions."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plangap import Model
from plangap.crosscheck import crosscheck_sql
from plangap.operators.merge import have_same_rows
from plangap.plans.uploads import merge_budget_uploads
from plangap.reports import variance
from plangap.reports.dashboard import kpi_summary
from plangap.sources.parquet import SchemaMismatchError
from plangap.sources.pins import ParameterMismatchError
from plangap.sources.schemas import FACT_COLUMNS, SCHEMAS, STAR_TABLES
from plangap.sources.versions import current_version, published_versions
from plangap.warehouse.feed import merge_sales_feed, price_sales_feed
from plangap.warehouse.load import calendar_dim, write_model_tables
from plangap.warehouse.rebuild import full_rebuild
from plangap.warehouse.refresh import monthly_actuals_table, refresh_actuals_incremental
from plangap.warehouse.sales import filter_period, repair_line_economics
from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows
from tests.tables import (
    add_file,
    event,
    money,
    product,
    read_csv_records,
    read_rows,
    sale,
    utc,
    write_model,
)


def tables_match(
    spark, table_name: str, left_dir: str, right_dir: str, ignoring=()
) -> bool:
    columns = [column for column in SCHEMAS[table_name].names if column not in ignoring]
    dfs = (
        Model(spark, path).table(table_name).select(columns)
        for path in (left_dir, right_dir)
    )
    return have_same_rows(*dfs)


def test_written_model_matches_source_and_can_be_reloaded(spark, awkward, output_dir):
    totals = collect_rows(write_model_tables(spark, awkward, output_dir=output_dir))
    model_dir = current_version(spark, f"{output_dir}/model")
    assert all(tables_match(spark, name, awkward, model_dir) for name in STAR_TABLES)
    assert (Path(model_dir) / "fact_sales.parquet" / "year=2025").is_dir()
    assert_same_rows(
        collect_rows(write_model_tables(spark, model_dir, output_dir=output_dir)),
        totals,
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"region_id": [1], "region_name": ["North"]},
        {
            "region_id": [1],
            "region_name": ["North"],
            "country": ["Arland"],
            "extra": [1],
        },
        {"region_id": [1.0], "region_name": ["North"], "country": ["Arland"]},
    ],
    ids=["missing column", "extra column", "other type"],
)
def test_rejects_input_with_schema_mismatch(spark, data_dir, output_dir, columns):
    source = write_model(data_dir)
    pq.write_table(pa.table(columns), next((data_dir / "dim_region.parquet").iterdir()))
    with pytest.raises(SchemaMismatchError, match="dim_region"):
        write_model_tables(spark, source, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_calendar_dim_is_written_for_requested_date_range(spark, small, output_dir):
    date_range = {"first_day": date(2025, 12, 30), "last_day": date(2026, 1, 2)}
    assert calendar_dim(spark, small, output_dir=output_dir, **date_range).count() == 4
    published_rows = read_rows(
        current_version(spark, f"{output_dir}/calendar"), "dim_date"
    )
    assert [len(row) for row in published_rows] == [10] * 4


def test_filter_period_without_months_returns_full_year(spark, awkward):
    sales_df = filter_period(spark, awkward, year=2024, months=None)
    expected = query(awkward, "SELECT transaction_id FROM sales WHERE year = 2024")
    assert_same_rows(collect_rows(sales_df, "transaction_id"), expected)


def test_prices_valid_events_and_quarantines_invalid_events_unchanged(
    spark, data_dir, output_dir
):
    valid = event(
        1, 10, utc(2025, 3, 5), quantity=3, discount_rate=money(0.15), customer_id=8
    )
    invalid = event(
        2, 11, utc(2025, 3, 5), month=2, day_of_month=30, note="keyed by hand"
    )
    products = [product(1, 0.1, 0.04)]
    source = write_model(
        data_dir, sales_feed=[valid, invalid] * 2, dim_product=products
    )
    price_sales_feed(spark, source, output_dir=output_dir)
    version_dir = current_version(spark, f"{output_dir}/priced_feed")
    [line] = read_rows(version_dir, "priced_lines")
    amounts = map(money, (0.1, 0.04, 0.3, 0.05, 0.25, 0.12, 0.13))
    expected = [10, 20250304, 1, 1, None, 8, 3, *amounts, utc(2025, 3, 5)]
    assert [line[name] for name in FACT_COLUMNS] == expected
    raw_event = dict.fromkeys(SCHEMAS["sales_feed"].names) | invalid
    assert read_rows(version_dir, "quarantine") == [{**raw_event, "reason": "bad_date"}]


def test_repair_line_economics_is_idempotent(spark, awkward, output_dir):
    n_changed = repair_line_economics(spark, awkward, output_dir=output_dir).count()
    repaired_dir = current_version(spark, f"{output_dir}/repaired_sales")
    assert len(read_rows(repaired_dir, "corrections")) == n_changed > 0
    derived_columns = ("net_revenue", "total_cost", "gross_profit")
    assert tables_match(
        spark, "fact_sales", awkward, repaired_dir, ignoring=derived_columns
    )
    assert repair_line_economics(spark, repaired_dir).count() == 0


def test_merge_sales_feed_is_idempotent_and_order_independent(
    spark, awkward, output_dir
):
    merge_sales_feed(spark, awkward, output_dir=output_dir)
    first_dir = current_version(spark, f"{output_dir}/merged_sales")
    assert {row["reason"] for row in read_rows(first_dir, "quarantine")} == {
        "missing_field",
        "bad_date",
        "unknown_product",
        "bad_discount",
    }
    add_file(first_dir, "dim_product", read_rows(awkward, "dim_product"))
    add_file(first_dir, "sales_feed", read_rows(awkward, "sales_feed")[::-1] * 2)
    merge_sales_feed(spark, first_dir, output_dir=output_dir)
    second_dir = current_version(spark, f"{output_dir}/merged_sales")
    assert second_dir != first_dir and tables_match(
        spark, "fact_sales", first_dir, second_dir
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (write_model_tables, "model"),
        (repair_line_economics, "repaired_sales"),
        (price_sales_feed, "priced_feed"),
        (merge_sales_feed, "merged_sales"),
        (merge_budget_uploads, "merged_opex_plan"),
        (full_rebuild, "rebuild"),
    ],
)
def test_interrupted_job_publishes_nothing_and_succeeds_on_restart(
    spark, small, output_dir, stop_before_publishing, job, output
):
    with stop_before_publishing():
        job(spark, small, output_dir=output_dir)
    assert current_version(spark, f"{output_dir}/{output}") is None
    assert_matches_sql(
        job(spark, small, output_dir=output_dir), small, crosscheck_sql(job)
    )
    assert len(list(published_versions(spark, f"{output_dir}/{output}"))) == 1


def test_refresh_resumes_from_first_unapplied_batch(
    spark, awkward, output_dir, stop_before_publishing
):
    table_dir = f"{output_dir}/monthly_actuals"
    with stop_before_publishing("batch-2"):
        refresh_actuals_incremental(spark, awkward, output_dir=output_dir)
    assert monthly_actuals_table(spark, table_dir).last_batch == 1
    for _ in range(2):
        actuals_df = refresh_actuals_incremental(spark, awkward, output_dir=output_dir)
        assert_matches_sql(
            actuals_df, awkward, crosscheck_sql(refresh_actuals_incremental)
        )
        assert len(list(published_versions(spark, table_dir))) == 5


def test_scheduled_refresh_adds_sales_posted_since_last_run(
    spark, data_dir, output_dir
):
    april, may = utc(2025, 4, 1), utc(2025, 5, 1)
    source = write_model(
        data_dir, fact_sales=[sale(1, 20250310, 100, posted_at=utc(2025, 3, 10))]
    )

    def refresh(cutoffs, until):
        options = {"cutoffs": cutoffs, "until": until, "output_dir": output_dir}
        return collect_rows(refresh_actuals_incremental(spark, source, **options))

    assert refresh([], april) == [(1, 2025, 3, 1, 100, 100, 0)]
    add_file(
        source,
        "fact_sales",
        [sale(1, 20250331, 20, posted_at=ts) for ts in (april, may)],
    )
    assert refresh([april], may) == [(1, 2025, 3, 2, 120, 100, 1)]
    with pytest.raises(ParameterMismatchError, match="period_1"):
        refresh([april], None)
    assert refresh([april, may], None) == [(1, 2025, 3, 3, 140, 100, 2)]


def test_refresh_merges_new_files_regardless_of_posting_time(
    spark, data_dir, output_dir, stop_before_publishing
):
    source = write_model(
        data_dir, fact_sales=[sale(1, 20250310, 100, posted_at=utc(2025, 3, 10))]
    )

    def refresh():
        return collect_rows(
            refresh_actuals_incremental(spark, source, output_dir=output_dir)
        )

    with stop_before_publishing("actuals/v.*batch-2"):
        refresh()
    add_file(source, "fact_sales", [sale(1, 20250311, 1, posted_at=utc(2025, 10, 2))])
    assert refresh() == [(1, 2025, 3, 2, 101, 100, 1)]
    timestamps = utc(2025, 3, 12), utc(2026, 2, 2)
    add_file(
        source, "fact_sales", [sale(1, 20250312, 50, posted_at=ts) for ts in timestamps]
    )
    assert refresh() == refresh() == [(1, 2025, 3, 4, 201, 100, 2)]
    assert monthly_actuals_table(spark, f"{output_dir}/monthly_actuals").last_batch == 6

    first_file = data_dir / "fact_sales.parquet" / "part-00000.parquet"
    pq.write_table(pq.read_table(first_file).slice(0, 0), first_file)
    with pytest.raises(ParameterMismatchError, match="part-00000"):
        refresh()


def test_refresh_accepts_in_memory_dataframe(spark):
    sales_df = spark.createDataFrame([sale(1, 20250310, 100)], SCHEMAS["fact_sales"])
    actuals_df = refresh_actuals_incremental(
        spark, Model(spark, fact_sales=sales_df), cutoffs=[]
    )
    assert collect_rows(actuals_df) == [(1, 2025, 3, 1, 100, 100, 0)]


def test_interrupted_rebuild_reuses_completed_model(
    spark, small, output_dir, stop_before_publishing
):
    def list_fact_files() -> set[Path]:
        return set(
            Path(output_dir).glob("rebuild/*/model/fact_sales.parquet/*/*.parquet")
        )

    with stop_before_publishing("/results/"):
        full_rebuild(spark, small, output_dir=output_dir)
    assert current_version(spark, f"{output_dir}/rebuild") is None
    files_before = list_fact_files()
    resumed_df = full_rebuild(spark, small, output_dir=output_dir)
    assert_matches_sql(resumed_df, small, crosscheck_sql(full_rebuild))
    assert files_before and list_fact_files() == files_before
    rebuild_dir = current_version(spark, f"{output_dir}/rebuild")
    assert len(list(published_versions(spark, f"{rebuild_dir}/results"))) == 1

    full_rebuild(spark, small, output_dir=output_dir)
    assert list_fact_files() > files_before


def test_interrupted_rebuild_restarts_from_scratch_when_new_sales_arrive(
    spark, data_dir, output_dir, stop_before_publishing
):
    source = write_model(data_dir, fact_sales=[sale(1, 20250310, 100)])
    with stop_before_publishing("/results/"):
        full_rebuild(spark, source, output_dir=output_dir)
    add_file(data_dir, "fact_sales", [sale(2, 20250311, 50)])
    full_rebuild(spark, source, output_dir=output_dir)
    rebuild_dir = current_version(spark, f"{output_dir}/rebuild")
    assert Model(spark, f"{rebuild_dir}/model").sales(2025).count() == 2


def test_rebuild_reports_are_consistent_with_rebuilt_model(spark, small, output_dir):
    full_rebuild(spark, small, output_dir=output_dir)
    rebuild_dir = current_version(spark, f"{output_dir}/rebuild")
    model_dir = f"{rebuild_dir}/model"
    results_dir = Path(current_version(spark, f"{rebuild_dir}/results"))
    assert len(read_rows(model_dir, "dim_date")) == 731
    assert len(list((results_dir / "extracts").iterdir())) == 4
    report_dirs = list((results_dir / "reports").iterdir())
    assert len(report_dirs) == 6
    for report_dir in report_dirs:
        getattr(variance, report_dir.name)(spark, model_dir, output_dir=output_dir)
        expected = read_csv_records(
            current_version(spark, f"{output_dir}/{report_dir.name}")
        )
        assert expected and read_csv_records(report_dir) == expected
    [kpis] = read_csv_records(results_dir / "kpi_summary")
    assert list(map(float, kpis.values())) == list(
        map(float, kpi_summary(spark, model_dir).first())
    )
