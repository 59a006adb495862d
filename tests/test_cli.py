"""Tests for the CLI and the job catalog."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plangap import cli
from plangap.catalog import all_jobs
from plangap.sources.parquet import SchemaMismatchError
from plangap.sources.versions import current_version
from plangap.sources.workspace import shared_folder
from tests.tables import add_file, read_csv_records, revenue_plan, sale


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("plan_from_prior_year in --growth 0.07", "growth", Decimal("0.07")),
        ("filter_period in --months 1 2", "months", [1, 2]),
        ("filter_period in", "months", (10, 11, 12)),
        ("calendar_dim in --first-day 2020-02-29", "first_day", date(2020, 2, 29)),
        ("drill_through in --region 7", "region", 7),
        ("drill_through in --region North", "region", "North"),
        ("exceptions_report in --threshold 12.5", "threshold", 12.5),
    ],
)
def test_options_are_parsed_to_declared_types(arguments, option, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), option) == value


def test_job_prints_result_and_writes_output(small, output_dir, capsys):
    cli.main(
        ["opex_variance_annual", small, "--year", "2024", "--output-dir", output_dir]
    )
    assert "exception_flag" in capsys.readouterr().out
    [version_dir] = (Path(output_dir) / "opex_variance_annual").iterdir()
    assert read_csv_records(version_dir)


def test_missing_column_fails_only_jobs_that_read_the_table(data_dir, capsys):
    add_file(data_dir, "fact_sales", [sale(1, 20250110, 30)])
    add_file(data_dir, "budget_revenue", [revenue_plan(1, 1, 100)])
    regions = pa.table({"region_id": [1], "name": ["North"], "country": ["Arland"]})
    pq.write_table(regions, data_dir / "dim_region.parquet")
    cli.main(["monthly_trend", str(data_dir)])
    assert "30.00" in capsys.readouterr().out
    with pytest.raises(SchemaMismatchError, match="dim_region lacks .*region_name"):
        cli.main(["revenue_variance_monthly", str(data_dir)])


def test_clean_up_flag_removes_staged_tables(spark, small, output_dir):
    staging_dir = Path(shared_folder(spark).removeprefix("file:"))
    # Other applications may share the staging directory.
    app_staging_glob = f"*{spark.sparkContext.applicationId}/**/stage-*"
    staged_before = set(staging_dir.glob(app_staging_glob))
    cli.main(["softening_regions", small, "--save", output_dir, "--clean-up"])
    assert pq.read_table(current_version(spark, output_dir)).num_rows > 0
    assert set(staging_dir.glob(app_staging_glob)) == staged_before
    cli.main(["softening_regions", small, "--save", output_dir])
    assert set(staging_dir.glob(app_staging_glob)) > staged_before


def test_save_option_writes_result(spark, small, output_dir):
    cli.main(["monthly_trend", small, "--save", output_dir])
    assert pq.read_table(current_version(spark, output_dir)).num_rows == 12


def test_all_jobs_are_listed_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    usage = cli.build_parser().format_help()
    assert [
        name for name in all_jobs() if name not in usage or f"`{name}`" not in readme
    ] == []


@pytest.mark.parametrize(
    "arguments",
    [
        "forecast_revenue --through-month 12",
        "region_month_effects --sweeps 0",
        "rolling_variance --months 0",
        "stream_trailing_revenue --days 0",
        "threshold_sweep --thresholds -5",
    ],
)
def test_rejects_invalid_option_values(small, arguments):
    job, *options = arguments.split()
    with pytest.raises(ValueError):
        cli.main([job, small, *options])
