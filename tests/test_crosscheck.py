"""Every job that SQL can state returns what that SQL returns."""

import os
import re

import pytest

from plangap.catalog import all_jobs
from plangap.crosscheck import crosscheck_sql
from plangap.reports import variance
from plangap.sources.workspace import run_concurrently
from tests.compare import assert_matches_sql, physical_plan

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if crosscheck_sql(job)]

# These summarise files that they write or import, and are tested with the reports.
SUMMARY_JOBS = ["publish_dashboard", "import_bi_model"]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_agrees_with_its_sql(spark, request, awkward, empty, stored_plans, name):
    job = JOBS[name]
    is_ordered_report = job.__module__ == variance.__name__
    samples = (
        [request.getfixturevalue("medium")] if "TEST_DATA_DIR" in os.environ else []
    )

    def compare(data_dir: str) -> str:
        result = job(spark, data_dir)
        assert_matches_sql(result, data_dir, crosscheck_sql(job), is_ordered_report)
        return physical_plan(result)

    for plan in (
        run_concurrently(spark, compare, [*samples, awkward, empty]) + stored_plans
    ):
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "department_tree_rollup",
        "duplicate_postings",
        "enrich_star",
        "merge_sales_feed",
        "monthly_reporting_pack",
        "reprice_sales",
        "stream_overspend_crossings",
    ],
)
def test_salted_joins_give_the_same_rows(spark, no_broadcasts, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, crosscheck_sql(JOBS[name]))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {*JOBS_WITH_SQL, *SUMMARY_JOBS}))
def test_other_jobs_return_nothing_for_empty_tables(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
