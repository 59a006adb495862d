"""Test the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from plangap import Model
from plangap.analysis.noise import large_order_sensitivity
from plangap.controls.integrity import check_constraints, duplicate_postings
from plangap.controls.ledger import ledger_lines_behind_overspend
from plangap.learning.unusual import score_lines
from plangap.operators.copies import find_duplicate_lines
from plangap.operators.lookup import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    skew_aware_join,
)
from plangap.operators.merge import apply_changes
from plangap.plans.uploads import merge_budget_uploads
from plangap.sources.batches import KeyedTable
from plangap.warehouse.feed import merge_sales_feed
from plangap.warehouse.load import store_table
from plangap.warehouse.refresh import refresh_actuals_incremental
from tests.compare import physical_plan


def plan_operator_names(df) -> list[str]:
    """Return the physical plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def count_shuffles(plans: list[str], column: str) -> int:
    """Count the shuffles in the plans whose input includes the given column."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


def count_scans(plans: list[str], folder: str, table: str) -> int:
    return "".join(plans).count(f"{folder}/{table}.parquet]")


def test_monthly_cells_use_column_pruning_and_predicate_pushdown(spark, small):
    plan = physical_plan(Model(spark, small).revenue(2025).monthly_cells())
    assert (
        "ReadSchema: struct<date_key:int,region_id:bigint,net_revenue:decimal(18,2)>"
        in plan
    )
    assert (
        "GreaterThanOrEqual(date_key,20250101), LessThanOrEqual(date_key,20251231)"
        in plan
    )


def test_stored_fact_scan_prunes_partitions_by_year(spark, small, output_dir):
    store_table(Model(spark, small).table("fact_sales"), output_dir, "fact_sales")
    plan = physical_plan(Model(spark, output_dir).sales(2025))
    assert re.search(r"PartitionFilters: .*\(year#\d+ = 2025\)", plan)


def test_lines_are_preaggregated_before_single_shuffle_and_join(spark, small):
    ops = plan_operator_names(Model(spark, small).revenue(2025).monthly_cells())
    assert ops.count("Exchange") == 1
    assert (
        ops.index("HashAggregate")
        < ops.index("Exchange")
        < ops.index("BroadcastHashJoin")
    )


def test_dimensions_above_threshold_are_not_broadcast(spark, settings, small):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "BroadcastExchange" not in plan_operator_names(
        Model(spark, small).cells(2025)
    )


def test_all_constraints_are_checked_in_one_scan_of_each_table(spark, small):
    ops = plan_operator_names(check_constraints(spark, small))
    assert ops.count("Scan") == 8
    assert not any("Join" in op for op in ops)


@pytest.mark.parametrize(
    "job", [large_order_sensitivity, ledger_lines_behind_overspend]
)
def test_top_n_lines_per_cell_are_selected_before_shuffle(spark, small, job):
    ops = plan_operator_names(job(spark, small))
    assert ops[ops.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_balances_partitions_when_lookup_is_too_large_to_broadcast(
    spark, settings, hot_key
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    n = MAX_BROADCAST_BYTES // 16
    lines = spark.range(n).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    lookup = spark.range(n).selectExpr("int(id) AS key", "-id AS label")
    joined = skew_aware_join(lines, lookup, ["key"], "id", "left").filter(
        "-label <=> key"
    )
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == n and max(sizes) < 1.25 * n / 8


def test_broadcast_size_check_accounts_for_long_strings(spark):
    names = spark.range(64).selectExpr(
        "id", f"repeat('x', {MAX_BROADCAST_BYTES // 32}) AS name"
    )
    assert not fits_broadcast(names)
    assert fits_broadcast(names.limit(8))


def test_small_change_set_is_broadcast_before_any_shuffle(spark):
    plan = physical_plan(apply_changes(spark.range(10**12), spark.range(10), "id"))
    assert re.search(r"BroadcastHashJoin LeftAnti BuildRight.*\n[ :]*- Range", plan)


def test_small_batch_lookup_filters_stored_table_before_shuffle(spark, output_dir):
    table = KeyedTable(spark, output_dir, "id bigint, version int", ["id"])
    for batch_id in range(2):
        table.apply(spark.range(1000).withColumn("version", F.lit(batch_id)), batch_id)
    ops = plan_operator_names(table.look_up(spark.range(3)))
    assert ops.index("BroadcastHashJoin") < ops.index("Exchange")


@pytest.mark.parametrize(
    ("job", "table"),
    [(merge_sales_feed, "fact_sales"), (merge_budget_uploads, "budget_opex")],
)
def test_merge_scans_and_shuffles_target_table_once(
    spark, no_broadcasts, stored_plans, awkward, job, table
):
    assert "Exchange" not in plan_operator_names(job(spark, awkward))
    assert (
        count_scans(stored_plans, awkward, table)
        == count_shuffles(stored_plans, "previous")
        == 1
    )


def test_incremental_refresh_scans_fact_table_once_for_all_batches(
    spark, stored_plans, awkward
):
    refresh_actuals_incremental(spark, awkward)
    assert count_scans(stored_plans, awkward, "fact_sales") == 1


def test_scoring_shuffles_the_ledger_lines_twice(
    spark, no_broadcasts, stored_plans, medium
):
    model = Model(spark, medium)
    plan = physical_plan(
        score_lines(model.table("actual_opex"), model.table("budget_opex"))
    )
    assert count_shuffles([*stored_plans, plan], "actual_id") == 2


def test_duplicate_postings_shuffles_lines_once(
    spark, no_broadcasts, stored_plans, awkward
):
    plans = [physical_plan(duplicate_postings(spark, awkward)), *stored_plans]
    assert (
        count_shuffles(plans, "transaction_id")
        == count_shuffles(plans, "actual_id")
        == 1
    )


@pytest.mark.parametrize(
    "x", ["id div 2", "if(id % 3 = 0, 0, id)"], ids=["even", "hot"]
)
def test_duplicate_detection_shuffles_once_without_helper_columns(spark, x):
    lines = spark.range(3000).selectExpr("id", "-id AS posted_at", f"{x} AS x")
    plans = [physical_plan(find_duplicate_lines(lines, "id", ["x"]))]
    assert count_shuffles(plans, "posted_at") == 1
    assert count_shuffles(plans, "fingerprint") == 0
    assert not re.search(r"\) Sort\nInput .*content#", plans[0])


def test_heavily_duplicated_posting_is_balanced_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    lines = spark.range(90_000).selectExpr(
        "id", "-id AS posted_at", "if(id % 3 = 0, 0, id) AS x"
    )
    duplicates = find_duplicate_lines(lines, "id", ["x"]).filter("original_id = 89997")
    sizes = [
        size for _, size in duplicates.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 29_999 and max(sizes) < 1.25 * 30_000 / 8
