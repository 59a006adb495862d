"""Measures and pages of the BI report.

The BI model uses full outer join semantics for plans and actuals. Unlike in the standard reports,
a missing plan or actual is treated as 0, and a zero budget gives a variance percentage of 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import AREAS, Area
from plangap.functions.money import as_total, total
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Book, Source, open_model
from plangap.operators.align import (
    align,
    union_by_name,
    union_variances,
    fill_missing_amounts,
)
from plangap.operators.grains import REGION_GRAINS, aggregate_by_grains
from plangap.operators.measures import variance_measures
from plangap.sources.workspace import run_concurrently, stage

GRAINS = {
    **REGION_GRAINS,
    "department": ("department_id",),
    "department_month": ("department_id", "month"),
}


def measures_at_grain(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[int] | None = None,
    departments: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the eleven BI measures at the company, month, unit and unit-month grains.

    Regions have no OpEx measures and departments have no revenue measures, so net variance exists
    only at the company and month grains. `months`, `regions` and `departments` act as slicers:
    totals include only the selected rows, and a unit filter applies only to its own area.
    """
    selections = zip(open_model(spark, source).books(year), (regions, departments))
    cells = union_by_name(
        _with_area_columns(book.sliced(units, months)) for book, units in selections
    )
    sums = (
        total(name).alias(name)
        for area in AREAS
        for name in (_budget_column_name(area), _actual_column_name(area))
    )
    aggregated = (
        aggregate_by_grains(cells, GRAINS, *sums)
        .withColumn("unit_id", F.coalesce("region_id", "department_id"))
        .filter("unit_id IS NOT NULL OR grain IN ('total', 'month')")
    )
    measures = (measure for area in AREAS for measure in _area_measures(area))
    return aggregated.select("grain", "unit_id", "month", *measures).withColumn(
        "net_variance", as_total("revenue_variance - opex_variance")
    )


def drill_through(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    region: int | str | None = None,
    department: int | str | None = None,
) -> DataFrame:
    """Return monthly detail for one region and one department, defaulting to the worst performers.

    Either can be selected by ID or name. Names are not unique: if several units match, the one
    with the least favorable full-year dollar variance is returned.
    """
    selections = zip(open_model(spark, source).books(year), (region, department))
    details = run_concurrently(
        spark, lambda selection: worst_unit_detail(*selection), selections
    )
    combined = union_variances(
        {area.name: detail for area, detail in zip(AREAS, details)}
    )
    return variance_measures(combined, on_zero=0.0).drop("variance_dollar")


def worst_unit_detail(book: Book, id_or_name: int | str | None = None) -> DataFrame:
    """Return monthly detail for the worst-performing unit, optionally filtered by `id_or_name`.

    The monthly aggregates are staged to avoid a second scan of the source rows.
    """
    cells = stage(fill_missing_amounts(book.all_cells(), "budget", "actual"))
    favorable_variance = F.expr(
        f"{book.area.polarity} * sum(actual - budget) AS favorable_variance"
    )
    candidates = book.labelled(cells.groupBy("unit_id").agg(favorable_variance))
    if id_or_name is not None:
        filter_col = "unit" if isinstance(id_or_name, str) else "unit_id"
        candidates = candidates.filter(F.col(filter_col) == id_or_name)
    worst_unit = candidates.orderBy("favorable_variance", "unit_id").limit(1)
    detail = cells.join(F.broadcast(worst_unit.select("unit_id", "unit")), "unit_id")
    return detail.select("unit_id", "unit", "month", "budget", "actual").orderBy(
        "month"
    )


def monthly_trend(
    spark: SparkSession, source: Source, *, year: int = PLAN_YEAR
) -> DataFrame:
    """Return planned and actual company revenue by month.

    A missing plan or actual is left null so that it appears as a gap in the chart.
    """
    revenue = open_model(spark, source).revenue(year)
    return align(revenue.plan, revenue.actuals, ["month"])


def _budget_column_name(area: Area) -> str:
    return f"budget_{area.name.lower()}"


def _actual_column_name(area: Area) -> str:
    return f"actual_{area.name.lower()}"


def _with_area_columns(book: Book) -> DataFrame:
    """Give a book's cells area-specific column names, null for the other area after a union."""
    area = book.area
    return book.all_cells().withColumnsRenamed(
        {
            "unit_id": f"{area.unit}_id",
            "budget": _budget_column_name(area),
            "actual": _actual_column_name(area),
        }
    )


def _area_measures(area: Area) -> list[Column]:
    """Build an area's five measure columns, which are null at the other area's unit grains."""
    prefix = area.name.lower()
    budget_col = _budget_column_name(area)
    actual_col = _actual_column_name(area)
    measures = {
        budget_col: F.expr(budget_col),
        actual_col: F.expr(actual_col),
        f"{prefix}_variance": as_total(f"{actual_col} - {budget_col}"),
        f"{prefix}_variance_pct": F.zeroifnull(variance_pct(actual_col, budget_col)),
        f"{prefix}_flag": area.flag(actual_col, budget_col),
    }
    is_applicable = F.expr(f"unit_id <=> {area.unit}_id")
    return [
        F.when(is_applicable, measure).alias(name) for name, measure in measures.items()
    ]
