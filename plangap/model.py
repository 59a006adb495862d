"""Star schema access, exposing each area's plan and actuals with standardized column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX, REVENUE, Area
from plangap.operators.align import (
    align,
    align_matched,
    keep_matched,
    keep_planned,
    union_variances,
)
from plangap.operators.facts import filter_period
from plangap.sources.parquet import read_table
from plangap.sources.schemas import SCHEMAS
from plangap.sources.workspace import stage

PLAN_YEAR = 2025
"""Default reporting year. The calendar covers this year and the previous one."""

CELL_KEY = ("unit_id", "year", "month")
"""The planning grain: one region or department per month."""

_COLUMN_ALIASES = {
    "region_id": "unit_id",
    "department_id": "unit_id",
    "region_name": "unit",
    "department_name": "unit",
    "budgeted_revenue": "budget",
    "budgeted_amount": "budget",
    "net_revenue": "actual",
    "actual_amount": "actual",
}


class Book:
    """One area's plan and actuals, held as separate DataFrames at their source grain.

    Tables are loaded lazily, so a job only requires the ones it reads.

    Args:
        years: Years to include. If empty, all years are included.
        plan: Optional override for the model's plan.
        actuals: Optional override for the model's actuals.
        summary: Precomputed result of `all_cells`, if available.
    """

    def __init__(
        self,
        model: "Model",
        area: Area,
        years: Sequence[int] = (),
        *,
        plan: DataFrame | None = None,
        actuals: DataFrame | None = None,
        summary: DataFrame | None = None,
    ):
        self.area = area
        self._model = model
        self._years = years
        self._plan = plan
        self._actuals = actuals
        self._summary = summary

    @property
    def plan(self) -> DataFrame:
        """Plan rows with `unit_id`, `year`, `month` and `budget`, additive within a cell."""
        if self._plan is None:
            df = self._model.table(self.area.plan_table, *self._years)
            self._plan = df.withColumnsRenamed(_COLUMN_ALIASES)
        return self._plan

    @property
    def actuals(self) -> DataFrame:
        """Transaction lines with `unit_id`, `year`, `month`, `actual` and other source columns."""
        if self._actuals is None:
            model, years = self._model, self._years
            lines = (
                model.table("actual_opex", *years)
                if self.area.is_cost
                else model.sales(*years)
            )
            self._actuals = lines.withColumnsRenamed(_COLUMN_ALIASES)
        return self._actuals

    @property
    def revisions(self) -> DataFrame:
        """Change records that update, insert or delete plan rows, across all years."""
        return self._model.table(self.area.revisions_table).withColumnsRenamed(
            _COLUMN_ALIASES
        )

    @property
    def units(self) -> DataFrame:
        """The unit dimension: one row per `unit_id`, with its name (`unit`) and attributes."""
        return self._model.table(f"dim_{self.area.unit}").withColumnsRenamed(
            _COLUMN_ALIASES
        )

    def monthly_cells(self, *measures: Column) -> DataFrame:
        """Aggregate budget, actual and any extra `measures` per known unit and month.

        A planned month with no sales missed its entire target, so it is kept with an actual of 0.
        A planned month with no costs has not been posted yet, so it is excluded.
        """
        filter_cells = keep_matched if self.area.is_cost else keep_planned
        return self.labelled(filter_cells(self.all_cells(*measures)))

    def annual_cells(self) -> DataFrame:
        """Sum budget and actual per known unit and year with both, including unmatched months."""
        return self.labelled(
            align_matched(self.plan, self.actuals, ("unit_id", "year"))
        )

    def all_cells(self, *measures: Column) -> DataFrame:
        """Aggregate by unit and month, including unknown units; a missing side is null."""
        if self._summary is not None and not measures:
            return self._summary
        return align(self.plan, self.actuals, CELL_KEY, *measures)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Join the unit dimension for names and attributes, dropping rows with unknown units."""
        return df.join(self.units, "unit_id")

    def summarised(self) -> "Book":
        """Return a book pre-aggregated to cells and staged, so multiple reports share one scan."""
        cells = stage(self.all_cells())
        plan = cells.filter("budget IS NOT NULL").drop("actual")
        actuals = cells.filter("actual IS NOT NULL").drop("budget")
        return Book(self._model, self.area, plan=plan, actuals=actuals, summary=cells)

    def sliced(
        self, unit_ids: Sequence[int] | None, months: Sequence[int] | None
    ) -> "Book":
        """Return a book filtered by unit and month. An empty or None filter is ignored."""
        plan, actuals = self.plan, self.actuals
        for name, selected in (("unit_id", unit_ids), ("month", months)):
            if selected:
                is_selected = F.col(name).isin(*selected)
                plan = plan.filter(is_selected)
                actuals = actuals.filter(is_selected)
        return Book(self._model, self.area, plan=plan, actuals=actuals)

    def with_actuals(self, actuals: DataFrame) -> "Book":
        """Return a book with the same plan and units but the given actuals."""
        return Book(self._model, self.area, plan=self.plan, actuals=actuals)


class Model:
    """The tables under `data_dir`, loaded lazily with their declared schemas.

    Pass a DataFrame as a keyword argument to override the table of that name, for example to
    report against a draft plan, a stream or catalog tables.

    Each table's files are listed once, so all results from one model use a consistent snapshot
    even while new data is arriving.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"not tables of the model: {sorted(unknown)}")
        self.spark = spark
        self._data_dir = data_dir
        self._tables = tables

    def replacing(self, **tables: DataFrame) -> "Model":
        """Return a copy of the model with the given tables overridden."""
        return Model(self.spark, self._data_dir, **{**self._tables, **tables})

    def table(self, name: str, *years: int) -> DataFrame:
        """Return a table, filtered to any given `years` if it has a `year` column or partition."""
        if name not in self._tables:
            if self._data_dir is None:
                raise ValueError(
                    f"the model has neither a {name} table nor a folder that holds it"
                )
            self._tables.setdefault(name, read_table(self.spark, self._data_dir, name))
        df = self._tables[name]
        if years and "year" in df.columns:
            df = df.filter(F.col("year").isin(*years))
        return df

    def sales(self, *years: int) -> DataFrame:
        """Return sales lines with a valid date in `years`, adding `year`, `month` and `day`."""
        return filter_period(self.table("fact_sales", *years), years)

    def revenue(self, *years: int) -> Book:
        """Return the revenue plan and sales lines for `years` (default: all years)."""
        return Book(self, REVENUE, years)

    def opex(self, *years: int) -> Book:
        """Return the cost plan and ledger lines for `years` (default: all years)."""
        return Book(self, OPEX, years)

    def books(self, *years: int) -> tuple[Book, Book]:
        """Return the revenue and OpEx books."""
        return self.revenue(*years), self.opex(*years)

    def cells(self, *years: int) -> DataFrame:
        """Return the monthly cells of both areas, the base dataset for all dashboard metrics."""
        return union_monthly_cells(self.books(*years))


Source = str | Model
"""A job's input: a data directory or a model built by the caller."""


def open_model(spark: SparkSession, source: Source) -> Model:
    """Resolve a job's `source` to a model."""
    return source if isinstance(source, Model) else Model(spark, source)


def union_monthly_cells(books: Iterable[Book]) -> DataFrame:
    """Union monthly cells as `area`, `unit_id`, `year`, `month`, `unit`, `budget` and `actual`."""
    cells = union_variances({book.area.name: book.monthly_cells() for book in books})
    return cells.selectExpr("area", *CELL_KEY, "unit", "budget", "actual")
