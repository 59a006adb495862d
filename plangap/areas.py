"""Configuration and variance rules for the two plan areas: revenue and operating expense."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.functions.variance import banded_flag, symmetric_flag


@dataclass(frozen=True)
class Area:
    """Source tables and variance rules for one plan area.

    Attributes:
        name: Value of the `area` column in results.
        unit: Dimension the area is budgeted by.
        plan_table: Name of the budget table.
        revisions_table: Name of the table of plan revision messages.
        polarity: 1 if exceeding the budget is favorable, -1 if it is unfavorable.
        tolerance: Maximum variance, in percent, at which a cell is still on plan.
        heat_span: Variance, in percent, at which the fixed colour scale saturates.
    """

    name: str
    unit: str
    plan_table: str
    revisions_table: str
    polarity: int
    tolerance: int
    heat_span: int

    @property
    def is_cost(self) -> bool:
        return self.polarity < 0

    def flag(self, actual: str = "actual", budget: str = "budget") -> Column:
        """Return the dashboard exception flag: directional for costs, symmetric for revenue."""
        if self.is_cost:
            return banded_flag(
                self.tolerance, -self.tolerance, actual=actual, budget=budget
            )
        return symmetric_flag(self.tolerance, actual=actual, budget=budget)


REVENUE = Area(
    "Revenue",
    "region",
    "budget_revenue",
    "revenue_revisions",
    polarity=1,
    tolerance=10,
    heat_span=50,
)
OPEX = Area(
    "OpEx",
    "department",
    "budget_opex",
    "opex_revisions",
    polarity=-1,
    tolerance=5,
    heat_span=30,
)
AREAS = (REVENUE, OPEX)

# SQL expressions for DataFrames that contain both areas, distinguished by the `area` column.
IS_REVENUE = f"area = '{REVENUE.name}'"
IS_OPEX = f"area = '{OPEX.name}'"
POLARITY = f"if({IS_REVENUE}, {REVENUE.polarity}, {OPEX.polarity})"
TOLERANCE = f"if({IS_REVENUE}, {REVENUE.tolerance}, {OPEX.tolerance})"
HEAT_SPAN = f"if({IS_REVENUE}, {REVENUE.heat_span}, {OPEX.heat_span})"


def area_flag() -> Column:
    """Return each row's exception flag using the rule for its area."""
    return F.when(F.expr(IS_REVENUE), REVENUE.flag()).otherwise(OPEX.flag())
