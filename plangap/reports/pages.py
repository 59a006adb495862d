"""Publish all web dashboard panels from a single scan of the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.model import PLAN_YEAR, Source, open_model
from plangap.operators.align import union_tagged
from plangap.reports import commentary, dashboard, heatmaps
from plangap.sources.parquet import write_table
from plangap.sources.versions import publishing
from plangap.sources.workspace import run_concurrently, stage

# Maps each panel to the function that builds it from the year's revenue and OpEx cells.
PANELS = {
    "kpis": dashboard.headline_figures,
    "findings": commentary.findings,
    "full_year": dashboard.roll_up_months,
    "grid": heatmaps.percentage_grid,
    "colours": heatmaps.fixed_heatmap,
    "exception_counts": dashboard.count_exceptions,
    "top_variances": dashboard.most_severe,
}


def publish_dashboard(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    output_dir: str | None = None
) -> DataFrame:
    """Publish one table per dashboard panel from the same cells and return their row counts.

    Panels are published atomically, so the page never shows new KPIs with a stale heatmap.
    """
    cells = stage(open_model(spark, source).cells(year))
    with publishing(spark, output_dir, "dashboard") as version_dir:

        def write_panel(name: str) -> tuple[str, DataFrame]:
            panel_df = write_table(PANELS[name](cells), version_dir, name)
            return name, panel_df.agg(F.expr("count(*) AS n_rows"))

        return union_tagged("panel", dict(run_concurrently(spark, write_panel, PANELS)))
