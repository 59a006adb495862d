"""Maintain variances and alerts when both the plan and the actuals are streams.

Every input is applied as a delta to cells. A line adds to one cell's actual. A revision subtracts
its plan row's previous version from the old cell's budget and adds the new version to the new
cell's. Unplanned cells are stored too, so budgeting one later does not require replaying its lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import AREAS, IS_REVENUE
from plangap.functions.money import sum_lines, total
from plangap.functions.periods import IS_CALENDAR_MONTH
from plangap.functions.variance import is_beyond, variance_pct
from plangap.model import PLAN_YEAR, Model
from plangap.operators.align import union_by_name, union_variances
from plangap.operators.ranking import latest_per_key
from plangap.reports.variance import EXCEPTION_THRESHOLD
from plangap.sources.batches import KeyedTable
from plangap.sources.parquet import stream_table
from plangap.sources.pins import fingerprint, pin_parameters
from plangap.sources.workspace import run_concurrently, output_location, stage
from plangap.streaming.alerts import alert_log, open_alerts_table
from plangap.streaming.runner import FILES_PER_BATCH, run_stream

_CELL_KEY = ["area", "unit_id", "month"]
_PLAN_ROW_KEY = ["area", "budget_id"]
_VERSION_COLUMNS = ["revised_at", "revision_id"]
_REVISION_COLUMNS = (
    "revision_id, revised_at, budget_id, is_removed, unit_id, year, month, budget"
)
_REVISION_SCHEMA = (
    "area string, revision_id bigint, revised_at timestamp, budget_id bigint, is_removed boolean,"
    " unit_id bigint, year int, month int, budget decimal(18, 2)"
)
_CELL_SCHEMA = (
    "area string, unit_id bigint, month int, approved_budget decimal(28, 2), budget decimal(28, 2),"
    " actual decimal(28, 2), n_plan_rows bigint, n_lines bigint, is_reported boolean,"
    " variance_pct double, is_alert boolean"
)
_IS_VALID = f"""(budget_id IS NOT NULL AND (is_removed OR (
    unit_id IS NOT NULL AND year IS NOT NULL AND {IS_CALENDAR_MONTH} AND budget IS NOT NULL
))) IS TRUE"""


def revised_cells_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of cells with plan rows or lines. `is_reported` flags those in reports."""
    return KeyedTable(spark, f"{location}/cells", _CELL_SCHEMA, _CELL_KEY)


def latest_revisions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of the latest revision per revised plan row, including removals."""
    return KeyedTable(spark, f"{location}/revisions", _REVISION_SCHEMA, _PLAN_ROW_KEY)


def invalid_revisions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of quarantined revisions, deduplicated by `area` and `revision_id`."""
    return KeyedTable(
        spark, f"{location}/quarantine", _REVISION_SCHEMA, ["area", "revision_id"]
    )


def stream_plan_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PLAN_YEAR,
    threshold: float = EXCEPTION_THRESHOLD,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update cells and their alerts as actuals and plan revisions arrive.

    The latest valid revision of each plan row applies, regardless of out-of-order or duplicate
    delivery. A valid revision has a `budget_id` and either removes that row or provides its unit,
    year, month and amount. `approved_budget` retains the cell's budget before any revision.
    """
    location = output_location(spark, output_dir, f"plan_revisions/{year}")
    table_names = [
        "fact_sales",
        "actual_opex",
        *(area.revisions_table for area in AREAS),
    ]
    streams = {
        name: stream_table(spark, data_dir, name, files_per_batch)
        for name in table_names
    }
    books = Model(spark, data_dir, **streams).books(year)

    def union_areas(attr: str, *exprs: str) -> DataFrame:
        return union_variances(
            {b.area.name: getattr(b, attr).selectExpr(*exprs) for b in books}
        )

    units = union_areas("units", "unit_id", "true AS is_known")
    approved = stage(union_areas("plan", "*"))
    pin_parameters(
        spark, location, plan=fingerprint(approved), threshold=float(threshold)
    )
    tables = _RevisionTables(location, approved, units, year, threshold)

    lines = union_areas("actuals", "unit_id", "month", "actual")
    inputs = union_by_name(
        [lines, union_areas("revisions", f"struct({_REVISION_COLUMNS}) AS revision")]
    )
    run_stream(inputs, location, tables.take_in, poll_seconds)
    if tables.cells.last_batch is None:
        tables.take_in(spark.createDataFrame([], inputs.schema), 0)
    return (
        tables.cells.read()
        .filter("is_reported")
        .drop("n_plan_rows", "n_lines", "is_reported")
    )


class _RevisionTables:
    """Holds the stream's output tables and applies micro-batches to them."""

    def __init__(
        self,
        location: str,
        approved: DataFrame,
        units: DataFrame,
        year: int,
        threshold: float,
    ):
        self._spark = spark = approved.sparkSession
        self._approved = approved
        self._units = units
        self._year = year
        self._threshold = threshold
        self.cells = revised_cells_table(spark, location)
        self._deciding = latest_revisions_table(spark, location)
        self._invalid = invalid_revisions_table(spark, location)
        self._alerts = open_alerts_table(spark, location)
        self._log = alert_log(spark, location)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to all tables.

        Each table is written only after the tables whose changes are derived from it. If a run
        fails partway, the retry therefore computes the remaining writes from the same prior state.
        """
        if self._deciding.has_batch(batch_id):
            return
        agg_cols = sum_lines("actual").alias("actual"), F.expr(
            "count(actual) AS n_lines"
        )
        aggregated = stage(batch_df.groupBy(*_CELL_KEY, "revision").agg(*agg_cols))
        revisions = aggregated.filter("revision IS NOT NULL").select(
            "area", "revision.*"
        )
        replacements = stage(self._replacements(revisions.filter(_IS_VALID)))
        deltas = [
            aggregated.filter("revision IS NULL"),
            self._budget_changes(replacements),
        ]
        cells = stage(self._changed_cells(union_by_name(deltas)))

        alerts = cells.filter("is_alert OR was_alert").selectExpr(
            *_CELL_KEY,
            "budget",
            "actual",
            "variance_pct",
            "is_alert AS is_open",
            "was_alert",
        )
        events = alerts.filter("is_open != was_alert").selectExpr(
            "* EXCEPT (is_open, was_alert)", "if(is_open, 'raised', 'cleared') AS event"
        )
        outputs = {
            self._invalid: revisions.filter(f"NOT {_IS_VALID}"),
            self._alerts: alerts.drop("was_alert"),
            self._log: events,
        }
        run_concurrently(
            self._spark, lambda table: table.apply(outputs[table], batch_id), outputs
        )
        self.cells.apply(cells.drop("was_alert"), batch_id)
        self._deciding.apply(replacements.drop("replaced"), batch_id)

    def _replacements(self, revisions: DataFrame) -> DataFrame:
        """Return each plan row's latest revision if it is newer than the current version.

        The superseded version is included in the `replaced` column.
        """
        incoming = latest_per_key(revisions, _PLAN_ROW_KEY, _VERSION_COLUMNS)
        approved = self._approved.join(revisions, _PLAN_ROW_KEY, "left_semi")
        # Approved rows have a null `revised_at`, which sorts before any timestamp.
        versions = union_by_name([self._deciding.look_up(revisions), approved])
        current = latest_per_key(versions, _PLAN_ROW_KEY, _VERSION_COLUMNS)
        current = current.selectExpr(
            *_PLAN_ROW_KEY, f"struct({_REVISION_COLUMNS}) AS replaced"
        )
        return incoming.join(current, _PLAN_ROW_KEY, "left").filter(
            "(revised_at, revision_id) > (replaced.revised_at, replaced.revision_id)"
        )

    def _budget_changes(self, replacements: DataFrame) -> DataFrame:
        """Return signed budget deltas for plan rows added to or removed from a cell.

        The first batch also includes the approved plan.
        """
        delta_dfs = [
            replacements.selectExpr("* EXCEPT (replaced)", "1 AS n_plan_rows"),
            replacements.selectExpr("area", "replaced.*", "-1 AS n_plan_rows"),
        ]
        if self.cells.last_batch is None:
            initial_exprs = "1 AS n_plan_rows", "budget AS approved_budget"
            delta_dfs.append(self._approved.selectExpr("*", *initial_exprs))
        deltas = union_by_name(delta_dfs).filter(
            f"is_removed IS NOT TRUE AND year = {self._year}"
        )
        return deltas.withColumn("budget", F.expr("n_plan_rows * budget"))

    def _changed_cells(self, deltas: DataFrame) -> DataFrame:
        """Return the affected cells with `deltas` applied and their prior state in `was_alert`."""
        is_reported = (
            f"(is_known AND n_plan_rows > 0 AND ({IS_REVENUE} OR n_lines > 0)) IS TRUE"
        )
        return (
            union_by_name([self.cells.look_up(deltas), deltas])
            .groupBy(_CELL_KEY)
            .agg(
                sum_lines("approved_budget").alias("approved_budget"),
                *(total(amount).alias(amount) for amount in ("budget", "actual")),
                *(
                    F.expr(f"zeroifnull(sum({n})) AS {n}")
                    for n in ("n_plan_rows", "n_lines")
                ),
                F.expr("bool_or(is_alert) IS TRUE AS was_alert"),
            )
            .join(self._units, ["area", "unit_id"], "left")
            .withColumns(
                {"is_reported": F.expr(is_reported), "variance_pct": variance_pct()}
            )
            .withColumn("is_alert", F.col("is_reported") & is_beyond(self._threshold))
            .drop("is_known")
        )
