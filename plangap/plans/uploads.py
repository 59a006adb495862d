"""Ingestion of CSV uploads containing budget owners' changes to the OpEx plan.

Parsing is strict: values are never rounded or inferred. Invalid lines are quarantined with their
file name and line number instead of failing the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.model import Model, Source, open_model
from plangap.operators.align import union_by_name
from plangap.operators.merge import apply_changes, merge_changes
from plangap.operators.ranking import latest_per_key
from plangap.sources.schemas import SCHEMAS
from plangap.sources.versions import publishing
from plangap.sources.workspace import stage, write_tables

# Validation regex for each field, in CSV column order.
FIELD_PATTERNS = {
    "budget_id": r"[0-9]{1,18}",
    "department_id": r"[0-9]{1,18}",
    "year": r"[0-9]{4}",
    "month": r"(?:0?[1-9]|1[0-2])",
    "budgeted_amount": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}

# A field may be quoted, and may be padded outside its quotes with spaces and carriage returns.
_FIELDS = (
    rf'[ \r]*(?:{pattern}|"{pattern}")[ \r]*' for pattern in FIELD_PATTERNS.values()
)
_VALID_LINE = rf"\A{','.join(_FIELDS)}\z"
_QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "raw_line")


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """Drop header lines and add `is_valid` and the typed plan columns (null for invalid lines)."""
    lines = uploads.filter("line_no != 1").withColumn(
        "is_valid", F.col("raw_line").rlike(_VALID_LINE).eqNullSafe(True)
    )
    fields = F.when(
        F.col("is_valid"), F.split(F.translate("raw_line", ' \r"', ""), ",")
    )
    typed_columns = {
        name: F.expr(f"fields[{index}]").cast(SCHEMAS["budget_opex"][name].dataType)
        for index, name in enumerate(FIELD_PATTERNS)
    }
    return lines.withColumn("fields", fields).withColumns(typed_columns).drop("fields")


def latest_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each `budget_id`."""
    valid_lines = lines.filter("is_valid").select(
        "received_at", "line_id", *FIELD_PATTERNS
    )
    return latest_per_key(valid_lines, ["budget_id"], ["received_at", "line_id"])


def with_uploads_applied(model: Model) -> Model:
    """Return a copy of the model with its uploads upserted into the OpEx plan."""
    plan = model.table("budget_opex").select(*FIELD_PATTERNS)
    changes = stage(
        latest_valid_lines(parse_upload_lines(model.table("budget_uploads")))
    )
    return model.replacing(budget_opex=apply_changes(plan, changes, "budget_id"))


def type_budget_uploads(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid upload lines to a typed table and quarantine invalid lines."""
    lines = parse_upload_lines(open_model(spark, source).table("budget_uploads"))
    with publishing(spark, output_dir, "typed_uploads") as version_dir:
        valid_lines, invalid_lines = write_tables(
            version_dir,
            plan_lines=lines.filter("is_valid").select("line_id", *FIELD_PATTERNS),
            quarantine=_select_invalid_lines(lines),
        )
    return union_by_name(
        [
            valid_lines.selectExpr("line_id", "true AS is_valid", *FIELD_PATTERNS),
            invalid_lines.selectExpr("line_id", "false AS is_valid"),
        ]
    )


def merge_budget_uploads(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into the OpEx plan, publish it and return each row with its merge status.

    Lines are deduplicated by `budget_id`, keeping the most recently received. The merged plan
    records each row's origin and previous amount, and is published with the quarantined lines.
    """
    model = open_model(spark, source)
    plan = model.table("budget_opex").select(*FIELD_PATTERNS)
    lines = parse_upload_lines(model.table("budget_uploads"))
    is_unchanged = " AND ".join(
        f"{name} <=> previous.{name}" for name in plan.drop("budget_id").columns
    )
    merged = merge_changes(plan, latest_valid_lines(lines), "budget_id").selectExpr(
        *FIELD_PATTERNS,
        "previous.budgeted_amount AS previous_amount",
        f"if({is_unchanged}, 'kept', origin) AS origin",
    )
    with publishing(spark, output_dir, "merged_opex_plan") as version_dir:
        published, _ = write_tables(
            version_dir, budget_opex=merged, quarantine=_select_invalid_lines(lines)
        )
    return published


def _select_invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("NOT is_valid").select(*_QUARANTINE_COLUMNS)
