"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
FACTOR = DecimalType(8, 4)


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _revision_schema(unit_id_col: str, amount_col: str) -> StructType:
    base_schema = columns(
        revision_id=ID, revised_at=TIMESTAMP, budget_id=ID, is_removed=BOOLEAN
    )
    return (
        base_schema.add(unit_id_col, ID)
        .add("year", INT)
        .add("month", INT)
        .add(amount_col, MONEY)
    )


SCHEMAS = {
    "fact_sales": columns(
        transaction_id=ID,
        date_key=INT,
        product_id=ID,
        region_id=ID,
        channel_id=ID,
        customer_id=ID,
        quantity=INT,
        unit_price=MONEY,
        unit_cost=MONEY,
        gross_revenue=MONEY,
        discount_amt=MONEY,
        net_revenue=MONEY,
        total_cost=MONEY,
        gross_profit=MONEY,
        posted_at=TIMESTAMP,
    ),
    "budget_revenue": columns(
        budget_id=ID, region_id=ID, year=INT, month=INT, budgeted_revenue=MONEY
    ),
    "budget_opex": columns(
        budget_id=ID, department_id=ID, year=INT, month=INT, budgeted_amount=MONEY
    ),
    "actual_opex": columns(
        actual_id=ID,
        department_id=ID,
        year=INT,
        month=INT,
        actual_amount=MONEY,
        posted_at=TIMESTAMP,
        memo=STRING,
    ),
    "dim_region": columns(region_id=ID, region_name=STRING, country=STRING),
    "dim_department": columns(
        department_id=ID, department_name=STRING, cost_center=STRING, parent_id=ID
    ),
    "dim_customer": columns(
        customer_id=ID, customer_name=STRING, segment=STRING, region_id=ID
    ),
    "dim_product": columns(
        product_id=ID,
        product_name=STRING,
        category=STRING,
        unit_cost=MONEY,
        unit_price=MONEY,
    ),
    "sales_feed": columns(
        event_id=ID,
        sent_at=TIMESTAMP,
        transaction_id=ID,
        is_void=BOOLEAN,
        year=INT,
        month=INT,
        day_of_month=INT,
        product_id=ID,
        region_id=ID,
        channel_id=ID,
        customer_id=ID,
        quantity=INT,
        discount_rate=DecimalType(6, 3),
        note=STRING,
    ),
    "opex_assumptions": columns(
        assumption_id=ID,
        department_id=ID,
        year=INT,
        base_amount=MONEY,
        monthly_slope=MONEY,
        step_amount=MONEY,
        step_month=INT,
        scenarios=ArrayType(
            columns(
                scenario=STRING,
                first_month=INT,
                last_month=INT,
                factor=FACTOR,
                drift=FACTOR,
            )
        ),
    ),
    "region_weights": columns(region_id=ID, year=INT, weight=INT),
    "budget_uploads": columns(
        line_id=ID,
        file_name=STRING,
        line_no=INT,
        received_at=TIMESTAMP,
        raw_line=STRING,
    ),
    "revenue_revisions": _revision_schema("region_id", "budgeted_revenue"),
    "opex_revisions": _revision_schema("department_id", "budgeted_amount"),
}

# Extra columns that loads and merges add when writing a table.
STORAGE_COLUMNS = {
    "fact_sales": ("year", "origin"),
    "budget_opex": ("previous_amount", "origin"),
}

FACT_COLUMNS = SCHEMAS["fact_sales"].fieldNames()

# The star schema: fact and plan tables, mapped to the amount column reports use, and dimensions.
AMOUNT_COLUMNS = {
    "fact_sales": "net_revenue",
    "budget_revenue": "budgeted_revenue",
    "budget_opex": "budgeted_amount",
    "actual_opex": "actual_amount",
}
DIMENSIONS = ("dim_region", "dim_department", "dim_customer", "dim_product")
STAR_TABLES = (*AMOUNT_COLUMNS, *DIMENSIONS)
