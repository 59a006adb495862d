"""Helpers for building small input tables for tests. All rows are synthetic."""

import csv
import os
import time
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plangap.sources.schemas import SCHEMAS

_ids = count(1)


def money(amount) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def add_file(data_dir: str | Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table, filling missing columns with null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    file_index = len(list(table_dir.iterdir()))
    # Streaming sources must see only complete files, and read them in modification time order.
    temp_path = table_dir / ".arriving"
    pq.write_table(arrow_table, temp_path)
    os.utime(temp_path, (time.time(), time.time() + file_index))
    temp_path.rename(table_dir / f"part-{file_index:05d}.parquet")


def write_model(data_dir: str | Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables, create all other tables empty, and return the directory."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_cells(data_dir, revenue_cells, cost_cells, year: int = 2025) -> str:
    """Write five regions, five departments and the given (unit, month, budgets, actuals) cells."""
    return write_model(
        data_dir,
        dim_region=[region(unit_id) for unit_id in range(1, 6)],
        dim_department=[department(unit_id) for unit_id in range(1, 6)],
        budget_revenue=[
            revenue_plan(u, m, x, year) for u, m, xs, _ in revenue_cells for x in xs
        ],
        fact_sales=[
            sale(u, year * 10000 + m * 100 + 1, x)
            for u, m, _, xs in revenue_cells
            for x in xs
        ],
        budget_opex=[
            cost_plan(u, m, x, year) for u, m, xs, _ in cost_cells for x in xs
        ],
        actual_opex=[expense(u, m, x, year) for u, m, _, xs in cost_cells for x in xs],
    )


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_csv_records(csv_dir: str | Path) -> list[dict]:
    """Read the records of a directory's CSV files in file name order, independently of Spark."""
    records = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def sale(region_id: int, date_key: int, amount, **others) -> dict:
    return {
        "transaction_id": next(_ids),
        "date_key": date_key,
        "product_id": 1,
        "region_id": region_id,
        "channel_id": 1,
        "customer_id": 1,
        "quantity": 1,
        "unit_price": money(amount),
        "unit_cost": money(0),
        "gross_revenue": money(amount),
        "discount_amt": money(0),
        "net_revenue": money(amount),
        "total_cost": money(0),
        "gross_profit": money(amount),
        "posted_at": utc(2025, 1, 1),
        **others,
    }


def revenue_plan(region_id: int, month: int, amount, year: int = 2025) -> dict:
    return {
        "budget_id": next(_ids),
        "region_id": region_id,
        "year": year,
        "month": month,
        "budgeted_revenue": money(amount),
    }


def cost_plan(
    department_id: int, month: int, amount, year: int = 2025, **others
) -> dict:
    return {
        "budget_id": next(_ids),
        "department_id": department_id,
        "year": year,
        "month": month,
        "budgeted_amount": money(amount),
        **others,
    }


def expense(department_id: int, month: int, amount, year: int = 2025, **others) -> dict:
    return {
        "actual_id": next(_ids),
        "department_id": department_id,
        "year": year,
        "month": month,
        "actual_amount": money(amount),
        "posted_at": utc(year, min(max(month, 1), 12), 15),
        **others,
    }


def region(
    region_id: int, name: str | None = None, country: str | None = "Arland"
) -> dict:
    name = f"Region {region_id}" if name is None else name
    return {"region_id": region_id, "region_name": name, "country": country}


def department(department_id: int, name: str | None = None, **others) -> dict:
    name = f"Department {department_id}" if name is None else name
    return {"department_id": department_id, "department_name": name, **others}


def product(product_id: int, price, cost, category: str | None = "Tools") -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": category,
        "unit_price": money(price),
        "unit_cost": money(cost),
    }


def event(
    event_id: int, transaction_id: int | None, sent_at: datetime, **others
) -> dict:
    return {
        "event_id": event_id,
        "sent_at": sent_at,
        "transaction_id": transaction_id,
        "is_void": False,
        "year": 2025,
        "month": 3,
        "day_of_month": 4,
        "product_id": 1,
        "region_id": 1,
        "quantity": 1,
        **others,
    }


def upload(raw_line: str | None, line_no: int = 2, **others) -> dict:
    return {
        "line_id": next(_ids),
        "file_name": "plan.csv",
        "line_no": line_no,
        "received_at": utc(2025, 1, 1),
        "raw_line": raw_line,
        **others,
    }


def revision(row: Mapping, day: int, **others) -> dict:
    """Build a change event that sets a budget row to these values on the given day of June 2025."""
    return {**row, "revision_id": next(_ids), "revised_at": utc(2025, 6, day), **others}
