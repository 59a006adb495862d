"""Read and write RFC 4180 CSV with a header row, compatible with spreadsheets and BI tools.

Nulls are written as empty fields and empty strings as `""`. Quotes, commas, line breaks,
backslashes and leading or trailing whitespace all round-trip unchanged.
"""

import csv
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to limit the work per read task.
_RECORDS_PER_FILE = 1_000_000


def write_report_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write CSV files to a new directory. Reading them in filename order preserves row order."""
    ordered_df = df.orderBy(*order_by) if order_by else df
    writer = ordered_df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.csv(path, lineSep="\n")


def read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column names and line separator of the CSV header."""
    first_row = spark.read.text(path, lineSep="\n").first()
    header = first_row.value.removeprefix("\ufeff") if first_row else ""
    return next(csv.reader([header])), "\r\n" if header.endswith("\r") else "\n"


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    required: Sequence[str] = (),
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV files with an explicit schema.

    The read fails if the header does not match the schema, a record is malformed, or a
    `required` column contains a null.
    """
    # Spark reads any value equal to `nullValue` as null, even if quoted. A random sentinel
    # ensures that only empty, unquoted fields become null.
    reader = spark.read.schema(schema).options(**_DIALECT, nullValue=uuid4().hex)
    df = reader.csv(
        path, lineSep=line_end, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"a CSV record has no {name}"))
            for name in required
        }
    )


def export_csv(df: DataFrame, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to CSV and read it back as a consumer would."""
    write_report_csv(df, path)
    return read_typed_csv(df.sparkSession, path, df.schema, required)
