"""Calendar arithmetic that is independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTHS = range(1, 13)

# Plans and ledgers may also use month numbers such as 13, for year-end adjustments.
IS_CALENDAR_MONTH = "month BETWEEN 1 AND 12"


def explode_months() -> Column:
    """Generate twelve rows, with `month` values from 1 to 12."""
    return F.expr("explode(sequence(1, 12)) AS month")


def month_name(month: str = "month") -> Column:
    """Return the English month name, or a label such as 'period 13' for adjustment periods."""
    cases = " ".join(
        f"WHEN {number} THEN '{name}'" for number, name in zip(MONTHS, MONTH_NAMES)
    )
    return F.expr(f"CASE {month} {cases} ELSE concat('period ', {month}) END")


def days_in_month(year: str = "year", month: str = "month") -> Column:
    """Return the number of days in a calendar month."""
    return F.expr(_month_length(year, month))


def is_valid_date(year: str, month: str, day: str) -> Column:
    """Check whether year, month and day form a valid date; false if any of them is null.

    Uses integer comparisons to avoid date parsing and parse exceptions in the fact table scan.
    """
    return F.expr(
        f"({year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12"
        f" AND {day} BETWEEN 1 AND {_month_length(year, month)}) IS TRUE"
    )


def date_key(year: str, month: str, day: str) -> Column:
    """Return the integer YYYYMMDD date key, or null for an invalid date."""
    return F.when(
        is_valid_date(year, month, day),
        F.expr(f"{year} * 10000 + {month} * 100 + {day}"),
    )


def date_key_parts(key: str = "date_key") -> dict[str, Column]:
    """Split a YYYYMMDD key into `year`, `month` and `day` columns without validating the date."""
    return {
        "year": F.expr(f"int({key} div 10000)"),
        "month": F.expr(f"int({key} div 100 % 100)"),
        "day": F.expr(f"{key} % 100"),
    }


def utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def _month_length(year: str, month: str) -> str:
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    return (
        f"CASE WHEN {month} = 2 THEN if({is_leap}, 29, 28)"
        f" WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    )
