"""Formatting of amounts and percentages for report text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORMATS = {
    "": "string({0})",
    "count": "format_number({0}, 0)",
    "dollars": "'$' || format_number(round(abs({0})), 0)",
    "points": "format_number(round({0}, 1) + 0, 1)",
    "pct": "format_number(round({0}, 1) + 0, 1) || '%'",
    "change": "if(round({0}, 1) < 0, '-', '+') || format_number(round(abs({0}), 1), 1) || '%'",
}


def format_template(template: str) -> Column:
    """Render a template such as "{unit} is {variance:dollars} short" from a row's columns.

    Format specs are `count`, `dollars` (unsigned), `points`, `pct` and `change` (a signed `pct`).
    The result is null if any referenced value is null, so `concat_ws` skips incomplete phrases.
    """
    parts = []
    for literal_text, field_name, format_spec, _ in Formatter().parse(template):
        parts.append("'" + literal_text.replace("\\", "\\\\").replace("'", "\\'") + "'")
        if field_name:
            parts.append(_FORMATS[format_spec].format(field_name))
    return F.expr(f"concat({', '.join(parts)})")
