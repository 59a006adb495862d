"""Heatmap scales. Heat ranges from -1 (worst, red) through 0 (yellow) to 1 (best, green)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.functions.money import rounded_ratio
from plangap.functions.variance import Threshold

# The dashboard's colour stops as (red, green, blue).
WORST_COLOUR = (248, 105, 107)
NEUTRAL_COLOUR = (255, 235, 132)
BEST_COLOUR = (99, 190, 123)


def fixed_scale(span: Threshold, polarity: int | str) -> dict[str, Column]:
    """Return `heat`, `red`, `green` and `blue` columns for a scale saturating at `span` percent.

    Heat is kept as a separate numerator and denominator, so each channel is rounded from its
    exact value. All four columns are null for a zero budget.
    """
    limit = f"({span}) * abs(budget)"
    signed_variance = f"({polarity}) * if(budget < 0, -100, 100) * (actual - budget)"
    clamped_variance = f"greatest(-{limit}, least({limit}, {signed_variance}))"
    columns = {
        "heat": F.expr(f"try_divide(double({clamped_variance}), double({limit}))")
    }
    stops = zip(("red", "green", "blue"), WORST_COLOUR, NEUTRAL_COLOUR, BEST_COLOUR)
    for channel, worst, neutral, best in stops:
        slope = f"if({signed_variance} < 0, {neutral - worst}, {best - neutral})"
        intensity = rounded_ratio(
            f"{neutral} * {limit} + {slope} * {clamped_variance}", limit, 0
        )
        columns[channel] = intensity.cast("int")
    return columns


def relative_scale(
    value: str, low: str, mid: str, high: str, polarity: int | str
) -> Column:
    """Compute heat by linear interpolation from `low` to `mid` and from `mid` to `high`."""
    offset = f"({polarity}) * ({value} - {mid})"
    return F.expr(
        f"CASE WHEN {value} > {mid} THEN {offset} / ({high} - {mid})"
        f" WHEN {value} < {mid} THEN {offset} / ({mid} - {low})"
        f" WHEN {value} = {mid} THEN 0 END"
    )
