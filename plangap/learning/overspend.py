"""Predict at mid-year which departments will end the year over budget."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.areas import OPEX
from plangap.functions.money import total
from plangap.functions.variance import is_above
from plangap.model import PLAN_YEAR, Book, Source, open_model
from plangap.sources.workspace import checkpoint_reliably

FEATURES = ("gap_so_far", "typical_variance", "trend", "unplanned_months")

_REGULARISATION = 0.01


def build_mid_year_features(opex: Book, through_month: int) -> DataFrame:
    """Build features per department and year with a positive budget and spend by `through_month`.

    `is_overspent` is the year-end label. The features use only the plan and year-to-date spend:
    overspend as a fraction of the annual budget, the median monthly variance, the variance trend,
    and the number of remaining months with no budget. Ratios are clipped because an outlier such
    as a tenfold entry error is no more predictive than a large overspend.
    """
    ytd_filter = f"month BETWEEN 1 AND {through_month}"
    cells = opex.all_cells().selectExpr(
        "*",
        f"if({ytd_filter}, actual, NULL) AS spent",
        f"if(budget > 0 AND spent IS NOT NULL, {_clip_sql('double(spent) / budget - 1', 0.3)}, NULL)"
        " AS variance",
    )
    annual_stats = cells.groupBy("unit_id", "year").agg(
        total("budget").alias("budget"),
        total("actual").alias("actual"),
        total("coalesce(spent, 0) - coalesce(budget, 0)", ytd_filter).alias("gap"),
        F.expr("count(spent) AS n_months"),
        F.expr("coalesce(median(variance), 0) AS typical_variance"),
        F.expr(
            f"{_clip_sql('round(coalesce(regr_slope(variance, month), 0), 9)', 0.03)} AS trend"
        ),
        F.expr(
            f"{12 - through_month} - count_if(budget > 0 AND month BETWEEN {through_month + 1}"
            " AND 12) AS unplanned_months"
        ),
    )
    return opex.labelled(annual_stats.filter("budget > 0 AND n_months > 0")).select(
        "unit_id",
        "year",
        is_above(OPEX.tolerance).alias("is_overspent"),
        F.expr(f"{_clip_sql('double(gap) / budget', 0.15)} AS gap_so_far"),
        *FEATURES[1:],
    )


def fit_probability(samples: DataFrame) -> Column:
    """Fit a logistic regression and return the overspend probability as a column expression.

    Falls back to the Laplace-smoothed base rate if `samples` does not contain both classes.
    """
    n_samples, n_overspent = samples.selectExpr(
        "count(*)", "count_if(is_overspent)"
    ).first()
    if n_overspent in (0, n_samples):
        return F.lit((n_overspent + 1) / (n_samples + 2))
    training = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(samples.withColumn("label", F.expr("double(is_overspent)")))
    model = LogisticRegression(regParam=_REGULARISATION).fit(training)
    # Round the coefficients because their last digits depend on task completion order.
    terms = (
        f"{weight:.5f}D * {name}" for weight, name in zip(model.coefficients, FEATURES)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.5f}D + {' + '.join(terms)})))")


def predict_year_end_overspend(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    through_month: int = 6,
) -> DataFrame:
    """Predict each department's probability of ending the year more than 5% over budget.

    The model is trained on the prior year. The true label is included so that predictions can be
    evaluated after year end.
    """
    samples = checkpoint_reliably(
        build_mid_year_features(
            open_model(spark, source).opex(year - 1, year), through_month
        )
    )
    probability = fit_probability(samples.filter(f"year < {year}"))
    return samples.filter(f"year = {year}").select(
        F.expr("unit_id AS department_id"),
        probability.alias("probability"),
        "is_overspent",
    )


def _clip_sql(expr: str, limit: float) -> str:
    return f"greatest(-{limit}D, least({limit}D, {expr}))"
