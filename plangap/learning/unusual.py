"""Rank ledger lines by how anomalous they are for their department.

Each feature of a line gets a surprisal, roughly the natural logarithm of how many times rarer its
value is than a typical one. The anomaly score is their sum. Each line is compared with the other
lines in its department (leave-one-out), and departments with few lines are smoothed toward
company-wide frequencies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.controls.ledger import CLOSING_DAY
from plangap.functions.money import sum_lines
from plangap.functions.periods import utc_date
from plangap.model import Source, open_model
from plangap.operators.align import align, union_by_name
from plangap.operators.lookup import skew_aware_join
from plangap.operators.running import running_totals
from plangap.sources.workspace import run_concurrently, stage

REASONS = {
    "size_surprise": "far larger than the department usually posts",
    "budget_surprise": "takes its month far over budget",
    "timing_surprise": "posted at an unusual time",
    "wording_surprise": "unusual memo",
}

_CELL_KEY = ["department_id", "year", "month"]
_CATEGORICAL_FEATURES = ("timing", "wording")

# A late posting or a new memo is weaker evidence than an anomalous amount, so it is down-weighted.
_CATEGORICAL_WEIGHT = 0.5

# Typical relative deviation of monthly spend from budget, including seasonal peaks.
_MONTHLY_SPREAD = 0.15

# Weight of the company-wide prior, as a pseudo-count of department lines.
_PRIOR_LINES = 20

# Surprisal up to this far above average is considered normal.
_BASELINE_SURPRISAL = 2


def extract_line_features(ledger: DataFrame) -> DataFrame:
    """Extract the `amount`, `size`, `timing` and `wording` features of each ledger line.

    `size` is the cube root of the absolute amount, which makes skewed amounts roughly normal.
    `timing` is the number of monthly closes missed, or -1 if posted before the line's month began.
    `wording` is a hash of the full memo, ignoring case, whitespace and digits.
    """
    month_lag = (
        "(year(posted_on) - bigint(year)) * 12 + month(posted_on) - least(month, 12)"
    )
    closes_missed = f"greatest({month_lag} - int(day(posted_on) < {CLOSING_DAY}), 0)"
    return ledger.withColumn("posted_on", utc_date("posted_at")).selectExpr(
        "actual_id",
        *_CELL_KEY,
        "actual_amount AS amount",
        "cbrt(abs(actual_amount)) AS size",
        f"if({month_lag} < 0, -1, {closes_missed}) AS timing",
        r"xxhash64(regexp_replace(lower(coalesce(memo, '')), r'[\s0-9]+', '')) AS wording",
    )


def compute_department_stats(lines: DataFrame) -> DataFrame:
    """Compute the line count and the sum and sum of squares of `size` per department."""
    return lines.groupBy("department_id").agg(
        F.expr("count(*) AS n_lines"),
        sum_lines("size").cast("double").alias("size_sum"),
        sum_lines("size * size").cast("double").alias("size_squares"),
    )


def overruns(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the cells whose spend exceeds a positive `budget`, with the `overrun` in dollars."""
    budgets = plan.withColumnRenamed("budgeted_amount", "budget")
    cells = align(budgets, lines.withColumnRenamed("amount", "actual"), _CELL_KEY)
    overspent = cells.filter("budget > 0 AND actual > budget")
    return overspent.selectExpr(*_CELL_KEY, "budget", "actual - budget AS overrun")


def count_feature_values(lines: DataFrame) -> DataFrame:
    """Count lines (`n`) by department, categorical feature (`habit`) and `value`."""
    unpivoted = lines.unpivot(
        "department_id", list(_CATEGORICAL_FEATURES), "habit", "value"
    )
    return unpivoted.groupBy("department_id", "habit", "value").agg(
        F.expr("count(*) AS n")
    )


def find_rare_feature_values(counts: DataFrame, dept_stats: DataFrame) -> DataFrame:
    """Return feature values rare in both a department and the company, with their surprisal."""
    n_company_lines = dept_stats.agg(F.sum("n_lines")).scalar()
    priors = counts.groupBy("habit", "value").agg(F.sum("n").alias("n_anywhere"))
    priors = stage(priors.withColumn("share", F.col("n_anywhere") / n_company_lines))
    feature_entropy = priors.groupBy("habit").agg(
        F.expr("-sum(share * ln(share)) AS entropy")
    )
    smoothed_share = (
        f"(n - 1 + {_PRIOR_LINES} * share) / (n_lines - 1 + {_PRIOR_LINES})"
    )
    excess_surprisal = f"-ln(greatest({smoothed_share}, share / 2)) - entropy"
    surprisal = f"{_CATEGORICAL_WEIGHT} * ({excess_surprisal} - {_BASELINE_SURPRISAL})"
    # Both join keys can be skewed: nearly all departments share the most common values, and one
    # department may account for most memos.
    counts_with_priors = skew_aware_join(
        counts, priors, ["habit", "value"], "department_id"
    )
    return (
        skew_aware_join(
            counts_with_priors, dept_stats, ["department_id"], "value", origin=counts
        )
        .join(F.broadcast(feature_entropy), "habit")
        .selectExpr("department_id", "habit", "value", f"{surprisal} AS surprise")
        .filter("surprise > 0")
    )


def score_lines(ledger: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each line's `actual_id`, `usual_amount`, four surprisals and their sum, `score`.

    Lines are shuffled at most twice because they are joined to only two tables: the profiles (one
    row per department) and the rare memo hashes (any number of rows per department).
    """
    lines = stage(extract_line_features(ledger))
    summaries = (
        compute_department_stats(lines),
        count_feature_values(lines),
        overruns(lines, plan),
    )
    dept_stats, counts, overspent = run_concurrently(
        ledger.sparkSession, stage, summaries
    )
    rare = stage(find_rare_feature_values(counts, dept_stats))
    profiles = stage(
        _build_department_profiles(
            dept_stats, overspent, rare.filter("habit = 'timing'")
        )
    )
    rare_memos = rare.filter("habit = 'wording'").selectExpr(
        "department_id", "value AS wording", "surprise AS wording_surprise"
    )
    enriched = skew_aware_join(
        lines, profiles, ["department_id"], "actual_id"
    ).selectExpr(
        "* EXCEPT (overruns, timings)",
        "overruns[struct(year, month)].budget AS budget",
        "overruns[struct(year, month)].overrun AS overrun",
        "timings[timing] AS timing_surprise",
    )
    scored = _add_amount_surprisals(enriched)
    join_keys = ["department_id", "wording"]
    scored = skew_aware_join(
        scored, rare_memos, join_keys, "actual_id", "left", origin=lines
    )
    score = " + ".join(f"coalesce({column}, 0)" for column in REASONS)
    return scored.selectExpr(
        "actual_id", "usual_amount", *REASONS, f"round({score}, 6) AS score"
    )


def unusual_ledger_lines(
    spark: SparkSession, source: Source, *, min_score: float = 1.0
) -> DataFrame:
    """Return anomalous ledger lines by descending score, with the reasons each was flagged.

    `usual_amount` is the typical amount of the department's other lines. Every line is scored,
    so `min_score=0` returns the full ranking.
    """
    model = open_model(spark, source)
    ledger = model.table("actual_opex")
    reasons = ", ".join(
        f"if({column} > least(score / 5, 1), '{text}', NULL)"
        for column, text in REASONS.items()
    )
    anomalies = (
        score_lines(ledger, model.table("budget_opex"))
        .filter(f"score >= {min_score}")
        .selectExpr(
            "actual_id",
            "usual_amount",
            "score",
            f"concat_ws('; ', {reasons}) AS reasons",
        )
    )
    flagged_lines = ledger.join(stage(anomalies), "actual_id")
    ranked = running_totals(
        flagged_lines, [F.desc("score"), "actual_id"], {"position": "1"}
    )
    return ranked.selectExpr("position", *flagged_lines.columns).orderBy("position")


def _build_department_profiles(
    dept_stats: DataFrame, overspent: DataFrame, timings: DataFrame
) -> DataFrame:
    """Combine each department's statistics with maps of `overruns` by period and rare `timings`."""
    parts = [
        dept_stats.selectExpr(
            "department_id", "struct(n_lines, size_sum, size_squares) AS norms"
        ),
        overspent.selectExpr(
            "department_id", "((year, month), (budget, overrun)) AS overrun"
        ),
        timings.selectExpr("department_id", "(value, surprise) AS timing"),
    ]
    by_department = union_by_name(parts).groupBy("department_id")
    return by_department.agg(
        F.expr("max(norms) AS norms"),
        F.expr("map_from_entries(collect_list(overrun)) AS overruns"),
        F.expr("map_from_entries(collect_list(timing)) AS timings"),
    ).select("department_id", "norms.*", "overruns", "timings")


def _add_amount_surprisals(lines: DataFrame) -> DataFrame:
    """Add surprisals for each line's size and its marginal contribution to the monthly overrun."""
    # The second term stops a small, low-variance sample from making other lines look extreme.
    stddev = "sqrt(greatest(variance, 0) + usual * usual / (2 * n_lines))"
    with_line, without_line = (
        _tail_surprisal_sql(
            f"double(greatest({overrun}, 0)) / ({_MONTHLY_SPREAD} * budget)"
        )
        for overrun in ("overrun", "overrun - amount")
    )
    return lines.selectExpr(
        "*",
        "try_divide(size_sum - size, n_lines - 1) AS usual",
        "try_divide(size_squares - size * size, n_lines - 1) - usual * usual AS variance",
        f"greatest(try_divide(size - usual, {stddev}), 0) AS z",
        "CAST(pow(usual, 3) AS decimal(28, 2)) AS usual_amount",
        f"greatest({_tail_surprisal_sql('z')} - {_BASELINE_SURPRISAL}, 0) AS size_surprise",
        f"greatest({with_line} - {without_line} - {_BASELINE_SURPRISAL}, 0) AS budget_surprise",
    )


def _tail_surprisal_sql(z_score: str) -> str:
    """Return SQL for a z-score's surprisal under a t-distribution with four degrees of freedom."""
    return f"2.5 * ln(1 + pow({z_score}, 2) / 4)"
