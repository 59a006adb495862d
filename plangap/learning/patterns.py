"""Cluster departments by their monthly cost variance profiles using k-means.

Initial centroids are sampled from all departments using a hash of the id as the random number, and
sums use decimal arithmetic. Neither depends on row order or partitioning, so assignments are
reproducible across Spark clusters.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions.periods import IS_CALENDAR_MONTH, MONTHS
from plangap.functions.variance import variance_pct
from plangap.model import PLAN_YEAR, Source, open_model
from plangap.sources.workspace import checkpoint_reliably

PROFILE_LIMIT = 30
"""Monthly percentages are clipped to this magnitude so that one outlier cannot create a cluster."""

NOTABLE_POINTS = 5
"""Base threshold, in percentage points, for labelling a spend pattern."""

_PROFILE = [f"pct_{month}" for month in MONTHS]
_CANDIDATES_PER_CENTROID = 6

# Squared distances up to this value are rounding error, so such profiles are not new centroids.
_DISTANCE_EPSILON = 1e-18

# Convergence tolerance on the relative decrease in the sum of squared distances.
_MIN_GAIN = 0.002


def build_spend_profiles(cells: DataFrame) -> DataFrame:
    """Return 12 clipped variance percentages per unit, 0 for months without a positive budget."""
    valid = cells.filter(f"budget > 0 AND {IS_CALENDAR_MONTH}").withColumn(
        "pct", variance_pct()
    )
    clipped_pct = f"greatest(-{PROFILE_LIMIT}, least({PROFILE_LIMIT}, pct))"
    return valid.groupBy("unit_id").agg(
        F.expr("int(count(*)) AS n_months"),
        *(
            F.expr(f"sum(if(month = {month}, {clipped_pct}, 0)) AS pct_{month}")
            for month in MONTHS
        ),
    )


def cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add each profile's `cluster`, numbered by lowest `unit_id`, and centroid `distance`."""
    profiles = checkpoint_reliably(profiles)
    centres = _with_more_centres(profiles, [], k, seed)
    if not len(centres):
        return profiles.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )

    exact_means = (
        f"double(sum(CAST({name} AS decimal(18, 15)))) / count(*)" for name in _PROFILE
    )
    agg_exprs = (
        F.expr("min(unit_id) AS first_unit"),
        F.expr("count(*) AS size"),
        F.expr("double(sum(CAST(array_min(squares) AS decimal(18, 6)))) AS cost"),
        F.expr(f"array({', '.join(exact_means)}) AS mean"),
    )
    while True:
        assignments = _assign_nearest_centroid(profiles, centres)
        clusters = assignments.groupBy("nearest").agg(*agg_exprs).collect()
        clusters.sort(key=lambda cluster: cluster.first_unit)
        gain = sum(
            c.size * np.sum((centres[c.nearest - 1] - c.mean) ** 2) for c in clusters
        )
        has_empty_cluster = len(clusters) < len(centres)
        centres = np.array([cluster.mean for cluster in clusters])
        if has_empty_cluster:
            centres = _with_more_centres(profiles, centres.tolist(), k, seed)
        elif gain <= _MIN_GAIN * sum(cluster.cost for cluster in clusters):
            break

    cluster_order = ", ".join(str(cluster.nearest) for cluster in clusters)
    return assignments.selectExpr(
        *profiles.columns,
        f"int(array_position(array({cluster_order}), nearest)) AS cluster",
        f"sqrt(element_at({_squared_distances(centres)}, cluster)) AS distance",
    )


def cluster_spend_patterns(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster departments by spend pattern, such as steady, creeping, spiking or saving."""
    profiles = build_spend_profiles(
        open_model(spark, source).opex(year).monthly_cells()
    )
    clustered = cluster_profiles(profiles, k, seed)
    return clustered.selectExpr(
        "unit_id AS department_id", "n_months", "cluster", "distance"
    )


def describe_spend_patterns(
    spark: SparkSession,
    source: Source,
    *,
    year: int = PLAN_YEAR,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Label each cluster from `cluster_spend_patterns` and summarise its mean profile.

    A pattern is 'creeping' if it rises from January to December with its median near the midpoint
    of that rise. A peak well above the median is a 'year-end spike' in the fourth quarter and a
    'seasonal spike' in any other. Otherwise the median determines whether the label is
    'overspending', 'saving' or 'steady'.
    """
    profiles = build_spend_profiles(
        open_model(spark, source).opex(year).monthly_cells()
    )
    means = ", ".join(
        f"double(round(avg(CAST({name} AS decimal(9, 6))), 1))" for name in _PROFILE
    )
    pattern_sql = f"""
        CASE
            WHEN climb > {2 * NOTABLE_POINTS} AND off_half_way < climb / 4 THEN 'creeping'
            WHEN peak_pct - median_pct > {2 * NOTABLE_POINTS}
                THEN if(peak_month >= 10, 'year-end spike', 'seasonal spike')
            WHEN median_pct > {NOTABLE_POINTS} THEN 'overspending'
            WHEN median_pct < -{NOTABLE_POINTS} THEN 'saving'
            ELSE 'steady'
        END AS pattern
    """
    return (
        cluster_profiles(profiles, k, seed)
        .groupBy("cluster")
        .agg(F.expr("count(*) AS n_departments"), F.expr(f"array({means}) AS mean"))
        .selectExpr(
            "*",
            "mean[11] - mean[0] AS climb",
            "round((sort_array(mean)[5] + sort_array(mean)[6]) / 2, 2) AS median_pct",
            "abs(median_pct - mean[0] - climb / 2) AS off_half_way",
            "array_max(mean) AS peak_pct",
            "int(array_position(mean, peak_pct)) AS peak_month",
        )
        .selectExpr(
            "cluster",
            pattern_sql,
            "n_departments",
            "mean[0] AS january_pct",
            "median_pct",
            "mean[11] AS december_pct",
            "peak_pct",
            "peak_month",
        )
    )


def _with_more_centres(
    profiles: DataFrame, centres: list, k: int, seed: int
) -> np.ndarray:
    """Add centroids with greedy k-means++ until there are `k` or every profile is a centroid.

    Candidates are sampled from all profiles in proportion to their squared distance from the
    nearest centroid, so rare patterns are found even among many typical profiles. A single pass
    selects the lowest-cost candidate and samples the candidates for the next centroid.
    """
    candidates = []
    while len(centres) < k:
        distances_sql = (
            f"posexplode_outer({_squared_distances(candidates)}) AS (option, square)"
        )
        trials = (
            profiles.selectExpr("*", f"array_min({_squared_distances(centres)}) AS gap")
            .selectExpr("*", distances_sql)
            .withColumn(
                "gap", F.expr("coalesce(least(double(gap), double(square)), 1D)")
            )
        )
        samples = (
            _sample_weighted_profile(
                f"bigint({seed}), {len(centres)}, {len(candidates)}, {i}"
            )
            for i in range(_CANDIDATES_PER_CENTROID)
        )
        trial_costs = trials.groupBy("option").agg(
            F.expr("sum(CAST(gap AS decimal(18, 6))) AS cost"),
            F.array(*samples).alias("drawn"),
        )
        best = min(
            trial_costs.collect(), key=lambda row: (row.cost, row.option), default=None
        )
        if candidates:
            centres = [*centres, candidates[best.option]]
        if best is None or best.drawn[0] is None:
            break
        candidates = best.drawn
    return np.array(centres)


def _sample_weighted_profile(salt: str) -> Column:
    """Sample one profile weighted by `gap`, taking the smallest exponentially distributed key."""
    uniform = f"(shiftrightunsigned(xxhash64({salt}, unit_id), 11) + 1) / {2**53}"
    sampling_key = f"if(gap > {_DISTANCE_EPSILON}, -ln({uniform}) / gap, NULL)"
    return F.expr(f"min_by(array({', '.join(_PROFILE)}), {sampling_key})")


def _assign_nearest_centroid(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    return profiles.selectExpr(
        "*",
        f"{_squared_distances(centres)} AS squares",
        "int(array_position(squares, array_min(squares))) AS nearest",
    )


def _squared_distances(centres: np.ndarray | list) -> str:
    def distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(_PROFILE, centre)
        )

    return f"array({', '.join(distance_sql(centre) for centre in np.asarray(centres).tolist())})"
