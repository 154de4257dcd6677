"""Per-group least-squares models of fuel consumption while driving.

A linear fit needs only its sufficient statistics: the sums of the variables and of their products.
These are additive across tasks and weeks, so a group's steps are never collected in one place.
Summing scaled integers keeps them exact, which distinguishes a singular fit from a poor one.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import date_of
from odograph.operators.fuel import compute_fuel_steps, is_driving_step
from odograph.operators.joins import SkewAwareLookup
from odograph.runtime import materialize

MIN_VEHICLE_STEPS = 10
MIN_COMPANY_STEPS = 30

_KM = "distance_diff_km"
_KMH = "speed"
_DROP = "fuel_drop"
# Scale factors that convert each stored decimal to an integer.
_SCALES = {_KM: 10_000, _KMH: 100, _DROP: 100}
# Predictors whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-13


def _sum_aggregates(*variables: str) -> dict[str, Column]:
    """Return the aggregates that `_mean` and `_covariance` need for `variables`."""
    scaled = {name: (F.col(name) * _SCALES[name]).cast("bigint") for name in variables}
    pairs = combinations_with_replacement(variables, 2)
    terms = {**scaled, **{f"{a}_{b}": scaled[a] * scaled[b] for a, b in pairs}}
    sums = {
        f"sum_{name}": F.sum(term.cast("decimal(18,0)")) for name, term in terms.items()
    }
    return {"steps": F.count("*"), **sums}


def _mean(name: str) -> Column:
    return F.col(f"sum_{name}").cast("double") / F.col("steps") / _SCALES[name]


def _covariance(a: str, b: str) -> Column:
    numerator = F.col("steps") * F.col(f"sum_{a}_{b}") - F.col(f"sum_{a}") * F.col(
        f"sum_{b}"
    )
    return numerator.cast("double") / F.col("steps") ** 2 / (_SCALES[a] * _SCALES[b])


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def fit_fuel_curves(
    history: DataFrame, min_steps: int = MIN_VEHICLE_STEPS
) -> DataFrame:
    """Regress fuel drop on distance for each vehicle and return the coefficients and RMSE."""
    var_km = _covariance(_KM, _KM)
    cov_km_drop = _covariance(_KM, _DROP)
    slope = cov_km_drop / var_km
    residual_variance = F.greatest(
        _covariance(_DROP, _DROP) - slope * cov_km_drop, F.lit(0.0)
    )
    return (
        compute_fuel_steps(history)
        .where(is_driving_step())
        .groupBy("vehicle_id")
        .agg(*_alias_columns(_sum_aggregates(_KM, _DROP)))
        .where((F.col("steps") >= min_steps) & (var_km > 0))
        .select(
            "vehicle_id",
            F.col("steps").alias("driving_steps"),
            slope.alias("pct_per_km"),
            (_mean(_DROP) - slope * _mean(_KM)).alias("intercept_pct"),
            F.sqrt(residual_variance).alias("rmse_pct"),
        )
    )


def _regression_coefficients() -> dict[str, Column]:
    """Return the coefficients of fuel drop on distance and speed; null if the fit is singular."""
    var_km = _covariance(_KM, _KM)
    var_kmh = _covariance(_KMH, _KMH)
    cov_km_kmh = _covariance(_KM, _KMH)
    cov_km_drop = _covariance(_KM, _DROP)
    cov_kmh_drop = _covariance(_KMH, _DROP)
    determinant = var_km * var_kmh - cov_km_kmh * cov_km_kmh
    divisor = F.when(
        determinant > var_km * var_kmh * _COLLINEARITY_TOLERANCE, determinant
    )
    per_km = (var_kmh * cov_km_drop - cov_km_kmh * cov_kmh_drop) / divisor
    per_kmh = (var_km * cov_kmh_drop - cov_km_kmh * cov_km_drop) / divisor
    return {
        "intercept_pct": _mean(_DROP) - per_km * _mean(_KM) - per_kmh * _mean(_KMH),
        "pct_per_km": per_km,
        "pct_per_kmh": per_kmh,
    }


def weekly_fuel_models(
    history: DataFrame, min_steps: int = MIN_COMPANY_STEPS
) -> DataFrame:
    """For each company and week, fit a model on all earlier weeks and evaluate it on that week.

    `baseline_mae` is the error of always predicting the mean fuel drop of the earlier weeks.
    """
    group_keys = ["company_id", "week_start"]
    steps = materialize(
        compute_fuel_steps(history)
        .where(is_driving_step())
        .withColumn("week_start", F.trunc(date_of("event_time"), "week"))
        .select(*group_keys, *_SCALES)
    )
    sums = _sum_aggregates(*_SCALES)
    coefficients = _regression_coefficients()
    company_window = Window.partitionBy("company_id").orderBy("week_start")
    prior_weeks = company_window.rowsBetween(Window.unboundedPreceding, -1)
    models = (
        steps.groupBy(*group_keys)
        .agg(*_alias_columns(sums))
        .select(
            *group_keys, *(F.sum(name).over(prior_weeks).alias(name) for name in sums)
        )
        .where(F.col("steps") >= min_steps)
        .select(
            *group_keys,
            "steps",
            _mean(_DROP).alias("mean_drop"),
            *_alias_columns(coefficients),
        )
    )
    predicted = F.expr(f"intercept_pct + pct_per_km * {_KM} + pct_per_kmh * {_KMH}")
    return (
        SkewAwareLookup(steps, models, group_keys)
        .join("inner")
        .groupBy(*group_keys)
        .agg(
            F.first("steps").alias("train_steps"),
            F.count("*").alias("test_steps"),
            *(F.first(name).alias(name) for name in coefficients),
            F.avg(F.abs(F.col(_DROP) - predicted)).alias("test_mae"),
            F.avg(F.abs(F.col(_DROP) - F.col("mean_drop"))).alias("baseline_mae"),
        )
    )
