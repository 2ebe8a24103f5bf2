"""Forecast unit demand per category from its trend and shop-wide seasonality."""

from __future__ import annotations

import warnings
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, pmod, posexplode, when

from tillworks.functions.dates import format_month_index
from tillworks.functions.money import sum_or_zero
from tillworks.reports.products import monthly_units
from tillworks.sources.scratch import materialize

CUTOFF_DATE = date(2025, 4, 1)
# Half-life of the exponential decay that down-weights older months in the fit.
HALF_LIFE_MONTHS = 24
# Trend and seasonality are fitted alternately until no seasonal factor changes by more than this.
TOLERANCE = 1e-7
_MAX_FIT_STEPS = 10_000


def forecast_category_demand(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cut_off: date = CUTOFF_DATE,
    horizon_months: int = 3,
) -> DataFrame:
    """Return forecast and actual units per category from the cut-off month onwards, training on earlier months.

    Demand is modelled as a per-category linear trend times a calendar-month seasonal factor shared by all categories.
    Only shop-wide monthly totals are collected to the driver to fit the factors; trends are fitted in an aggregation.
    """
    categories = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    sales = monthly_units(orders, order_items.filter(col("quantity") > 0)).join(
        categories, "product_id"
    )
    cutoff_month = cut_off.year * 12 + cut_off.month - 1
    # Time is the offset in months from the cut-off, so training months are negative.
    time, units = col("time"), col("units")
    by_month = sales.groupBy("category", (col("month") - cutoff_month).alias("time"))
    demand = materialize(by_month.agg(F.sum("units_sold").alias("units")))
    monthly_totals = dict(
        demand.filter(time < 0).groupBy(time).agg(F.sum(units)).collect()
    )
    seasonal_factors, inverse_gram = _fit_seasonality(monthly_totals)

    def get_seasonal_factor(month_offset: Column) -> Column:
        return lit(seasonal_factors.tolist())[pmod(month_offset, 12)]

    weighted_units = when(
        time < 0,
        units * get_seasonal_factor(time) * F.pow(2.0, time / HALF_LIFE_MONTHS),
    )
    sums = F.sum(weighted_units), F.sum(weighted_units * time)
    level, slope = (
        sums[0] * float(coef_0) + sums[1] * float(coef_1)
        for coef_0, coef_1 in inverse_gram
    )
    actuals = array(
        *[
            sum_or_zero(when(time == offset, units), "bigint")
            for offset in range(horizon_months)
        ]
    )
    fitted = demand.groupBy("category").agg(
        level.alias("level"), slope.alias("slope"), actuals.alias("actuals")
    )
    horizon_rows = fitted.filter(col("level").isNotNull()).select(
        "*", posexplode("actuals").alias("time", "actual_units")
    )
    forecast = F.round(
        greatest(
            (col("level") + col("slope") * time) * get_seasonal_factor(time), lit(0.0)
        ),
        3,
    )
    month = format_month_index(time + cutoff_month)
    return horizon_rows.select(
        "category",
        month.alias("month"),
        "actual_units",
        forecast.alias("forecast_units"),
    )


def _fit_seasonality(monthly_totals: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 12 seasonal factors and the matrix that maps a series' two weighted sums to its level and slope."""
    time = np.arange(min(monthly_totals, default=-1), 0)
    units = np.array([monthly_totals.get(month, 0) for month in time], dtype=float)
    weights = 2.0 ** (time / HALF_LIFE_MONTHS)
    calendar_month = time % 12
    # A slope cannot be estimated from a single month.
    design = np.column_stack([np.ones(len(time)), time if len(time) > 1 else [0]])

    def compute_inverse_gram(factors: np.ndarray) -> np.ndarray:
        return np.linalg.pinv(
            design.T @ (design * (weights * factors[calendar_month] ** 2)[:, None])
        )

    factors = np.ones(12)
    for _ in range(_MAX_FIT_STEPS):
        trend = np.maximum(
            design
            @ compute_inverse_gram(factors)
            @ (design.T @ (weights * factors[calendar_month] * units)),
            0,
        )
        step = _shrunk_seasonal_factors(units, trend, weights, calendar_month) - factors
        if np.abs(step).max() < TOLERANCE:
            break
        factors += step / 2
    else:
        warnings.warn(
            "the seasonal factors did not converge", RuntimeWarning, stacklevel=3
        )
    return factors, compute_inverse_gram(factors)


def _shrunk_seasonal_factors(
    units: np.ndarray, trend: np.ndarray, weights: np.ndarray, months: np.ndarray
) -> np.ndarray:
    """Return each calendar month's sales-to-trend ratio, shrunk towards 1 when year-over-year correlation is weak.

    With a year of data or less, no month repeats and all factors are 1. Each additional month adds evidence.
    """
    # Add-one smoothing keeps the ratio positive and finite for months without sales.
    ratios = (np.bincount(months, weights * units, 12) + 1) / (
        np.bincount(months, weights * trend, 12) + 1
    )
    deviations = (units + 1) / (trend + 1) / ratios.mean() - 1
    current = deviations[12:]
    lagged = deviations[:-12]
    unpaired = deviations[len(lagged) : 12]
    sum_squares = (current @ current + lagged @ lagged) / 2 + unpaired @ unpaired
    autocorrelation = max(current @ lagged, 0) / max(sum_squares, TOLERANCE)
    n_years = len(units) / 12
    # The Spearman-Brown formula gives the reliability of a mean over several years.
    return 1 + n_years * autocorrelation / (1 + (n_years - 1) * autocorrelation) * (
        ratios / ratios.mean() - 1
    )
