"""Forecast each airport's monthly departures for the next twelve months.

Per-airport monthly counts are noisy, so level, trend and seasonality are estimated network-wide. The
forecast is the projected network traffic times the airport's long-run share. Adjustments for the
airport's last year and seasonality apply only to the extent that they exceed random noise.
The full history is used. Medians make the network estimates robust to a single outlier month.
"""

from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.measures import sum_or_zero
from flightmart.sources.scratch import materialize

# Hyperparameter grid searched by backtesting: the half-life in months of the weights used to
# estimate the level, and the fraction of the trend retained from one month to the next.
_HALF_LIVES = (24, 12, 6, 3, 1.5)
_DAMPING_FACTORS = (1.0, 0.9, 0.5)

# Counts within this many standard deviations of the expected value are treated as noise.
_NOISE_STDDEVS = 3


def forecast_departures(facts: DataFrame, first_month: date) -> DataFrame:
    """Forecast twelve months from ``first_month`` for every airport with departures before it.

    Later flights do not affect ``forecast_flights``. They are reported as ``actual_flights``, along
    with the ``last_year_flights`` baseline.
    """
    start = first_month.replace(day=1)
    month = F.col("month")
    forecast_step = F.col("slot")
    flight_count = F.col("count")
    month_offset = (
        (F.year("flightdate") - start.year) * 12 + F.month("flightdate") - start.month
    )
    departures = facts.select("origairport", month_offset.alias("month")).dropna()
    monthly_counts = materialize(departures.groupBy("origairport", "month").count())

    history = sorted(
        monthly_counts.filter(month < 0).groupBy("month").sum("count").collect()
    )
    months, totals = np.array(history or [(-1, 1)]).T
    fitted, network_forecast = _forecast_network_traffic(months, totals, start)
    # Every flight contributes to the airport shares, but each month's total weight is capped at its fitted traffic.
    fitted = np.minimum(fitted, totals)
    scale_factors = facts.sparkSession.createDataFrame(
        pa.table({"month": months, "scale": fitted / totals})
    )
    scaled_count = flight_count * F.col("scale")
    step_totals = (
        monthly_counts.join(scale_factors, "month", "left")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy("origairport", "slot")
        .agg(
            F.min(month).alias("first_seen"),
            sum_or_zero(F.when(month == forecast_step, flight_count)).alias(
                "actual_flights"
            ),
            sum_or_zero(F.when(month == forecast_step - 12, flight_count)).alias(
                "last_year_flights"
            ),
            sum_or_zero(F.when(month == forecast_step - 12, scaled_count)).alias(
                "recent"
            ),
            sum_or_zero(F.when(F.pmod(month, 12) == forecast_step, scaled_count)).alias(
                "history"
            ),
        )
        .filter("first_seen < 0")
    )

    def lookup_by_step(values: np.ndarray) -> Column:
        return F.get(F.lit(values.tolist()), forecast_step)

    airport_window = Window.partitionBy("origairport")
    share = F.sum("history").over(airport_window) / float(fitted.sum())
    level_factor = _shrunk_ratio(
        F.sum("recent").over(airport_window), share * float(fitted[months >= -12].sum())
    )
    seasonal_factor = _shrunk_ratio(
        F.col("history"), share * lookup_by_step(np.bincount(months % 12, fitted, 12))
    )
    return step_totals.select(
        "origairport",
        F.add_months(F.lit(start), forecast_step).alias("month_start"),
        "actual_flights",
        "last_year_flights",
        (
            lookup_by_step(network_forecast) * share * level_factor * seasonal_factor
        ).alias("forecast_flights"),
    )


def _forecast_network_traffic(
    months: np.ndarray, totals: np.ndarray, start: date
) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted departures for the given historical months and a forecast for the next twelve.

    Models the log of flights per day. Growth is the median year-over-year change, so a one-off level
    shift is not mistaken for a trend.
    """

    def days_in_month(offsets: np.ndarray) -> np.ndarray:
        month_starts = np.datetime64(start, "M") + offsets
        return (
            (month_starts + 1).astype("datetime64[D]")
            - month_starts.astype("datetime64[D]")
        ).astype(int)

    log_rates = np.log(totals / days_in_month(months))
    _, current_idx, prior_year_idx = np.intersect1d(
        months, months + 12, return_indices=True
    )
    growth = (
        _weighted_median(
            log_rates[current_idx] - log_rates[prior_year_idx],
            np.minimum(totals[current_idx], totals[prior_year_idx]),
        )
        / 12
    )
    detrended = log_rates - growth * months
    rolling_median = np.array(
        [np.median(detrended[abs(months - month) <= 6]) for month in months]
    )
    trend = np.exp(rolling_median + growth * months)
    seasonality = np.array(
        [
            _weighted_median((detrended - rolling_median)[mask], trend[mask])
            for mask in months % 12 == np.arange(12)[:, None]
        ]
    )
    deseasonalized = log_rates - seasonality[months % 12]

    def forecast_trend(
        n_train: int, target_months: np.ndarray, half_life: float, damping: float
    ) -> np.ndarray:
        ages = months[n_train - 1] - months[:n_train]
        level = _weighted_median(
            deseasonalized[:n_train] + growth * ages, 0.5 ** (ages / half_life)
        )
        steps = target_months - months[n_train - 1]
        return level + growth * (
            steps if damping == 1 else damping * (1 - damping**steps) / (1 - damping)
        )

    def backtest_error(params: tuple[float, float]) -> float:
        origins = range(max(1, len(months) - 12), len(months))
        return sum(
            np.mean(
                abs(
                    forecast_trend(n_train, months[n_train:], *params)
                    - deseasonalized[n_train:]
                )
            )
            for n_train in origins
        )

    best_params = min(product(_HALF_LIVES, _DAMPING_FACTORS), key=backtest_error)
    log_forecast = (
        forecast_trend(len(months), months[-1] + 1 + np.arange(12), *best_params)
        + seasonality
    )
    return trend * np.exp(seasonality[months % 12]) * days_in_month(months), np.exp(
        log_forecast
    ) * days_in_month(np.arange(12))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the linearly interpolated weighted median, or 0 for empty input."""
    order = np.argsort(values)
    midpoints = np.cumsum(weights[order]) - weights[order] / 2
    return (
        float(np.interp(weights.sum() / 2, midpoints, values[order]))
        if len(values)
        else 0.0
    )


def _shrunk_ratio(observed: Column, expected: Column) -> Column:
    """Shrink ``observed / expected`` toward 1, returning exactly 1 if the difference is within Poisson noise."""
    residual = observed - expected
    signal_weight = F.greatest(
        F.lit(0.0), 1 - F.try_divide(expected * _NOISE_STDDEVS**2, residual * residual)
    )
    return 1 + F.zeroifnull(F.try_divide(signal_weight * residual, expected))
