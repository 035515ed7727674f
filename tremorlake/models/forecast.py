"""Monthly event count forecasts per region, using a robust linear trend with shrinkage.

Aftershock sequences inflate individual months unpredictably, so the slope is fitted without outlier
months and the intercept is the median of the detrended counts. The slope is shrunk toward zero
according to its uncertainty: low-activity regions get a flat forecast, while active ones follow
their trend. All months since a region's first event are used, with exponentially decaying weights.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    year,
)

from tremorlake.functions.times import month_start
from tremorlake.workspace import materialize

# Months more than this many standard deviations from their region's median are outliers.
_OUTLIER_THRESHOLD = 3.0
_MAD_TO_STDDEV = 1.4826

# Expected monthly drift in a region's activity, as a fraction of its level.
_TYPICAL_DRIFT = 0.03

_HALF_LIFE_MONTHS = 8


def activity_forecast(
    events: DataFrame, first_month: date, months_ahead: int = 3
) -> DataFrame:
    """Return forecast and actual monthly counts for each region seen before `first_month`."""
    event_date = col("event_date")
    month = col("month")
    month_offset = (
        12 * (year(event_date) - first_month.year)
        + F.month(event_date)
        - first_month.month
    )
    monthly_counts = materialize(
        events.dropna(subset=["region", "event_date"])
        .groupBy("region", month_offset.alias("month"))
        .agg(count("*").alias("events"))
    )

    def with_counts(regions: DataFrame, months: Column) -> DataFrame:
        month_spine = regions.withColumn("month", explode(months))
        return month_spine.join(monthly_counts, ["region", "month"], "left").fillna(
            {"events": 0}
        )

    known_regions = (
        monthly_counts.filter(month < 0)
        .groupBy("region")
        .agg(F.min(month).alias("since"))
    )
    history = with_counts(known_regions, sequence("since", lit(-1)))
    return with_counts(
        _fit_trend_lines(history), lit(list(range(months_ahead)))
    ).select(
        "region",
        add_months(month_start(lit(first_month)), month).alias("month_start"),
        "events",
        greatest(col("level") + col("slope") * month, lit(0.0)).alias("forecast"),
    )


def _fit_trend_lines(history: DataFrame) -> DataFrame:
    """Fit each region's monthly `slope` and its `level` at month 0, given one row per month."""
    event_count = col("events")
    median = col("typical")
    month = col("month")
    history = history.withColumn("weight", F.pow(2.0, month / _HALF_LIFE_MONTHS))
    history = _with_weighted_median(history, "typical", event_count)
    history = _with_weighted_median(history, "mad", F.abs(event_count - median))
    # Use the Poisson standard deviation as a lower bound, since counts vary at least that much.
    stddev = greatest(_MAD_TO_STDDEV * col("mad"), sqrt(median))
    weight = when(
        F.abs(event_count - median) <= _OUTLIER_THRESHOLD * stddev, col("weight")
    )
    region_window = Window.partitionBy("region")
    residual = event_count - median

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(region_window) / F.sum(weight).over(
            region_window
        )

    moments = {
        "spread": weighted_mean(month * month) - weighted_mean(month) ** 2,
        "together": weighted_mean(month * residual)
        - weighted_mean(month) * weighted_mean(residual),
        "scatter": weighted_mean(residual * residual) - weighted_mean(residual) ** 2,
        "signal": (_TYPICAL_DRIFT * weighted_mean(event_count)) ** 2,
        "months": F.sum(weight).over(region_window) / weighted_mean(weight),
    }
    month_var, covariance, count_var, prior_var, effective_n = map(col, moments)
    slope = try_divide(covariance, month_var)
    slope_var = when(
        effective_n > 2,
        try_divide(count_var - slope * covariance, (effective_n - 2) * month_var),
    )
    shrunk_slope = coalesce(
        slope * try_divide(prior_var, prior_var + slope_var), lit(0.0)
    )
    with_slope = history.withColumns(moments).withColumn("slope", shrunk_slope)
    with_level = _with_weighted_median(
        with_slope, "level", event_count - col("slope") * month
    )
    return with_level.select("region", "slope", "level").distinct()


def _with_weighted_median(
    history: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add each region's weighted median of `value`. One row per month keeps the windows small."""
    region_window = Window.partitionBy("region")
    cumulative_share = F.sum("weight").over(region_window.orderBy(value)) / F.sum(
        "weight"
    ).over(region_window)
    upper_half = history.withColumn(output_col, when(cumulative_share >= 0.5, value))
    return upper_half.withColumn(output_col, F.min(output_col).over(region_window))
