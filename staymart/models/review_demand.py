"""Twelve-month forecast of each city's monthly review count, as a proxy for stays.

The forecast is a linear trend multiplied by Fourier seasonality. Both are closed-form sums over a city's
months, so all cities are fitted at once with window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import month_label, named_columns, over

# Weight of each year in the trend fit, relative to the following year.
YEARLY_DECAY = 0.6

# Seasonality has an annual and a semi-annual component.
HARMONICS = (1, 2)

_CITY_WINDOW = over(["city"])


def monthly_demand(reviews: DataFrame) -> DataFrame:
    """Count distinct reviews per city and month, zero-filled from a city's first month through the test period.

    The test period is the twelve full months before the latest snapshot. ``step`` indexes them from 0 to 11
    and is negative for earlier months, which are the only ones used for fitting.
    """
    test_start = reviews.selectExpr(
        "add_months(trunc(max(snapshot_date), 'MM'), -12)"
    ).scalar()
    months_until_next = f"coalesce(lead(step) {over(['city'], 'step')}, 12) - step"
    return (
        reviews.filter("id IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("city", *named_columns(month="trunc(review_date, 'MM')"))
        .agg(*named_columns(demand="count(DISTINCT id)"))
        .withColumn("test_start", test_start)
        .selectExpr("*", "int(months_between(month, test_start)) AS step")
        .filter("step < 12")
        .selectExpr(
            "*",
            f"{months_until_next} AS until_next",
            f"min(step) {_CITY_WINDOW} AS first_step",
        )
        .filter("first_step < 0")
        .selectExpr("*", "explode(sequence(0, until_next - 1)) AS ahead")
        .selectExpr(
            "city",
            "add_months(month, ahead) AS month",
            "step + ahead AS step",
            "if(ahead = 0, demand, 0) AS demand",
        )
    )


def forecast_review_demand(reviews: DataFrame) -> DataFrame:
    """Return ``actual`` demand, the ``baseline`` (prior-year mean) and the ``forecast`` per city and test month."""
    demand = monthly_demand(reviews).selectExpr(
        "*", "if(step < 0, demand, NULL) AS known"
    )
    seasonality = " + ".join(_fourier_term(harmonic) for harmonic in HARMONICS)
    return (
        _with_trend(demand)
        .selectExpr(
            "city",
            "step",
            f"{month_label('month')} AS review_month",
            "demand AS actual",
            f"sum(if(step >= -12, known, 0)) {_CITY_WINDOW} / 12 AS baseline",
            f"trend * greatest(1 + {seasonality}, 0) AS forecast",
        )
        .filter("step >= 0")
        .drop("step")
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "count(*) AS months",
        "sum(abs(forecast - actual)) AS model_error",
        "sum(abs(baseline - actual)) AS baseline_error",
    )


def _with_trend(months: DataFrame) -> DataFrame:
    """Add a weighted least-squares linear ``trend``.

    Each month is fitted at the midpoint of its year so that seasonality cannot bias the slope.
    """
    year = "floor(step / 12)"

    def weighted_mean(expr: str) -> str:
        return f"sum(weight * {expr}) {_CITY_WINDOW} / sum(weight) {_CITY_WINDOW}"

    slope = "if(two_years, (mean_product - mean_time * mean_demand) / (mean_square - pow(mean_time, 2)), 0)"
    return (
        months.selectExpr(
            "*",
            f"12 * {year} + 5.5D AS time",
            f"if(step < 0, pow({YEARLY_DECAY}, -{year}), NULL) AS weight",
        )
        .select(
            "*",
            *named_columns(
                mean_time=weighted_mean("time"),
                mean_demand=weighted_mean("known"),
                mean_square=weighted_mean("time * time"),
                mean_product=weighted_mean("time * known"),
                two_years=f"min(step) {_CITY_WINDOW} <= -24",
            ),
        )
        .selectExpr(
            *months.columns,
            f"greatest(mean_demand + {slope} * (step - mean_time), 0) AS trend",
        )
    )


def _fourier_term(harmonic: int) -> str:
    """Build the SQL for one Fourier term of demand relative to trend, shrunk by its expected share of noise."""
    volume = f"nullif(sum(if(step < 0, trend, 0)) {_CITY_WINDOW}, 0)"
    cosine, sine = (
        f"{function}({harmonic} * pi() * step / 6)" for function in ("cos", "sin")
    )
    cos_coef, sin_coef = (
        f"2 * sum((known - trend) * {basis}) {_CITY_WINDOW} / {volume}"
        for basis in (cosine, sine)
    )
    power = f"(pow({cos_coef}, 2) + pow({sin_coef}, 2))"
    shrinkage_factor = f"greatest(1 - try_divide(4 / {volume}, {power}), 0)"
    return f"coalesce({shrinkage_factor} * ({cos_coef} * {cosine} + {sin_coef} * {sine}), 0)"
