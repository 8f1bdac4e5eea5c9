"""Monthly sales volume forecasts per club, used as a baseline for checking the completeness of an extract."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import month_key
from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint

# Row count at which a club's own seasonality and growth get the same weight as the pooled estimates.
POOLING_ROWS = 50_000

# Pooled growth is smoothed by adding this many rows to both years; each club's growth is clamped to this range.
MIN_STABLE_ROWS = 100
GROWTH_RANGE = (0.5, 2.0)


def forecast_volumes(
    sales: DataFrame, train_start: date, forecast_start: date, months: int
) -> DataFrame:
    """Forecast up to twelve ``months`` starting in the month of ``forecast_start``, for each club with earlier rows.

    The forecast is the club's trailing twelve-month row count, times its year-over-year growth, times the calendar
    month's seasonal share over complete years. Small clubs are noisy, so growth and share are shrunk towards the pooled
    estimates for all clubs. Training uses only rows from ``train_start`` up to the first forecast month;
    ``actual_rows`` and ``year_ago_rows`` are included for comparison.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast reaches one to twelve months ahead")
    origin_month = _month_number(forecast_start)
    history_months = origin_month - _month_number(train_start)
    full_years = max(1, history_months // 12)

    offset = F.col("offset")
    step = F.col("step")
    row_count = F.col("count")
    month_offset = (
        F.year("transactiondate") * 12 + F.month("transactiondate") - origin_month
    )
    in_full_years = offset.between(-12 * full_years, -1)
    period_filters = {
        "actual_rows": offset == step,
        "year_ago_rows": offset == step - 12,
        "learned": offset < 0,
        "last_year": offset.between(-12, -1),
        "year_before": (
            offset.between(-24, -13) if full_years > 1 else offset.between(-12, -1)
        ),
        "all_seasons": in_full_years,
        "this_season": in_full_years & (F.pmod(offset, F.lit(12)) == step),
    }
    club_stats = collect_or_checkpoint(
        sales.where(
            F.col("clubno").isNotNull() & (F.col("transactiondate") >= train_start)
        )
        .groupBy("clubno", month_offset.alias("offset"))
        .count()
        .withColumn("step", F.explode(F.lit(list(range(months)))))
        .groupBy("clubno", "step")
        .agg(
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in period_filters.items()
            ]
        )
        .where(F.col("learned") > 0)
    )
    pooled_stats = club_stats.groupBy("step").agg(
        (
            (F.sum("last_year") + MIN_STABLE_ROWS)
            / (F.sum("year_before") + MIN_STABLE_ROWS)
        ).alias("pooled_growth"),
        ((F.sum("this_season") + 1) / (F.sum("all_seasons") + 12)).alias(
            "pooled_share"
        ),
    )
    growth = (F.col("last_year") + POOLING_ROWS * F.col("pooled_growth")) / (
        F.col("year_before") + POOLING_ROWS
    )
    growth = F.least(F.greatest(growth, F.lit(GROWTH_RANGE[0])), F.lit(GROWTH_RANGE[1]))
    seasonal_share = (F.col("this_season") + POOLING_ROWS * F.col("pooled_share")) / (
        F.col("all_seasons") + POOLING_ROWS
    )
    return join_lookup(
        club_stats, collect_or_checkpoint(pooled_stats), ["step"]
    ).select(
        "clubno",
        month_key(F.add_months(F.lit(forecast_start), step)).alias("month"),
        "actual_rows",
        "year_ago_rows",
        (F.col("last_year") * growth * seasonal_share).alias("expected_rows"),
    )


def _month_number(day: date) -> int:
    return day.year * 12 + day.month
