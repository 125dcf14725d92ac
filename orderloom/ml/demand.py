"""Feature engineering for weekly demand forecasting: gap filling, lag features and a time-based split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators import series
from orderloom.operators.relational import top_k_rows
from orderloom.sources.schemas import CATEGORY

WEEK = "week_start"
ITEMS_SOLD = "items_sold"
LAGS = 4
MIN_ITEMS_SOLD = 200
TEST_WEEKS = 8


def _build_continuous_series(weekly_df: DataFrame) -> tuple[DataFrame, date | None]:
    high_volume_df = series.keep_high_volume(
        weekly_df, CATEGORY, ITEMS_SOLD, MIN_ITEMS_SOLD
    )
    week_range = series.week_span(high_volume_df, WEEK)
    return (
        series.fill_week_gaps(
            high_volume_df,
            CATEGORY,
            WEEK,
            ["orders", ITEMS_SOLD, "revenue"],
            week_range,
        ),
        week_range[1],
    )


def continuous_weeks(weekly_df: DataFrame) -> DataFrame:
    """Return a gap-filled weekly series for each high-volume category, over their combined date range.

    Without gap filling, a lag would silently refer to an earlier week. ``weekly_df`` is read twice, so
    pass the materialized mart or a checkpoint of it.
    """
    return _build_continuous_series(weekly_df)[0]


def derived_features() -> dict[str, Column]:
    """Return column expressions for the rolling mean and calendar features."""
    return {
        "rolling_mean_4": series.trailing_mean(LAGS),
        "month": F.month(WEEK),
        "week_of_year": F.weekofyear(WEEK),
    }


def lag_features(weekly_df: DataFrame) -> DataFrame:
    """Build forecast features for weeks with all four lags, assigning the last eight weeks to the test set."""
    continuous_df, last_week = _build_continuous_series(weekly_df)
    return (
        series.add_lags(
            continuous_df.select(CATEGORY, WEEK, ITEMS_SOLD),
            CATEGORY,
            WEEK,
            ITEMS_SOLD,
            LAGS,
        )
        .filter(F.isnotnull(f"lag_{LAGS}"))
        .withColumns(
            {
                **derived_features(),
                "split": series.time_split(WEEK, last_week, TEST_WEEKS),
            }
        )
    )


def naive_forecasts() -> dict[str, Column]:
    """Return the naive baseline forecasts used to benchmark a trained model."""
    return {
        "last_week": F.col("lag_1"),
        "rolling_mean": F.col("rolling_mean_4"),
        "trend": 2 * F.col("lag_1") - F.col("lag_2"),
    }


def filter_top_category(features_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Filter ``scored_df`` to the category with the most items sold across ``features_df``."""
    totals_df = features_df.groupBy(CATEGORY).agg(F.sum(ITEMS_SOLD).alias(ITEMS_SOLD))
    return scored_df.join(
        F.broadcast(top_k_rows(totals_df, ITEMS_SOLD, CATEGORY, 1)),
        CATEGORY,
        "left_semi",
    )
