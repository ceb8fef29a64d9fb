"""Impute open, high and low prices for bars that have only a close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.numbers import clip
from tickermart.models.linear import fit_linear
from tickermart.operators.daily import RETURN_BOUND, ticker_date_window, with_returns
from tickermart.scratch import checkpoint

_IMPUTED_COLUMNS = ("open", "high", "low")
_NEARBY_BARS = 10


def impute_prices(daily: DataFrame, held_out_day: int | None = 15) -> DataFrame:
    """Impute open, high and low for daily OHLC bars missing all three, and for complete bars that are `held_out`.

    The log ratio of each price to the close is regressed on the day's positive or negative return, which
    predicts the open, and on the mean wick length of the ticker's other bars, which predicts the range.
    Wicks are the parts of the high-low range beyond the open and close.

    Args:
        held_out_day: Day of the month whose actual prices are withheld from the model for evaluation.
    """
    is_complete = F.expr("open > 0 AND high > 0 AND low > 0")
    is_held_out_day = F.dayofmonth("date").eqNullSafe(held_out_day)
    log_ratios = {
        price: F.when(
            is_complete & ~is_held_out_day,
            clip(F.expr(f"ln({price} / close)"), RETURN_BOUND),
        )
        for price in _IMPUTED_COLUMNS
    }
    held_out = F.when(is_complete & is_held_out_day, True).when(
        F.isnull(F.coalesce(*_IMPUTED_COLUMNS)), False
    )
    centered_window = ticker_date_window().rowsBetween(-_NEARBY_BARS, _NEARBY_BARS)
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use leave-one-out means, since the bars being imputed have no wicks of their own.
    wick_means = {
        name: F.try_divide(
            F.sum("wicks").over(window) - F.expr("coalesce(wicks, 0)"),
            F.count("wicks").over(window) - F.expr("int(wicks IS NOT NULL)"),
        )
        for name, window in (
            ("wicks_nearby", centered_window),
            ("wicks_ever", full_window),
        )
    }
    features = {
        "rise": "greatest(log_return, 0)",
        "fall": "least(log_return, 0)",
        "wicks_nearby": "coalesce(wicks_nearby, wicks_ever)",
        "wicks_ever": "wicks_ever",
        "wicks_unknown": "double(wicks_ever IS NULL)",
    }
    features_df = checkpoint(
        with_returns(daily)
        .withColumns({"held_out": held_out, **log_ratios})
        .withColumn("wicks", F.expr("abs(high - low - abs(open))"))
        .withColumns(wick_means)
        .selectExpr(
            "name",
            "date",
            "held_out",
            "close",
            *_IMPUTED_COLUMNS,
            *(f"{e} AS {n}" for n, e in features.items()),
        )
    )
    fitted = fit_linear(
        features_df.where("open IS NOT NULL"), list(features), _IMPUTED_COLUMNS
    )
    return (
        features_df.where("held_out IS NOT NULL")
        .withColumns(
            {
                price: F.col("close") * F.exp(clip(fitted[price], 2 * RETURN_BOUND))
                for price in _IMPUTED_COLUMNS
            }
        )
        .withColumns(
            {
                "high": F.greatest("high", "open", "close"),
                "low": F.least("low", "open", "close"),
            }
        )
        .select("name", "date", "held_out", "close", *_IMPUTED_COLUMNS)
    )
