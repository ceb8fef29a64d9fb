"""One-step-ahead volume and volatility forecasts with a chronological train/test split.

Both are heterogeneous autoregressive (HAR) models (Corsi, 2009) pooled across tickers. Each prediction is
the ticker's recent level plus a linear combination of how its means over other horizons deviate from that
level. All feature windows end at the previous row to prevent lookahead bias.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.calendar import week_start
from tickermart.models.linear import fit_linear
from tickermart.operators.daily import (
    RETURN_BOUND,
    ticker_date_window,
    daily_returns,
    lag_by_date,
)
from tickermart.scratch import checkpoint


def forecast_volume(
    daily: DataFrame, test_from: date, min_history: int = 20
) -> DataFrame:
    """Forecast ln(1 + volume) for each bar on or after `test_from`.

    The output includes `actual`, `baseline` (the previous bar's value) and `predicted`.
    """
    # Exclude zero-volume days from the means: they are trading halts and do not reflect typical volume.
    horizons = {
        "last": lag_by_date("traded"),
        "second_last": F.lag("traded", 2).over(ticker_date_window()),
        "week": _trailing_mean("traded", 5),
        "ever": _trailing_mean("traded"),
    }
    features_df = checkpoint(
        daily.withColumn("actual", F.log1p("volume"))
        .withColumn("traded", F.expr("nullif(actual, 0)"))
        .withColumns(
            {
                **horizons,
                **_history_columns("actual"),
                "level": _trailing_mean("traded", 20),
            }
        )
        .where(F.col("n_before") >= min_history)
        .fillna({"level": 0.0})
        .selectExpr(
            "name",
            "date",
            "actual",
            "baseline",
            "level",
            *(f"{h} - level AS {h}" for h in horizons),
        )
    )
    is_test = F.col("date") >= test_from
    train_df = (
        features_df.where(~is_test)
        .where("actual > 0 AND level > 0")
        .withColumn("change", F.expr("actual - level"))
    )
    predicted_change = fit_linear(train_df, list(horizons), ["change"])["change"]
    return features_df.where(is_test).select(
        "name", "date", "actual", "baseline", _prediction_column(predicted_change)
    )


def forecast_volatility(
    daily: DataFrame, test_from: date, min_history: int = 4
) -> DataFrame:
    """Forecast each ticker's mean absolute return for weeks starting on or after `test_from`.

    The output includes `actual`, `baseline` and `predicted`. Requires daily OHLC bars, because the high-low
    range estimates daily volatility better than the return does.
    """
    horizons = {
        "last": lag_by_date("actual"),
        "month": _trailing_mean("actual", 4),
        "ever": _trailing_mean("actual"),
    }
    # A day's range is about twice its absolute return.
    half_range = (
        f"if(low > 0 AND high >= low, least(ln(high / low) / 2, {RETURN_BOUND}), NULL)"
    )
    horizons |= {
        "range_last": lag_by_date("half_range"),
        "range_month": _trailing_mean("half_range", 4),
    }
    features_df = checkpoint(
        daily_returns(daily)
        .groupBy("name", week_start().alias("date"))
        .agg(
            F.expr("avg(abs(log_return)) AS actual"),
            F.expr(f"avg({half_range}) AS half_range"),
        )
        .withColumns(
            {
                **horizons,
                **_history_columns("actual"),
                "level": _trailing_mean("actual", 13),
            }
        )
        .where(F.col("n_before") >= min_history)
        .selectExpr(
            "name",
            "date",
            "actual",
            "baseline",
            "level",
            *(f"{h} - level AS {h}" for h in horizons),
        )
        .withColumnRenamed("date", "week_start")
    )
    # A week that straddles `test_from` is excluded from both the training and test sets.
    train_df = features_df.where(F.date_add("week_start", 7) <= test_from).withColumn(
        "change", F.expr("actual - level")
    )
    predicted_change = fit_linear(train_df, list(horizons), ["change"])["change"]
    test_df = features_df.where(F.col("week_start") >= test_from)
    return test_df.select(
        "name", "week_start", "actual", "baseline", _prediction_column(predicted_change)
    )


def _trailing_mean(column: str, n_rows: int | None = None) -> Column:
    return F.avg(column).over(
        ticker_date_window().rowsBetween(
            -n_rows if n_rows else Window.unboundedPreceding, -1
        )
    )


def _history_columns(column: str) -> dict[str, Column]:
    return {
        "baseline": lag_by_date(column),
        "n_before": F.row_number().over(ticker_date_window()) - 1,
    }


def _prediction_column(predicted_change: Column) -> Column:
    return F.greatest(F.col("level") + predicted_change, F.lit(0.0)).alias("predicted")
