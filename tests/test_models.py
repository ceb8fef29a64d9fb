"""Tests for model accuracy on held-out data and for data leakage."""

import random
from datetime import date, timedelta
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    MONDAY,
    bar,
    make_df,
    make_received_df,
    series,
    make_staging_df,
)
from tests.comparing import assert_same_rows, run_sql
from tickermart.crosscheck import load_statement
from tickermart.models import queries
from tickermart.models.anomalies import rank_anomalous_bars
from tickermart.models.forecasts import forecast_volatility, forecast_volume
from tickermart.models.imputation import impute_prices
from tickermart.models.linear import fit_linear
from tickermart.models.segments import FEATURES, assign_segments
from tickermart.operators.daily import daily_bars, complete_daily_bars
from tickermart.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def odd_daily(spark, odd_snapshot):
    return complete_daily_bars(Snapshot(spark, odd_snapshot).staging_bars)


def test_linear_fit_recovers_coefficients_and_handles_empty_input(spark):
    points = np.random.default_rng(0).normal(size=(2000, 2))
    df = make_df(spark, "a double, b double", points.tolist()).selectExpr(
        "*", "0D AS flat", "1 + 2 * a - 3 * b AS y"
    )
    prediction, empty_prediction = (
        fit_linear(train_df, ["a", "b", "flat"], ["y"])["y"]
        for train_df in (df, df.limit(0))
    )
    max_error, max_empty_prediction = df.agg(
        F.max(F.abs(prediction - F.col("y"))), F.max(F.abs(empty_prediction))
    ).first()
    assert max_error < 0.05 and max_empty_prediction == 0


@pytest.mark.parametrize(
    ("query", "facts", "bound"),
    [
        (queries.forecast_daily_volume, "daily_volumes_to_forecast", 0.92),
        (queries.forecast_weekly_volatility, "weekly_volatilities_to_forecast", 0.9),
    ],
)
def test_forecast_beats_naive_baseline(spark, sample_snapshot, query, facts, bound):
    result = query(spark, sample_snapshot).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"),
        run_sql(load_statement("models", facts), sample_snapshot),
    )
    forecasts = result.to_pandas()
    assert np.isfinite(forecasts.predicted).all() and (forecasts.predicted >= 0).all()
    assert (forecasts.predicted - forecasts.actual).abs().mean() <= bound * (
        forecasts.baseline - forecasts.actual
    ).abs().mean()


@pytest.mark.parametrize(
    ("forecast", "day"),
    [(forecast_volume, "date"), (forecast_volatility, "week_start")],
)
def test_forecast_has_no_lookahead_bias(odd_daily, forecast, day):
    monday = date(2015, 11, 2)
    factor = F.when(F.col("date") >= monday, F.dayofmonth("date")).otherwise(1)
    perturbed_df = odd_daily.withColumns(
        {column: F.col(column) * factor for column in ("volume", "close", "high")}
    )
    before, after = (
        forecast(daily_df, date(2015, 10, 5))
        .where(F.col(day) <= monday)
        .select("name", day, "predicted")
        .toArrow()
        for daily_df in (odd_daily, perturbed_df)
    )
    assert before.num_rows
    assert_same_rows(before, after)


def test_imputed_prices_are_consistent_and_beat_close_baseline(spark, sample_snapshot):
    price_cols = ["open", "high", "low"]
    imputed = (
        queries.impute_missing_prices(spark, sample_snapshot)
        .toArrow()
        .to_pandas()
        .set_index(["name", "date"])
    )
    observed = (
        run_sql(load_statement("operators", "daily_bars"), sample_snapshot)
        .to_pandas()
        .set_index(["name", "date"])
    )
    holdout_mask = np.array([day.day == 15 for _, day in observed.index])
    held_out = observed[(observed[price_cols] > 0).all(axis=1) & holdout_mask]
    assert sorted(imputed.index[imputed.held_out]) == sorted(held_out.index)
    assert sorted(imputed.index[~imputed.held_out]) == sorted(
        observed.index[observed[price_cols].isna().all(axis=1)]
    )
    assert (
        (imputed.low > 0).all()
        and np.isfinite(imputed.high).all()
        and (imputed.close == observed.close[imputed.index]).all()
    )
    assert (
        imputed.open.between(imputed.low, imputed.high).all()
        and imputed.close.between(imputed.low, imputed.high).all()
    )

    def mean_clipped_log_error(estimates: pd.DataFrame) -> float:
        return np.minimum(
            np.abs(np.log(estimates.to_numpy() / held_out[price_cols].to_numpy())), 0.1
        ).mean()

    assert mean_clipped_log_error(
        imputed.loc[held_out.index, price_cols]
    ) <= 0.6 * mean_clipped_log_error(held_out[["close"] * 3])


def test_held_out_prices_do_not_leak_into_imputation(odd_daily):
    perturbed_df = odd_daily.withColumns(
        {p: F.expr(f"if(day(date) = 15, {p} * 1.05, {p})") for p in ("open", "high")}
    )
    assert_same_rows(
        impute_prices(odd_daily).toArrow(), impute_prices(perturbed_df).toArrow()
    )


def test_segments_converge_with_low_inertia(spark, sample_snapshot):
    result = queries.segment_tickers(spark, sample_snapshot).toArrow()
    assert_same_rows(
        result.drop_columns("segment"),
        run_sql(load_statement("models", "ticker_traits"), sample_snapshot),
    )
    tickers = result.to_pandas()
    points = tickers[list(FEATURES)] / tickers[list(FEATURES)].std()
    centroids = points.groupby(tickers.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == tickers.segment).mean() >= 0.95
    assert (
        squared_distances[tickers.index, tickers.segment].sum()
        <= 0.55 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    bars = [
        row
        for name, price in (("A", 1.0), ("B", 1.0), ("C", 9.0))
        for row in series([price] * 21, name)
    ]
    segments = {
        row.name: row.segment
        for row in assign_segments(daily_bars(make_staging_df(spark, bars))).collect()
    }
    assert segments["A"] == segments["B"] != segments["C"]


def test_injected_anomalies_rank_above_all_normal_bars(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(6)

    def make_normal_bar(day_offset: int, name: str = "A") -> dict:
        open_price, close_price = (100 * rng.gauss(1, 0.01) for _ in range(2))
        prices = {
            "open": open_price,
            "close": close_price,
            "high": max(open_price, close_price) * 1.005,
            "low": min(open_price, close_price) * 0.995,
        }
        return bar(
            name=name,
            date=MONDAY + timedelta(day_offset),
            volume=int(rng.lognormvariate(10, 0.3)),
            **prices,
        )

    anomalies = {
        "price_level": make_normal_bar(200)
        | {"open": 1000.0, "close": 1001.0, "high": 1010.0, "low": 990.0},
        "volume": make_normal_bar(200) | {"volume": 10**9},
        "range": make_normal_bar(200) | {"high": 160.0},
        "null_key": make_normal_bar(200) | {"name": None},
        "missing_price": make_normal_bar(200) | {"open": nan},
        "impossible_value": make_normal_bar(200) | {"low": 0.0},
    }
    staging_df = make_staging_df(
        spark,
        [*(make_normal_bar(day) for day in range(200)), bar(None), bar(1e9, date=None)],
    )
    incoming = [
        *anomalies.values(),
        make_normal_bar(200, "NEW"),
        *(make_normal_bar(day) for day in range(180, 230)),
    ]
    ranked = (
        rank_anomalous_bars(make_received_df(spark, incoming), staging_df)
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(incoming) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert {row.row_id: row.reason for row in ranked[: len(anomalies)]} == dict(
        enumerate(anomalies)
    )
