"""Forward filling and stock split adjustment for ticker price series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.calendar import is_weekday
from tickermart.operators.daily import ticker_date_window, daily_bars, filter_valid_rows
from tickermart.schemas import PRICES

# Common split and reverse split ratios, in new shares per old share.
SPLIT_RATIOS = (
    5 / 4,
    4 / 3,
    3 / 2,
    2.0,
    5 / 2,
    3.0,
    4.0,
    5.0,
    6.0,
    7.0,
    8.0,
    10.0,
    15.0,
    20.0,
    25.0,
    50.0,
)
SPLIT_RATIOS += tuple(
    1 / old_shares
    for old_shares in (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
)

# Maximum log deviation of the overnight jump from the split ratio, with and without volume confirmation.
_OVERNIGHT_TOLERANCE = 0.05
_STRICT_TOLERANCE = 0.015
# The equivalent tolerance for the first post-split close and for the median close before and after the split.
_LEVEL_TOLERANCE = 0.15
_PRICE_BARS, _VOLUME_BARS = 5, 10
# After a longer trading gap, a split cannot be distinguished from an ordinary price move.
_MAX_GAP_DAYS = 7


def fill_market_days(bars_df: DataFrame) -> DataFrame:
    """Return a close for every market day in each ticker's history, forward-filling days without a bar.

    Market days are the weekdays on which any ticker has a daily bar.
    """
    # Small enough to broadcast: at most one row per calendar day.
    market_days_df = F.broadcast(
        filter_valid_rows(bars_df).where(is_weekday()).select("date").distinct()
    )
    return (
        daily_bars(bars_df)
        .withColumn(
            "until", F.coalesce(F.lead("date").over(ticker_date_window()) - 1, "date")
        )
        .selectExpr(
            "name",
            "close",
            "date AS source_date",
            "explode(sequence(date, until)) AS date",
        )
        .join(market_days_df, "date", "left_semi")
        .selectExpr(
            "name", "date", "close", "source_date", "source_date <> date AS filled"
        )
    )


def adjust_for_splits(daily_df: DataFrame) -> DataFrame:
    """Back-adjust complete daily bars to the share basis of each ticker's latest bar.

    `split_ratio` is set on the first bar after a split: new shares per old share, so 2 for a two-for-one
    split and 0.2 for a one-for-five. `split_factor` is the product of all later ratios; prices are
    divided by it and volume is multiplied by it.
    """
    later_bars_window = (
        Window.partitionBy("name")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        add_split_ratio(daily_df)
        .withColumn(
            "split_factor",
            F.coalesce(F.product("split_ratio").over(later_bars_window), F.lit(1.0)),
        )
        .selectExpr(
            "name",
            "date",
            *(f"{price_col} / split_factor AS {price_col}" for price_col in PRICES),
            "if(split_factor = 1, volume, try_cast(round(volume * split_factor) AS bigint)) AS volume",
            "close AS stored_close",
            "split_ratio",
            "split_factor",
        )
    )


def add_split_ratio(daily_df: DataFrame) -> DataFrame:
    """Add `split_ratio`, which is set on the first bar after a detected split and null elsewhere.

    A split is a jump by one of the `SPLIT_RATIOS` from one close to the next open, within a week, between
    two sustained price levels. This excludes crashes, which open near the previous close, and bad ticks,
    which leave the median of neighbouring bars unchanged. Volume should scale by the same ratio. Otherwise
    the jump must match the ratio almost exactly, be too large for a news-driven move, and not be a power
    of ten, which suggests a decimal point error.
    """
    before_offsets = range(-1, -_VOLUME_BARS - 1, -1)
    after_offsets = range(_VOLUME_BARS)
    ratios_sql = ", ".join(f"{ratio}D" for ratio in SPLIT_RATIOS)
    nearest_ratio = F.expr(
        f"array_min(transform(array({ratios_sql}), r -> struct(abs(jump - ln(r)), r AS ratio))).ratio"
    )
    level_shift = _log_median("before", "close", _PRICE_BARS) - _log_median(
        "after", "close", _PRICE_BARS
    )
    volume_change = _log_median("after", "volume", _VOLUME_BARS) - _log_median(
        "before", "volume", _VOLUME_BARS
    )
    is_split = f"""before[1] IS NOT NULL AND after[1] IS NOT NULL
        AND datediff(date, before[0].date) <= {_MAX_GAP_DAYS}
        AND abs(level - ln(ratio)) <= least({_LEVEL_TOLERANCE}, abs(ln(ratio)) / 2)
        AND abs(ln(before[0].close / close / ratio)) <= {_LEVEL_TOLERANCE}
        AND CASE WHEN volume_change / ln(ratio) BETWEEN 0.5 AND 2 THEN abs(jump - ln(ratio)) <= {_OVERNIGHT_TOLERANCE}
                 WHEN ratio BETWEEN 1 AND 1.4 OR abs(log10(ratio) - rint(log10(ratio))) < 1e-9 THEN false
                 ELSE abs(jump - ln(ratio)) <= {_STRICT_TOLERANCE} END"""
    is_large_jump = F.abs("jump") > _LEVEL_TOLERANCE
    split_metrics = {
        "ratio": nearest_ratio,
        "level": level_shift,
        "volume_change": volume_change,
    }
    return (
        daily_df.withColumns(
            {
                "before": _get_bars_at_offsets(before_offsets),
                "after": _get_bars_at_offsets(after_offsets),
            }
        )
        # Fall back to the close when the open is missing or implausible.
        .withColumn(
            "jump",
            F.expr(
                "ln(before[0].close / if(abs(ln(open) - ln(close)) < 1, open, close))"
            ),
        )
        .withColumns(
            {
                name: F.when(is_large_jump, metric)
                for name, metric in split_metrics.items()
            }
        )
        .selectExpr(*daily_df.columns, f"if({is_split}, ratio, NULL) AS split_ratio")
    )


def _get_bars_at_offsets(offsets: range) -> Column:
    """Return an array of the ticker's bars at the given row offsets, with nulls outside its history."""
    return F.array(
        *(
            F.lead(F.struct("date", "close", "volume"), offset).over(
                ticker_date_window()
            )
            for offset in offsets
        )
    )


def _log_median(bars_col: str, field: str, count: int) -> Column:
    values = f"sort_array(array_compact(slice({bars_col}.{field}, 1, {count})))"
    return F.expr(
        f"ln(get({values}, (size({values}) - 1) div 2) / 2 + get({values}, size({values}) div 2) / 2)"
    )
