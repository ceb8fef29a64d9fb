"""Point-in-time history of received bars: bar versions and prices as of each load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import finite_or_null
from tickermart.operators.daily import TICKER_DAY_KEY, replace_nan_prices
from tickermart.operators.pinning import pin
from tickermart.operators.slices import assign_range_slices
from tickermart.schemas import PRICES, RECEIPT_ORDER
from tickermart.scratch import checkpoint


def build_bar_versions(received: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's daily bar, with version numbers and validity intervals.

    A row starts a new version if its prices or volume differ from the previously received row; NaN
    is treated as null. A single ticker and day may be too large for one task, so versions are
    computed within range slices of the receipt order, then reconciled across slice boundaries.
    """
    bars = replace_nan_prices(received.where(all_not_null(TICKER_DAY_KEY))).select(
        *TICKER_DAY_KEY, *RECEIPT_ORDER, F.struct(*PRICES, "volume").alias("bar")
    )
    slice_window = Window.partitionBy(*TICKER_DAY_KEY, "slice").orderBy(*RECEIPT_ORDER)
    slice_versions = checkpoint(
        assign_range_slices(bars, [*TICKER_DAY_KEY, *RECEIPT_ORDER])
        .withColumn("bar_before", F.lag("bar").over(slice_window))
        .where("NOT bar <=> bar_before")
        .select(
            *TICKER_DAY_KEY,
            "slice",
            "bar",
            F.col("received_at").alias("valid_from"),
            F.lead("received_at").over(slice_window).alias("valid_to"),
            F.row_number().over(slice_window).alias("local_no"),
        )
    )
    return (
        slice_versions.join(
            F.broadcast(_resolve_slice_boundaries(slice_versions)),
            [*TICKER_DAY_KEY, "slice"],
            "left",
        )
        .where("local_no > 1 OR continues IS NOT TRUE")
        .selectExpr(
            *TICKER_DAY_KEY,
            "int(local_no + coalesce(shift, 0)) AS version_no",
            "bar.*",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )


def _resolve_slice_boundaries(slice_versions: DataFrame) -> DataFrame:
    """Compute version adjustments for each ticker and day that spans multiple slices.

    Only a slice's first and last day can cross a boundary, so there are at most two rows per slice.
    Each records whether the first version duplicates the previous one (`continues`), the version
    number offset (`shift`), and the start of the next version in a later slice (`next_start`).
    """
    day_window = Window.partitionBy(*TICKER_DAY_KEY)
    ordered_window = day_window.orderBy("slice")
    later_slices_window = day_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        slice_versions.where("local_no = 1 OR valid_to IS NULL")
        .groupBy(*TICKER_DAY_KEY, "slice")
        .agg(
            F.expr("max(local_no) AS n_local"),
            F.expr("min_by(struct(bar, valid_from, valid_to), local_no) AS head"),
            F.expr("max_by(bar, local_no) AS last_bar"),
        )
        .withColumns(
            {
                "n_slices": F.count("*").over(day_window),
                "continues": F.col("head.bar").eqNullSafe(
                    F.lag("last_bar").over(ordered_window)
                ),
            }
        )
        .where("n_slices > 1")
        .select(
            *TICKER_DAY_KEY,
            "slice",
            "continues",
            (
                F.expr("sum(n_local - int(continues))").over(ordered_window)
                - F.col("n_local")
            ).alias("shift"),
            F.expr("min(if(continues, head.valid_to, head.valid_from))")
            .over(later_slices_window)
            .alias("next_start"),
        )
    )


def prices_as_of_loads(received: DataFrame) -> DataFrame:
    """Return each ticker's latest close as of each load's end time (its last `received_at`).

    To avoid a cross join with the loads, each row is assigned to the first end time at or after its
    receipt. The latest row per ticker and end time is then selected and forward-filled.
    """
    loads = pin(_get_load_end_times(received))
    # Explode each interval into the dates it overlaps to turn the range join into an equi-join.
    intervals = loads.rows.where("first_of_step").selectExpr(
        "step",
        "last_step",
        "after",
        "known_at",
        "explode(sequence(date(after), date(known_at))) AS received_on",
    )
    ticker_window = Window.partitionBy("name").orderBy("step")
    return (
        received.where(
            all_not_null(TICKER_DAY_KEY) & finite_or_null("close").isNotNull()
        )
        .withColumn("received_on", F.expr("date(received_at)"))
        .join(pin(intervals).as_join_side(), "received_on")
        .where("received_at > after AND received_at <= known_at")
        .groupBy("name", "step", "last_step")
        .agg(F.max(F.struct("date", *RECEIPT_ORDER, "close", "volume")).alias("best"))
        .withColumns(
            {
                "best": F.max("best").over(ticker_window),
                "next_step": F.lead("step").over(ticker_window),
            }
        )
        .withColumn(
            "step",
            F.expr("explode(sequence(step, coalesce(next_step - 1, last_step)))"),
        )
        .join(
            loads.as_join_side(loads.rows.select("step", "batch_no", "known_at")),
            "step",
        )
        .select(
            "batch_no", "name", "known_at", "best.date", "best.close", "best.volume"
        )
    )


def _get_load_end_times(received: DataFrame) -> DataFrame:
    """Return one row per load. `step` ranks the distinct end times and covers (`after`, `known_at`].

    The unpartitioned windows sort only these summary rows, never the bars.
    """
    over_clause = "OVER (ORDER BY known_at, batch_no)"
    return (
        received.groupBy("batch_no")
        .agg(
            F.max("received_at").alias("known_at"),
            F.min("received_at").alias("opened_at"),
        )
        .selectExpr(
            "batch_no",
            "known_at",
            "dense_rank() OVER (ORDER BY known_at) AS step",
            f"coalesce(lag(known_at) {over_clause}, min(opened_at) OVER () - INTERVAL 1 SECOND) AS after",
        )
        .selectExpr(
            "*", "after < known_at AS first_of_step", "max(step) OVER () AS last_step"
        )
    )
