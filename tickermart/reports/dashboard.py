"""Pre-aggregated tables that let a dashboard avoid scanning the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.calendar import week_key_order
from tickermart.reports.fact import (
    TOTALS_SCHEMA,
    has_week_key,
    parse_volume,
    build_subtotal_aggs,
    build_total_aggs,
)
from tickermart.schemas import TableLayout

DASHBOARD = TableLayout(
    "dashboard",
    f"panel string, label string, sort_key bigint, {TOTALS_SCHEMA}, first_week string, last_week string",
    sort=("panel", "sort_key", "label"),
)

# Maps each panel to the SQL expressions for its row label and sort key.
PANELS = {
    "headline": ("'all'", "0"),
    "by_month": ("left(year_week, 6)", "week_order div 1000"),
    "by_week": ("year_week", "week_order"),
    "by_ticker": ("ticker", "0"),
    "by_volume_band": (
        "coalesce('below 1' || repeat('0', digits), 'unreadable')",
        "coalesce(digits, 99)",
    ),
}


def build_dashboard_panels(fact_df: DataFrame) -> DataFrame:
    """Aggregate to one row per panel (see `PANELS`) and label. Consumers should sort by `sort_key`, then `label`.

    All panels have the same measures: fact row and ticker counts, total volume, the four mean prices,
    and the chronologically first and last week. Rows with malformed week keys are excluded.
    """
    stack_args = ", ".join(
        f"'{panel}', {label}, bigint({sort_key})"
        for panel, (label, sort_key) in PANELS.items()
    )
    return (
        fact_df.where(has_week_key())
        .groupBy(
            F.col("name").alias("ticker"),
            "year_week",
            F.length(parse_volume().cast("string")).alias("digits"),
        )
        .agg(*build_subtotal_aggs())
        .withColumn("week_order", week_key_order())
        .selectExpr(
            "*", f"stack({len(PANELS)}, {stack_args}) AS (panel, label, sort_key)"
        )
        .groupBy("panel", "label", "sort_key")
        .agg(
            *build_total_aggs("ticker"),
            F.expr("lpad(min_by(int(year_week), week_order), 8, '0') AS first_week"),
            F.expr("lpad(max_by(int(year_week), week_order), 8, '0') AS last_week"),
        )
    )
