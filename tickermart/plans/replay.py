"""Reprocess malformed lines from the quarantine table with more lenient parse options."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.fields import ParseOptions
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.lines import defect, parse_bars, add_bar_columns
from tickermart.operators.merge import STAGING_RULE
from tickermart.operators.pinning import pin
from tickermart.plans.load import QUARANTINE
from tickermart.plans.mart import Mart
from tickermart.plans.merging import merge_into, materialize_batch
from tickermart.schemas import BAR_COLUMNS, BAR_KEY, DELIVERY_ORDER, STAGING
from tickermart.sources.folder import PRICE_FILE_PATTERN, folder_lines

_LINE_COLUMNS = ["file", "line_no", "line"]


def replay_quarantine(
    mart: Mart,
    folder: str,
    run_time: datetime,
    *,
    spelling: ParseOptions,
    pattern: str = PRICE_FILE_PATTERN,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Reparse malformed quarantined lines and upsert those that are now valid and not superseded.

    Returns file, line_no, outcome and the bar columns for each reparsed line. Lines with outcome 'loaded'
    are removed from quarantine; the rest remain as 'damaged', 'null_key' or 'superseded'. Headers and later
    deliveries are read from the folder; lines whose source file is no longer there are skipped. Staging
    records which quarantine version it has merged, so an interrupted run is safe to retry.

    Args:
        spelling: Parse options. Must include the formats accepted by earlier loads, or lines from those
            loads will not be recognized as newer.
        delivered: file and modified_at overrides, for when file system timestamps do not reflect delivery order.
    """
    quarantine = mart.open(QUARANTINE)
    staging = mart.open(STAGING)
    malformed_df = quarantine.read().where("reason = 'damaged'")
    with folder_lines(mart.spark, folder, pattern, delivered) as lines_df:
        outcome_counts = {
            outcome: F.count_if(F.col("outcome") == outcome)
            for outcome in ("loaded", "damaged")
        }
        reparsed = pin(
            _add_replay_outcomes(malformed_df, lines_df, spelling), **outcome_counts
        )

    idempotency_key = f"{quarantine.version} {spelling}"
    if reparsed.metrics["loaded"] and staging.marks.get("replayed") != idempotency_key:
        batch = materialize_batch(
            reparsed.rows.where("outcome = 'loaded'").select(*BAR_COLUMNS)
        )
        merge_into(
            staging, batch, STAGING_RULE, run_time, {"replayed": idempotency_key}
        )
    if reparsed.metrics["damaged"] < reparsed.count:
        outcomes_df = quarantine.read().join(
            reparsed.as_join_side(), _LINE_COLUMNS, "left"
        )
        quarantine.overwrite(
            outcomes_df.withColumn("reason", F.coalesce("outcome", "reason")).where(
                "reason <> 'loaded'"
            )
        )
    return reparsed.rows.drop("line")


def _add_replay_outcomes(
    malformed_df: DataFrame, lines_df: DataFrame, parse_options: ParseOptions
) -> DataFrame:
    headers_df = lines_df.where("is_header").select(
        "file", "modified_at", "header", "places"
    )
    parsed_df = add_bar_columns(malformed_df.join(headers_df, "file"), parse_options)
    reparsed = pin(
        parsed_df.select(
            *_LINE_COLUMNS, "modified_at", *BAR_COLUMNS, defect().alias("defect")
        )
    )

    valid_df = reparsed.rows.where("defect IS NULL")
    delivery_order = F.struct(*DELIVERY_ORDER)
    candidates_df = reparsed.reduced_to(valid_df).narrow(
        parse_bars(lines_df, parse_options).where(defect().isNull()), BAR_KEY
    )
    with_latest_df = join_aggregate(
        valid_df,
        candidates_df.groupBy(*BAR_KEY).agg(F.max(delivery_order).alias("newest")),
        BAR_KEY,
    )
    outcome = F.coalesce(
        "defect",
        F.when(F.col("newest") > delivery_order, "superseded"),
        F.lit("loaded"),
    )
    return (
        with_latest_df.unionByName(
            reparsed.rows.where("defect IS NOT NULL"), allowMissingColumns=True
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            *_LINE_COLUMNS,
            "outcome",
            *(
                f"if(outcome = 'damaged', NULL, {name}) AS {name}"
                for name in BAR_COLUMNS
            ),
        )
    )
