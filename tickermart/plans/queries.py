"""Entry points for running the batch jobs against a snapshot.

Each function takes the snapshot directory, runs the job on an isolated copy (see `sandbox`) and returns
the resulting table. If the input is rejected, the error is logged and the table is returned unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from tickermart.functions.fields import LENIENT_PARSE_OPTIONS, ParseOptions
from tickermart.operators.history import prices_as_of_loads
from tickermart.operators.weekly_means import (
    compute_means_by_ticker,
    compute_means_by_volume,
    add_calendar_columns,
)
from tickermart.plans import corrections, upkeep
from tickermart.plans.full_run import load_and_refresh
from tickermart.plans.replay import replay_quarantine
from tickermart.plans.sandbox import RUN_TIME, Sandbox, refusal_logged
from tickermart.schemas import BAR_SCHEMA, FACT, STAGING
from tickermart.scratch import checkpoint
from tickermart.sources.database import Database
from tickermart.sources.folder import list_files, read_bars
from tickermart.sources.snapshot import Snapshot


def list_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files in the landing folder, flagging those a load would read."""
    return list_files(spark, Sandbox(spark, sf_dir).restore("landing_files").folder)


def read_landing_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all bars in the landing folder with their source files, or no rows if the folder is rejected."""
    with refusal_logged():
        return read_bars(
            spark, Sandbox(spark, sf_dir).restore("landing_files").folder
        ).rows
    return spark.createDataFrame([], f"file string, {BAR_SCHEMA}")


def bars_with_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staging bars since the cutoff date with calendar columns and the week key added."""
    return add_calendar_columns(Snapshot(spark, sf_dir).staging_bars)


def weekly_volume_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expected fact rows: mean prices per week key, ticker and volume."""
    return compute_means_by_volume(Snapshot(spark, sf_dir).staging_bars)


def weekly_ticker_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean prices per week key and ticker, without grouping by volume."""
    return compute_means_by_ticker(Snapshot(spark, sf_dir).staging_bars)


def load_folder_and_refresh_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: load the landing folder, then refresh and return the fact table."""
    sandbox = Sandbox(spark, sf_dir).restore(
        "landing_files", "staging_bars", "weekly_fact"
    )
    with refusal_logged():
        load_and_refresh(sandbox.mart, sandbox.folder, RUN_TIME)
    return sandbox.mart.read(FACT)


def first_load_into_empty_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landing folder into an empty mart and return the fact table."""
    sandbox = Sandbox(spark, sf_dir).restore("landing_files")
    sandbox.mart.create()
    with refusal_logged():
        load_and_refresh(sandbox.mart, sandbox.folder, RUN_TIME)
    return sandbox.mart.read(FACT)


def resume_after_failed_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the main job after the load, resume it, and return control totals per table and ticker."""
    sandbox = Sandbox(spark, sf_dir).restore(
        "landing_files", "staging_bars", "weekly_fact"
    )
    with refusal_logged():
        load_and_refresh(
            sandbox.mart,
            sandbox.folder,
            RUN_TIME,
            run_id="resumed",
            stop_after_load=True,
        )
        load_and_refresh(sandbox.mart, sandbox.folder, RUN_TIME, run_id="resumed")
    return upkeep.compute_control_totals(sandbox.mart, RUN_TIME)


def merge_batches_in_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge or reject each pending batch in order and return the staging table."""
    sandbox = Sandbox(spark, sf_dir).restore("staging_bars")
    corrections.merge_backlog(sandbox.mart, sandbox.snapshot.bar_batches)
    return sandbox.mart.read(STAGING)


def merge_update_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply corrections to existing bars and return the staging table."""
    sandbox = Sandbox(spark, sf_dir).restore("staging_bars")
    corrections.correct_stored_bars(
        sandbox.mart, sandbox.snapshot.bar_batches, RUN_TIME
    )
    return sandbox.mart.read(STAGING)


def merge_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert missing bars and return the staging table."""
    sandbox = Sandbox(spark, sf_dir).restore("staging_bars")
    corrections.add_missing_bars(sandbox.mart, sandbox.snapshot.bar_batches, RUN_TIME)
    return sandbox.mart.read(STAGING)


def merge_by_date_and_ticker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staging after an upsert in which a restated volume replaces the old bar."""
    sandbox = Sandbox(spark, sf_dir).restore("staging_bars")
    corrections.replace_days(sandbox.mart, sandbox.snapshot.bar_batches, RUN_TIME)
    return sandbox.mart.read(STAGING)


def merge_with_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest received bars and return the change feed of inserted, updated and unchanged rows."""
    sandbox = Sandbox(spark, sf_dir).restore("staging_bars")
    corrections.merge_and_publish_changes(
        sandbox.mart, sandbox.snapshot.bar_batches, RUN_TIME, run_id="first"
    )
    return sandbox.mart.read(corrections.CHANGE_FEED).drop("run_id")


def incremental_fact_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the received bars, refresh only the affected groups and return the fact table."""
    sandbox = Sandbox(spark, sf_dir).restore("staging_bars", "weekly_fact")
    corrections.merge_and_refresh(sandbox.mart, sandbox.snapshot.bar_batches, RUN_TIME)
    return sandbox.mart.read(FACT)


def compact_restated_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate staging to one bar per ticker and day, archive the rest and return the retained bars."""
    return upkeep.deduplicate_daily_bars(
        Sandbox(spark, sf_dir).restore("staging_bars").mart
    )


def repair_fact_volume_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize volume keys such as '1200.0' to integer form and return the fact table."""
    mart = Sandbox(spark, sf_dir).restore("weekly_fact").mart
    upkeep.repair_volume_keys(mart)
    return mart.read(FACT)


def bar_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each received bar with its validity interval."""
    sandbox = Sandbox(spark, sf_dir)
    upkeep.record_history(sandbox.mart, sandbox.snapshot.bar_batches)
    return sandbox.mart.read(upkeep.HISTORY)


def prices_as_known_at_each_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's latest price as of the end of each load, ignoring later corrections."""
    return prices_as_of_loads(Snapshot(spark, sf_dir).bar_batches)


def database_load_staging(
    spark: SparkSession, sf_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert the landing folder into a SQL database and return its staging table."""
    sandbox = Sandbox(spark, sf_dir).restore("landing_files")
    with sandbox.database_mart(database) as mart:
        with refusal_logged():
            mart.load_folder(sandbox.folder, RUN_TIME)
        return checkpoint(mart.read_staging())


def database_refresh_fact(
    spark: SparkSession, sf_dir: str, database: Database | None = None
) -> DataFrame:
    """Refresh a SQL database's fact table from its staging table and return the result."""
    with Sandbox(spark, sf_dir).database_mart(database, with_fact=True) as mart:
        mart.refresh_fact(RUN_TIME)
        return checkpoint(mart.read_fact())
