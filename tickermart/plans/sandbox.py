"""Run jobs that write data against an isolated copy of a snapshot."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickermart.errors import InputRejectedError
from tickermart.plans.database import DatabaseMart
from tickermart.plans.mart import Mart
from tickermart.schemas import FACT, STAGING
from tickermart.scratch import new_scratch_path
from tickermart.session import use_default_settings, run_concurrently
from tickermart.sources.database import Database
from tickermart.sources.dialects import SqlTable
from tickermart.sources.embedded import embedded_database
from tickermart.sources.file_tasks import write_files
from tickermart.sources.filesystem import Folder
from tickermart.sources.snapshot import Snapshot
from tickermart.sources.table import REWRITE_SETTINGS, PartitionGrain

log = logging.getLogger(__name__)

# A fixed run time keeps job results on a snapshot reproducible.
RUN_TIME = datetime(2024, 2, 1)

DATABASE_SETTING = "spark.tickermart.jdbcUrl"


class Sandbox:
    """An empty mart and landing folder in shared cluster storage, to be populated from a snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        snapshot_folder: str,
        grain: PartitionGrain = PartitionGrain.MONTH,
    ):
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_folder)
        root = new_scratch_path(spark, "sandbox")
        self.mart = Mart(spark, f"{root}/mart", grain)
        self.folder = f"{root}/landing"

    def restore(self, *tables: str) -> "Sandbox":
        """Restore the named snapshot tables concurrently: staging and fact to the mart, files to the landing folder.

        Rows are copied without a shuffle, so each task writes a file for every month it reads.
        """
        snapshot = self.snapshot
        steps = {
            "staging_bars": lambda: self.mart.open(STAGING).commit(
                in_place=snapshot.staging_bars
            ),
            "weekly_fact": lambda: self.mart.open(FACT).commit(
                in_place=snapshot.weekly_fact
            ),
            "landing_files": lambda: self.deliver_files(snapshot.landing_files),
            "arriving_files": lambda: self.deliver_files(snapshot.arriving_files),
        }
        # Apply the settings once for all threads so they do not revert each other's changes.
        with use_default_settings(self.spark, REWRITE_SETTINGS):
            run_concurrently(self.spark, (steps[table] for table in tables))
        return self

    def deliver_files(self, files_df: DataFrame) -> None:
        """Write each (file, content) row as a file in the landing folder. The writes run on the executors."""
        folder = Folder(self.spark, self.folder)
        folder.create()
        files_df.selectExpr("file", "binary(content)").foreachPartition(
            partial(write_files, folder.uri)
        )

    @contextmanager
    def database_mart(
        self,
        database: Database | None = None,
        with_fact: bool = False,
        column_mapping: Mapping[str, str] | None = None,
    ) -> Iterator[DatabaseMart]:
        """Yield a mart with the snapshot's staging and, optionally, fact data in SQL tables dropped on exit.

        Uses `database` if given, then the `spark.tickermart.jdbcUrl` setting, and otherwise an in-process
        embedded database, which only works on a single machine. `column_mapping` overrides the column
        names used in the SQL tables.
        """
        with ExitStack() as cleanup:
            if database is None:
                url = self.spark.conf.get(DATABASE_SETTING, None)
                database = (
                    Database(self.spark, url)
                    if url
                    else cleanup.enter_context(embedded_database(self.spark))
                )
            suffix = uuid.uuid4().hex[:12]
            tables = (
                SqlTable(f"{name}_{suffix}", column_mapping or {})
                for name in ("staging", "fact")
            )
            mart = DatabaseMart(database, *tables)
            mart.create_staging(self.snapshot.staging_bars)
            cleanup.callback(database.drop, mart.staging_table)
            if with_fact:
                mart.create_fact(self.snapshot.weekly_fact)
                cleanup.callback(database.drop, mart.fact_table)
            yield mart


@contextmanager
def refusal_logged() -> Iterator[None]:
    """Log and suppress `InputRejectedError` so callers can still return the unchanged tables."""
    try:
        yield
    except InputRejectedError as error:
        log.warning("Refused: %s", error)
