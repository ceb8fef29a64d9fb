"""Load and refresh jobs for a mart whose staging and fact tables are in a SQL database."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tickermart.functions.fields import DEFAULT_PARSE_OPTIONS, ParseOptions
from tickermart.operators.merge import FACT_RULE, STAGING_RULE
from tickermart.operators.weekly_means import compute_means_by_volume
from tickermart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    CUTOFF_DATE,
    FACT,
    FACT_KEY,
    STAGING,
)
from tickermart.scratch import checkpoint, scratch_scope
from tickermart.sources.database import Database
from tickermart.sources.dialects import SqlTable
from tickermart.sources.folder import PRICE_FILE_PATTERN, read_bars


@dataclass(frozen=True)
class DatabaseMart:
    """Staging and fact tables accessed through one connection. Each table update is a single transaction."""

    database: Database
    staging_table: SqlTable = SqlTable("staging")
    fact_table: SqlTable = SqlTable("fact")

    def create_staging(self, df: DataFrame | None = None) -> None:
        self.database.create_table(self.staging_table, STAGING, BAR_KEY, df)

    def create_fact(self, df: DataFrame | None = None) -> None:
        self.database.create_table(self.fact_table, FACT, FACT_KEY, df)

    def read_staging(self, since: date | None = None) -> DataFrame:
        return self.database.read(
            self.staging_table, STAGING, split_by="date", at_least=since
        )

    def read_fact(self) -> DataFrame:
        return self.database.read(self.fact_table, FACT, split_by="year_week")

    @scratch_scope()
    def load_folder(
        self,
        folder: str,
        run_time: datetime,
        *,
        limit: int | None = None,
        pattern: str = PRICE_FILE_PATTERN,
        spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    ) -> None:
        """Upsert all lines from the folder's price files, or from the first `limit` files, into staging.

        Raises:
            InputRejectedError: No price file exists, a line is malformed or cannot be stored, or two lines match one stored row.
        """
        bars = read_bars(self.database.spark, folder, pattern, limit, spelling)
        self.database.merge(self.staging_table, bars.rows, STAGING_RULE, run_time)

    def load_and_refresh(
        self,
        folder: str,
        run_time: datetime,
        *,
        since: date = CUTOFF_DATE,
        pattern: str = PRICE_FILE_PATTERN,
        spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    ) -> None:
        """Load staging and refresh the fact table in two transactions. If the second fails, rerun only `refresh_fact`."""
        self.load_folder(folder, run_time, pattern=pattern, spelling=spelling)
        self.refresh_fact(run_time, since=since)

    @scratch_scope()
    def replace_from_folder(
        self,
        folder: str,
        *,
        pattern: str = PRICE_FILE_PATTERN,
        spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    ) -> None:
        """Overwrite staging with the contents of the folder's price files."""
        bars = read_bars(self.database.spark, folder, pattern, spelling=spelling)
        self.database.overwrite(self.staging_table, bars.rows.select(*BAR_COLUMNS))

    @scratch_scope()
    def refresh_fact(self, run_time: datetime, *, since: date = CUTOFF_DATE) -> None:
        """Read staging from the cutoff date onward, compute the means in Spark and upsert them into the fact table."""
        means = checkpoint(compute_means_by_volume(self.read_staging(since), since))
        self.database.merge(self.fact_table, means, FACT_RULE, run_time)
