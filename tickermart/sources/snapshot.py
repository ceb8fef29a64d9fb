"""Read a snapshot: a mart's state and pending input, exported as five Parquet tables in one folder.

The root of a live mart can also be used as a read-only snapshot of its latest staging and fact tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickermart.schemas import FACT, RECEIVED_SCHEMA, STAGING, TableLayout
from tickermart.sources.filesystem import escape_glob
from tickermart.sources.table import StoredTable

FILES_SCHEMA = "file string, modified_at timestamp_ntz, content string"


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    @property
    def staging_bars(self) -> DataFrame:
        return self._stored("staging_bars", STAGING)

    @property
    def weekly_fact(self) -> DataFrame:
        return self._stored("weekly_fact", FACT)

    @property
    def bar_batches(self) -> DataFrame:
        """Parsed bars pending merge, in numbered batches."""
        return self._read("bar_batches", RECEIVED_SCHEMA)

    @property
    def landing_files(self) -> DataFrame:
        """Contents of the landing folder, one row per file."""
        return self._read("landing_files", FILES_SCHEMA)

    @property
    def arriving_files(self) -> DataFrame:
        """Files from subsequent deliveries, one row per file."""
        return self._read("arriving_files", FILES_SCHEMA)

    def _stored(self, table_name: str, layout: TableLayout) -> DataFrame:
        live_table = StoredTable.open(
            self.spark, f"{self.folder}/{layout.name}", layout
        )
        return (
            live_table.read()
            if live_table.version
            else self._read(table_name, layout.schema)
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{table_name}.parquet")
        )
