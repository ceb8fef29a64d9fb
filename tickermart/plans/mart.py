"""Locate and open a mart's tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickermart.schemas import FACT, STAGING, TableLayout
from tickermart.sources.table import PartitionGrain, StoredTable


@dataclass(frozen=True)
class Mart:
    """A set of tables, each stored in a subdirectory of `root` named after the table.

    Attributes:
        grain: Time partition granularity for new tables.
        buckets: Number of ticker buckets per time partition. Aim for about 1 GB per bucket.
        locations: Location overrides by table name, such as `{"fact": "s3a://reports/fact"}`.
    """

    spark: SparkSession
    root: str
    grain: PartitionGrain = PartitionGrain.MONTH
    buckets: int = 1
    locations: Mapping[str, str] = field(default_factory=dict)

    def open(self, layout: TableLayout) -> StoredTable:
        """Open the table's latest version, which is empty if nothing has been committed."""
        location = self.locations.get(layout.name, f"{self.root}/{layout.name}")
        return StoredTable.open(self.spark, location, layout, self.grain, self.buckets)

    def read(self, layout: TableLayout) -> DataFrame:
        return self.open(layout).read()

    def create(self) -> None:
        """Create empty staging and fact tables with their declared schemas if they do not exist."""
        for layout in (STAGING, FACT):
            table = self.open(layout)
            if table.version == 0:
                table.commit()

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/streams/{stream_name}"
