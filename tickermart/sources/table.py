"""Versioned Parquet tables with atomic commits.

Plain Parquet folders have no transactions, so a partially failed overwrite loses data. These tables use
copy-on-write: a job never modifies existing files. It writes the changed partitions to a new folder,
then publishes a small manifest that maps every partition to its folders:

    <table>/data/<write id>/period=<partition>/*.parquet
    <table>/versions/<number>.json

A partition holds the rows for one period and one ticker hash bucket. Its ID is
`period * buckets + bucket`, where the period is yyyyMM or yyyy. Readers use the latest manifest.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermart.errors import ConcurrentWriteError
from tickermart.functions.calendar import UNKNOWN_MONTH
from tickermart.schemas import TableLayout
from tickermart.session import use_default_settings
from tickermart.sources.filesystem import Folder, escape_glob, use_small_file_settings

# Maximum number of commit markers a table retains per prefix, such as 'run/...'.
MARKS_PER_KIND = 256

# Each task sorts the rows it rewrites, and Spark's default 128 MB Parquet split expands to about 1 GB.
REWRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": 32 * 1024 * 1024}


class PartitionGrain(StrEnum):
    """Partition granularity. Monthly keeps rewrites small; yearly avoids tiny files in small tables."""

    MONTH = "month"
    YEAR = "year"

    def period(self, month: int) -> int:
        return month if self is PartitionGrain.MONTH else month // 100

    def months(self, periods: Collection[int]) -> set[int]:
        if self is PartitionGrain.MONTH:
            return set(periods)
        return {
            year * 100 + month if year else 0
            for year in periods
            for month in range(1, 13)
        }


@dataclass(frozen=True)
class StoredTable:
    """An immutable version of a table. `commit` returns the next version.

    Attributes:
        buckets: Number of ticker hash buckets per period. A late-arriving row rewrites only one bucket.
        version: Number of commits. Version 0 is the empty table before the first commit.
        writes: Mapping from each partition to the IDs of the writes that contain its rows.
        marks: Commit markers that record job progress atomically with the data, so that a restarted
            job can determine exactly what was applied.
        scope: If set, restricts `read` and `commit` to these partitions; see `around`.
    """

    spark: SparkSession
    location: str
    layout: TableLayout
    grain: PartitionGrain = PartitionGrain.MONTH
    buckets: int = 1
    version: int = 0
    writes: Mapping[int, list[str]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    scope: frozenset[int] | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        layout: TableLayout,
        grain: PartitionGrain = PartitionGrain.MONTH,
        buckets: int = 1,
    ) -> "StoredTable":
        """Open the table's latest version. `grain` and `buckets` apply only if the table does not exist yet."""
        if not 1 <= buckets <= 2048:
            raise ValueError(f"A table has from 1 to 2048 buckets, not {buckets}.")
        empty_table = cls(
            spark,
            str(location),
            layout,
            grain,
            max(buckets, layout.buckets) if "name" in layout.types else 1,
        )
        manifest_names = (
            entry.name
            for entry in empty_table._manifests.entries()
            if entry.name.endswith(".json")
        )
        return empty_table.at_version(
            max((int(name.removesuffix(".json")) for name in manifest_names), default=0)
        )

    def at_version(self, version: int) -> "StoredTable":
        if version == 0:
            return replace(self, version=0, writes={}, marks={})
        if not self._manifests.exists(_manifest_name(version)):
            raise ValueError(f"{self.location} has no version {version}.")
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        if manifest["columns"] != self.layout.types:
            raise ValueError(
                f"{self.location} is not a {self.layout.name} table: it has {manifest['columns']}"
            )
        writes = {
            int(partition): write_ids
            for partition, write_ids in manifest["writes"].items()
        }
        partition_spec = {
            "grain": PartitionGrain(manifest["grain"]),
            "buckets": manifest.get("buckets", 1),
        }
        return replace(
            self,
            **partition_spec,
            version=version,
            writes=writes,
            marks=manifest["marks"],
        )

    @property
    def months(self) -> set[int]:
        """The months in which the table may have rows."""
        return self._months_of(self.writes)

    @property
    def bucket(self) -> str | None:
        """The SQL expression for a row's hash bucket, or None if the table has a single bucket."""
        return f"pmod(xxhash64(name), {self.buckets})" if self.buckets > 1 else None

    def months_changed_since(self, version: int) -> set[int]:
        """Return the months whose rows may have changed since the given version."""
        previous_writes = self.at_version(version).writes
        return self._months_of(
            {
                p
                for p in {*previous_writes, *self.writes}
                if previous_writes.get(p) != self.writes.get(p)
            }
        )

    def around(self, rows: DataFrame) -> "StoredTable":
        """Scope a bucketed table to the partitions of `rows`, so other buckets are neither read nor replaced."""
        if self.buckets == 1:
            return self
        affected_partitions = rows.selectExpr(self._partition).distinct().toArrow()
        return replace(self, scope=frozenset(affected_partitions["period"].to_pylist()))

    def read(
        self, months: Collection[int] | None = None, *, with_position: bool = False
    ) -> DataFrame:
        """Read the given months, or all rows by default. Other partitions are pruned before file listing.

        `with_position` adds a `position` column that distinguishes duplicate rows.
        """
        months = self.months if months is None else self.months.intersection(months)
        partitions = sorted(self._partitions_of(months))
        paths = [
            escape_glob(f"{self.location}/data/{write_id}/period={p}")
            for p in partitions
            for write_id in self.writes[p]
        ]
        if not paths:
            position_field = (
                {"position": "struct<row_index: bigint, file_path: string>"}
                if with_position
                else {}
            )
            null_exprs = (
                f"cast(NULL AS {data_type}) AS `{name}`"
                for name, data_type in (self.layout.types | position_field).items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        with use_small_file_settings(self.spark):
            df = self.spark.read.schema(self.layout.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        if with_position:
            df = df.withColumn(
                "position", F.struct("_metadata.row_index", "_metadata.file_path")
            )
        if not self._months_of(partitions) <= months:
            df = df.where(self.layout.in_months(months))
        return df

    def commit(
        self,
        rows: DataFrame | None = None,
        *,
        replacing: Collection[int] = (),
        in_place: DataFrame | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> "StoredTable":
        """Atomically drop the months in `replacing`, append rows and record commit markers.

        Args:
            rows: Rows to append. They are rebalanced first to produce well-sized files.
            in_place: Additional rows to append without a shuffle. Use this for rows that are already
                partitioned by month, such as those that come directly from `read`.

        Raises:
            ConcurrentWriteError: This is no longer the latest version.
        """
        replaced_partitions = self._partitions_of(replacing)
        dfs = [] if rows is None else [self._regrouped(rows)]
        if in_place is not None:
            dfs.append(self._with_partition(in_place))
        if retained_months := self._months_of(replaced_partitions).difference(
            replacing
        ):
            dfs.append(self._with_partition(self.read(retained_months)))

        writes = {
            partition: list(write_ids)
            for partition, write_ids in self.writes.items()
            if partition not in replaced_partitions
        }
        if dfs:
            write_id = uuid.uuid4().hex
            output_df = reduce(DataFrame.union, dfs)
            with use_default_settings(
                output_df.sparkSession, {} if in_place is None else REWRITE_SETTINGS
            ):
                for partition in self._write(output_df, write_id):
                    writes.setdefault(partition, []).append(write_id)
        return self._publish(writes, _merge_commit_markers(self.marks, marks or {}))

    def overwrite(
        self, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> "StoredTable":
        """Replace every row."""
        return self.commit(rows, replacing=self.months, marks=marks)

    @cached_property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.location}/versions")

    @property
    def _partition(self) -> str:
        period_expr = (
            self.layout.month
            if self.grain is PartitionGrain.MONTH
            else f"({self.layout.month}) div 100"
        )
        return f"int(({period_expr}) * {self.buckets} + {self.bucket or 0}) AS period"

    def _months_of(self, partitions: Collection[int]) -> set[int]:
        return self.grain.months(
            {partition // self.buckets for partition in partitions}
        )

    def _partitions_of(self, months: Collection[int]) -> set[int]:
        periods = {self.grain.period(month) for month in months}
        scoped_partitions = (
            self.writes.keys()
            if self.scope is None
            else self.writes.keys() & self.scope
        )
        return {
            partition
            for partition in scoped_partitions
            if partition // self.buckets in periods
        }

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        cast_exprs = (
            f"cast(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.layout.types.items()
        )
        return rows.selectExpr(*cast_exprs, self._partition)

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing. Unlike repartitioning, this splits large partitions across tasks."""
        rebalance_columns = (
            ()
            if (self.layout.month, self.buckets) == (UNKNOWN_MONTH, 1)
            else ("period",)
        )
        return self._with_partition(rows).hint("rebalance", *rebalance_columns)

    def _write(self, rows: DataFrame, write_id: str) -> list[int]:
        """Write rows to a new folder and return the IDs of the partitions written."""
        output_path = f"{self.location}/data/{write_id}"
        rows.sortWithinPartitions("period", *self.layout.sort).write.partitionBy(
            "period"
        ).parquet(output_path)
        names = (entry.name for entry in Folder(self.spark, output_path).entries())
        return [
            int(name.removeprefix("period="))
            for name in names
            if name.startswith("period=")
        ]

    def _publish(
        self, writes: Mapping[int, list[str]], marks: Mapping[str, Any]
    ) -> "StoredTable":
        version = self.version + 1
        table_metadata = {
            "columns": self.layout.types,
            "grain": self.grain,
            "buckets": self.buckets,
        }
        manifest = table_metadata | {"writes": writes, "marks": marks}
        if not self._manifests.publish_text(
            _manifest_name(version), json.dumps(manifest, indent=1)
        ):
            raise ConcurrentWriteError(
                f"Another job committed version {version} of {self.location} first."
            )
        return replace(self, version=version, writes=writes, marks=marks, scope=None)


def _merge_commit_markers(
    existing_markers: Mapping[str, Any], new_markers: Mapping[str, Any]
) -> dict[str, Any]:
    """Merge commit markers from oldest to newest, retaining the latest `MARKS_PER_KIND` for each prefix."""
    markers = {
        key: value for key, value in existing_markers.items() if key not in new_markers
    } | dict(new_markers)
    prefix_counts = Counter(key.rpartition("/")[0] for key in markers)
    for key in list(markers):
        if prefix_counts[prefix := key.rpartition("/")[0]] > MARKS_PER_KIND:
            prefix_counts[prefix] -= 1
            del markers[key]
    return markers


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
