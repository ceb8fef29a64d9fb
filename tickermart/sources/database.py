"""Read and write SQL database tables over JDBC.

Executors transfer rows to and from the database in parallel; the driver only issues SQL statements.
NaN is stored as null. No other value is changed, and values the database cannot store are rejected.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from tickermart.errors import AmbiguousMatchError, UnsupportedValueError
from tickermart.functions.calendar import instant_to_wall_time, wall_time_to_instant
from tickermart.functions.numbers import nan_to_null
from tickermart.operators.merge import MergeRule
from tickermart.schemas import TableLayout
from tickermart.sources.dialects import Dialect, SqlTable, get_dialect

_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from the driver and all executors.

    Attributes:
        properties: JDBC connection properties, such as `user`, `password` and `driver`.
        connections: Maximum number of connections per read or write.
        text_width: Width of newly created text columns, overriding the dialect's default.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_width: int | None = None

    @property
    def dialect(self) -> Dialect:
        return get_dialect(self.url)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def create_table(
        self,
        table: SqlTable,
        layout: TableLayout,
        key_cols: Sequence[str],
        df: DataFrame | None = None,
    ) -> None:
        """Create a table, load `df` if given, then index the key columns. Indexing after the load is faster."""
        self._create(table, layout.types)
        try:
            if df is not None:
                self._fill(table, df, key_cols)
            index_name = f"{table.name.rpartition('.')[2]}_key"
            self.execute(
                f"CREATE INDEX {index_name} ON {table.name} ({', '.join(map(table.quoted, key_cols))})"
            )
        except BaseException:
            self.drop(table)
            raise

    def drop(self, table: SqlTable) -> None:
        self.execute(f"DROP TABLE {table.name}")

    def read(
        self,
        table: SqlTable,
        layout: TableLayout,
        split_by: str,
        at_least: date | str | None = None,
    ) -> DataFrame:
        """Read a table in parallel, using range partitions of `split_by` with similar row counts.

        Args:
            split_by: Partition column. Must have low cardinality, at most that of a date column.
            at_least: Inclusive lower bound on `split_by`, pushed down to the database.
        """
        column = table.quoted(split_by)
        filter_sql = (
            "1 = 1" if at_least is None else f"{column} >= {_to_sql_literal(at_least)}"
        )
        options = {
            **self.properties,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "false",
        }
        predicates = [
            f"{filter_sql} AND ({range_sql})"
            for range_sql in self._ranges(table.name, column, filter_sql)
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=options
        )
        df = df.select(
            *(df[f"`{table.own(name)}`"].alias(name) for name in layout.columns)
        )
        # Externally created tables may use different types, such as decimals for prices.
        casts = {
            name: df[name].cast(data_type) for name, data_type in layout.types.items()
        }
        return df.withColumns(
            casts | self._timestamps(layout.types, instant_to_wall_time)
        )

    def count_by(
        self, table: SqlTable, column: str, data_type: str
    ) -> list[tuple[str | None, int]]:
        """Return (value as text, row count) pairs for a column whose cardinality is at most that of a date column."""
        value_expr, *extra_exprs = self.dialect.exactly(table.quoted(column), data_type)
        group_by_sql = ", ".join([value_expr, *extra_exprs])
        return self._query(
            f"SELECT {value_expr}, {self.dialect.count} FROM {table.name} GROUP BY {group_by_sql}"
        )

    def merge(
        self, table: SqlTable, batch_df: DataFrame, rule: MergeRule, run_time: datetime
    ) -> None:
        """Merge a batch into a table in one transaction.

        Raises:
            AmbiguousMatchError: Multiple batch rows match one target row. The table is unchanged.
            UnsupportedValueError: A value cannot be stored. The table is unchanged.
        """
        with self._work_table(
            table, batch_df.select(*rule.columns), rule.keys
        ) as work_table:
            try:
                self.execute(
                    *self.dialect.merge(
                        table, work_table, dict(batch_df.dtypes), rule, run_time
                    )
                )
            except Py4JJavaError as error:
                if self.dialect.is_ambiguous_match(error.java_exception):
                    raise AmbiguousMatchError(
                        f"Several rows of the batch match the same row of {table.name}."
                    ) from error
                raise

    def overwrite(self, table: SqlTable, df: DataFrame) -> None:
        """Replace a table's rows in one transaction, preserving its indexes and grants."""
        columns = ", ".join(map(table.quoted, df.columns))
        with self._work_table(table, df) as work_table:
            self.execute(
                f"DELETE FROM {table.name}",
                f"INSERT INTO {table.name} ({columns}) SELECT * FROM {work_table.name}",
            )

    @property
    def _text_width(self) -> int | None:
        return self.text_width or self.dialect.text_width

    @contextmanager
    def _work_table(
        self, target: SqlTable, df: DataFrame, order: Sequence[str] = ()
    ) -> Iterator[SqlTable]:
        """Stage `df` in a work table that is dropped on exit.

        A session-scoped temporary table cannot be used because each executor has its own connection.
        """
        table = SqlTable(f"{target.name}_work_{uuid.uuid4().hex[:12]}")
        self._create(table, dict(df.dtypes))
        try:
            self._fill(table, df, order)
            yield table
        finally:
            self.drop(table)

    def _create(self, table: SqlTable, types: Mapping[str, str]) -> None:
        sql_types = {
            name: self.dialect.types[data_type].format(self._text_width)
            for name, data_type in types.items()
        }
        column_defs = ", ".join(
            f"{table.quoted(name)} {sql_type}" for name, sql_type in sql_types.items()
        )
        self.execute(f"CREATE TABLE {table.name} ({column_defs})")

    def _fill(self, table: SqlTable, df: DataFrame, order: Sequence[str]) -> None:
        """Load `df` into a newly created table and verify the row count.

        Each task commits independently. If its executor is lost just after the commit, the task is retried
        and inserts duplicates. On a row count mismatch, the table is cleared and reloaded.
        """
        expected_count = self._count_storable(df)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._insert(table, df, order)
            [(_, actual_count)] = self._query(
                f"SELECT 'all', {self.dialect.count} FROM {table.name}"
            )
            if actual_count == expected_count:
                return
            self.execute(f"DELETE FROM {table.name}")
        raise RuntimeError(
            f"{table.name} got {actual_count} rows instead of {expected_count}, {_MAX_LOAD_ATTEMPTS} times in a row."
        )

    def _count_storable(self, df: DataFrame) -> int:
        """Return the row count, raising `UnsupportedValueError` if the database cannot store a value."""
        checks = {}
        for name, data_type in df.dtypes:
            if data_type == "double" and not self.dialect.holds_infinity:
                checks[f"an infinite {name}"] = f"abs({name}) = double('inf')"
            elif data_type == "string" and (width := self._text_width):
                checks[f"a {name} of over {width} characters"] = (
                    f"length(encode({name}, 'UTF-16BE')) > {2 * width}"
                )
            elif data_type in ("date", "timestamp_ntz"):
                checks[f"a {name} outside the years 1 to 9999"] = (
                    f"year({name}) NOT BETWEEN 1 AND 9999"
                )
        total, *counts = df.selectExpr(
            "count(*)", *(f"count_if({predicate})" for predicate in checks.values())
        ).first()
        if violations := [
            f"{count} row(s) with {reason}"
            for reason, count in zip(checks, counts, strict=True)
            if count
        ]:
            raise UnsupportedValueError(
                f"The database cannot hold {' or '.join(violations)}."
            )
        return total

    def _insert(self, table: SqlTable, df: DataFrame, order: Sequence[str]) -> None:
        """Insert rows, sorted within each partition by the `order` columns for index locality."""
        types = dict(df.dtypes)
        double_exprs = {
            name: nan_to_null(name) for name in types if types[name] == "double"
        }
        subsets = [
            df.withColumns(double_exprs | self._timestamps(types, wall_time_to_instant))
        ]
        if not self.dialect.binds_null_text:
            for name in (
                f.name for f in df.schema if types[f.name] == "string" and f.nullable
            ):
                non_null_subsets = [
                    subset_df.where(f"{name} IS NOT NULL") for subset_df in subsets
                ]
                null_subsets = [
                    subset_df.where(f"{name} IS NULL").drop(name)
                    for subset_df in subsets
                ]
                subsets = non_null_subsets + [
                    subset_df for subset_df in null_subsets if not subset_df.isEmpty()
                ]
        options = {**self.properties, "batchsize": _JDBC_BATCH_SIZE}
        for subset_df in subsets:
            # Repartition rather than coalesce, which would reduce upstream parallelism.
            subset_df = subset_df.repartition(self.connections)
            subset_df = subset_df.sortWithinPartitions(*order) if order else subset_df
            subset_df.toDF(*map(table.own, subset_df.columns)).write.jdbc(
                self.url, table.name, "append", options
            )

    def _timestamps(
        self, types: Mapping[str, str], convert: Callable[[str, str], Column]
    ) -> dict[str, Column]:
        """Build `timestamp_ntz` conversions, since JDBC transfers wall-clock times as instants in the JVM time zone."""
        time_zone = self.spark._jvm.String.valueOf(
            self.spark._jvm.java.time.ZoneId.systemDefault()
        )
        return {
            name: convert(name, time_zone)
            for name in types
            if types[name] == "timestamp_ntz"
        }

    def _ranges(self, table_name: str, column: str, filter_sql: str) -> list[str]:
        """Build disjoint range predicates that cover every row. Boundaries follow the database's own sort order."""
        value_counts = self._query(
            f"SELECT {column}, {self.dialect.count} FROM {table_name} WHERE {filter_sql} AND {column} IS NOT NULL"
            f" GROUP BY {column} ORDER BY {column}"
        )
        rows_per_partition = sum(count for _, count in value_counts) / self.connections
        bounds, cumulative_count = [], 0
        for value, count in value_counts:
            if cumulative_count >= rows_per_partition * (len(bounds) + 1):
                bounds.append(_to_sql_literal(value))
            cumulative_count += count
        if not bounds:
            return ["1 = 1"]
        inner_ranges = (
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in zip(bounds, bounds[1:])
        )
        return [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]

    def _query(self, sql: str) -> list[tuple[str, int]]:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set, rows = statement.executeQuery(sql), []
            while result_set.next():
                rows.append((result_set.getString(1), result_set.getLong(2)))
            return rows

    def _connect(self):
        jvm = self.spark._jvm
        if driver := self.properties.get("driver"):
            getattr(
                jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
            ).register(driver)
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


def _to_sql_literal(value: date | str) -> str:
    return "'" + str(value).replace("'", "''") + "'"
