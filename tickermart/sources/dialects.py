"""SQL dialects for the databases that can host a data mart."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from tickermart.operators.merge import MergeRule, OnMatch
from tickermart.schemas import RUN_TIMESTAMP_COLUMN

_CARDINALITY_VIOLATION = "21000"


@dataclass(frozen=True)
class SqlTable:
    """A table in a database.

    Attributes:
        columns: Mapping of logical to physical column names where they differ, such as `{"name": "Name"}`.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def own(self, column: str) -> str:
        return self.columns.get(column, column)

    def quoted(self, column: str) -> str:
        """Return the quoted physical column name, since names such as `open` and `close` are reserved words."""
        return '"' + self.own(column).replace('"', '""') + '"'


@dataclass(frozen=True)
class Dialect:
    """SQL syntax and capabilities of a database product.

    Attributes:
        types: Mapping of Spark types to SQL column types. The text type may have a width placeholder.
        text_width: Default width of text columns in UTF-16 code units, or None if unbounded.
        exact_text: Template for an extra expression that makes text comparisons sensitive to case and trailing spaces.
        lock: Statement template that locks a table against other writers until the transaction ends.
        ambiguous_match: SQLSTATE or vendor error code raised when a MERGE would modify a row twice.
        binds_null_text: Whether Spark's JDBC writer can bind null to a text column.
    """

    types: Mapping[str, str]
    text_width: int | None
    exact_text: str | None
    timestamp: str
    lock: str
    ambiguous_match: str = _CARDINALITY_VIOLATION
    count: str = "COUNT(*)"
    terminator: str = ""
    binds_null_text: bool = True
    holds_infinity: bool = False

    def exactly(self, column: str, data_type: str) -> list[str]:
        """Return the expressions to compare for an exact match on the column."""
        return (
            [column, self.exact_text.format(column)]
            if data_type == "string" and self.exact_text
            else [column]
        )

    def merge(
        self,
        target: SqlTable,
        source: SqlTable,
        types: Mapping[str, str],
        rule: MergeRule,
        run_time: datetime,
    ) -> list[str]:
        """Build the statements that lock `target` and merge `source` into it."""
        if rule.on_match is OnMatch.REPLACE:
            raise ValueError(
                "A database merge can update or keep matched rows, but not replace them."
            )
        values = {
            column: f"incoming.{source.quoted(column)}" for column in rule.columns
        }
        values[RUN_TIMESTAMP_COLUMN] = self.timestamp.format(
            run_time.replace(tzinfo=None).isoformat(" ")
        )
        conditions = []
        for key in rule.keys:
            operands = (
                self.exactly(expr, types[key])
                for expr in (f"stored.{target.quoted(key)}", values[key])
            )
            conditions += map(" = ".join, zip(*operands, strict=True))

        clauses = [
            f"MERGE INTO {target.name} stored USING {source.name} incoming ON {' AND '.join(conditions)}"
        ]
        if rule.on_match is OnMatch.UPDATE:
            assignments = (
                f"{target.quoted(column)} = {values[column]}"
                for column in (*rule.values, RUN_TIMESTAMP_COLUMN)
            )
            clauses.append(f"WHEN MATCHED THEN UPDATE SET {', '.join(assignments)}")
        if rule.insert:
            columns = (
                (*rule.columns, RUN_TIMESTAMP_COLUMN)
                if rule.stamp_inserts
                else rule.columns
            )
            columns_sql = ", ".join(map(target.quoted, columns))
            values_sql = ", ".join(map(values.get, columns))
            clauses.append(
                f"WHEN NOT MATCHED THEN INSERT ({columns_sql}) VALUES ({values_sql})"
            )
        return [self.lock.format(target.name), " ".join(clauses) + self.terminator]

    def is_ambiguous_match(self, sql_exception) -> bool:
        return self.ambiguous_match in (
            sql_exception.getSQLState(),
            str(sql_exception.getErrorCode()),
        )


_COMMON_TYPES = {
    "date": "DATE",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}

DIALECTS = {
    "derby": Dialect(
        types={**_COMMON_TYPES, "string": "VARCHAR({})"},
        text_width=32672,
        exact_text="LENGTH({})",
        timestamp="TIMESTAMP('{}')",
        lock="LOCK TABLE {} IN EXCLUSIVE MODE",
        binds_null_text=False,
    ),
    "postgresql": Dialect(
        types={**_COMMON_TYPES, "string": "TEXT"},
        text_width=None,
        exact_text=None,
        timestamp="TIMESTAMP '{}'",
        lock="LOCK TABLE {} IN EXCLUSIVE MODE",
        holds_infinity=True,
    ),
    "sqlserver": Dialect(
        types={**_COMMON_TYPES, "string": "NVARCHAR({})", "timestamp_ntz": "DATETIME2"},
        # The three text columns in the fact table's key must fit within the 1,700-byte index key limit.
        text_width=280,
        exact_text="CAST(CAST({} AS NVARCHAR(MAX)) AS VARBINARY(MAX))",
        timestamp="CAST('{}' AS DATETIME2)",
        lock="SELECT TOP 1 1 FROM {} WITH (TABLOCKX, HOLDLOCK)",
        ambiguous_match="8672",
        count="COUNT_BIG(*)",
        terminator=";",
    ),
}


def get_dialect(url: str) -> Dialect:
    product = url.removeprefix("jdbc:").partition(":")[0]
    if product not in DIALECTS:
        raise ValueError(
            f"Unknown database product {product!r}; known are {', '.join(DIALECTS)}."
        )
    return DIALECTS[product]
