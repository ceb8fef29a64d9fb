"""Column names, keys and schemas for bars and for the mart's staging and fact tables.

A bar is one ticker's prices and traded volume on one day.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from tickermart.functions.calendar import (
    MONTH_OF_DATE,
    MONTH_OF_WEEK_KEY,
    UNKNOWN_MONTH,
)

PRICES = ("open", "high", "low", "close")
BAR_COLUMNS = ("date", *PRICES, "volume", "name")
BAR_SCHEMA = "date date, open double, high double, low double, close double, volume bigint, name string"

# Volume is part of both keys, so a restated volume inserts a new row instead of updating the existing one.
BAR_KEY = ("date", "volume", "name")
FACT_KEY = ("year_week", "name", "volume")

# Maps each mean price column in the fact table to its source price column.
MEANS = {
    "media_open": "open",
    "media_close": "close",
    "media_high": "high",
    "media_low": "low",
}
MEANS_SCHEMA = ", ".join(f"{mean_col} double" for mean_col in MEANS)

# Timestamp of the last merge that matched the row.
RUN_TIMESTAMP_COLUMN = "created_at"

# Bars before this date remain in staging but are excluded from the fact table.
CUTOFF_DATE = date(2013, 1, 1)

# Schema of raw bars from the feed, and the columns that define their arrival order.
RECEIVED_SCHEMA = (
    f"row_id bigint, batch_no int, received_at timestamp_ntz, {BAR_SCHEMA}"
)
RECEIPT_ORDER = ("received_at", "row_id")

# Columns that define the delivery order of lines across price files.
DELIVERY_ORDER = ("modified_at", "file", "line_no")


@dataclass(frozen=True)
class TableLayout:
    """Schema and physical layout of a stored table.

    Attributes:
        name: The table's directory within a mart.
        schema: The table's columns, as a flat DDL string.
        month: A SQL expression for a row's partition month (yyyyMM).
        sort: The sort order within each file, which improves compression and row-group skipping.
        buckets: The minimum number of hash buckets into which tickers are split.
    """

    name: str
    schema: str
    month: str = UNKNOWN_MONTH
    sort: tuple[str, ...] = ()
    buckets: int = 1

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def in_months(self, months: Collection[int]) -> str:
        """Return a SQL predicate matching rows in the given partition months. It never evaluates to null."""
        return (
            f"({self.month} IN ({', '.join(map(str, sorted(months)))}))"
            if months
            else "false"
        )


STAGING = TableLayout(
    "staging",
    f"{BAR_SCHEMA}, {RUN_TIMESTAMP_COLUMN} timestamp_ntz",
    MONTH_OF_DATE,
    ("name", "date"),
)
FACT = TableLayout(
    "fact",
    f"year_week string, name string, volume string, {MEANS_SCHEMA}, {RUN_TIMESTAMP_COLUMN} timestamp_ntz",
    MONTH_OF_WEEK_KEY,
    ("name", "year_week"),
)
