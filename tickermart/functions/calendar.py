"""Helpers for week keys, month keys and run timestamps, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL expressions for a row's month key as a yyyyMM integer. Rows without a valid month map to 0. A bar
# and the fact row it is aggregated into always have the same month key.
UNKNOWN_MONTH = "0"
MONTH_OF_DATE = (
    "if(year(date) BETWEEN 1000 AND 9999, year(date) * 100 + month(date), 0)"
)
MONTH_OF_WEEK_KEY = (
    "if(length(year_week) = 8 AND try_cast(left(year_week, 6) AS int) >= 100000"
    " AND substr(year_week, 5, 2) BETWEEN '01' AND '12', try_cast(left(year_week, 6) AS int), 0)"
)


def year_week(date_col: str = "date") -> Column:
    """Build the fact table's week key: calendar year, two-digit month and two-digit ISO week.

    A week that spans two months has two keys, and keys do not sort chronologically: 2016-01-01 is
    '20160153' and 2016-01-04 is '20160101'.
    """
    month_and_week = (F.month(date_col) * 100 + F.weekofyear(date_col)).cast("string")
    return F.concat(F.year(date_col).cast("string"), F.lpad(month_and_week, 4, "0"))


def week_key_order(key_col: str = "year_week") -> Column:
    """Return a numeric sort key that orders eight-digit week keys chronologically.

    ISO weeks 52 and 53 can fall at the start of January, and week 1 at the end of December.
    """
    month = f"int(substr({key_col}, 5, 2))"
    week = f"int(substr({key_col}, 7, 2))"
    return F.expr(f"""bigint(left({key_col}, 6)) * 1000 + {week} + CASE
            WHEN {month} = 1 AND {week} IN (52, 53) THEN 0
            WHEN {month} = 12 AND {week} = 1 THEN 200
            ELSE 100 END""")


def week_start(date_col: str = "date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def is_weekday(date_col: str = "date") -> Column:
    return F.weekday(date_col) < 5


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal, which has the same value in every time zone."""
    iso_string = timestamp.replace(tzinfo=None).isoformat() if timestamp else None
    return F.lit(iso_string).cast("timestamp_ntz")


def wall_time_to_instant(column: str, zone: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to an instant, interpreting it as wall-clock time in `zone`."""
    fields = ", ".join(
        f"extract({field} FROM {column})"
        for field in "YEAR MONTH DAY HOUR MINUTE SECOND".split()
    )
    return F.expr(f"make_timestamp_ltz({fields}, '{zone}')")


def instant_to_wall_time(column: str, zone: str) -> Column:
    """Convert an instant to wall-clock time (TIMESTAMP_NTZ) in `zone`."""
    utc_expr = (
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return F.expr(f"convert_timezone('UTC', '{zone}', {utc_expr})")


def to_month_key(day: date) -> int:
    return day.year * 100 + day.month


def month_range(first_month: int, last_month: int) -> set[int]:
    """Return the month keys (yyyyMM) from `first_month` to `last_month`, inclusive."""
    return {
        month for month in range(first_month, last_month + 1) if 1 <= month % 100 <= 12
    }
