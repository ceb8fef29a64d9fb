"""Helpers for building and inspecting small test DataFrames and input files."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickermart.schemas import RECEIVED_SCHEMA, STAGING

HEADER = "date,open,high,low,close,volume,Name"
MONDAY = date(2016, 1, 4)
EARLIER_TIME = datetime(2023, 1, 1)
NOW = datetime(2024, 2, 1)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def bar(price: float | None = 1.0, **columns) -> dict:
    """Build a bar with all four OHLC values set to price. Keyword arguments override individual columns."""
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    return {"date": MONDAY, **prices, "volume": 10, "name": "A", **columns}


def series(
    closes: Iterable[float], name: str = "A", start: date = MONDAY, **columns
) -> list[dict]:
    """Build one bar per closing price, on consecutive days."""
    return [
        bar(close, name=name, date=start + timedelta(day), **columns)
        for day, close in enumerate(closes)
    ]


def make_staging_df(spark: SparkSession, bars: Iterable[dict]) -> DataFrame:
    return make_df(spark, STAGING.schema, bars)


def make_received_df(
    spark: SparkSession, bars: Iterable[dict], first_id: int = 0
) -> DataFrame:
    """Build a DataFrame of received bars. By default, they arrive one second apart in input order."""
    rows = (
        {
            "row_id": row_id,
            "batch_no": 1,
            "received_at": EARLIER_TIME + timedelta(seconds=row_id),
            **bar,
        }
        for row_id, bar in enumerate(bars, first_id)
    )
    return make_df(spark, RECEIVED_SCHEMA, rows)


def write_price_file(
    directory: Path,
    name: str,
    *lines: str,
    header: str = HEADER,
    modified: int | None = None
) -> None:
    (directory / name).write_bytes("\n".join([header, *lines, ""]).encode())
    if modified is not None:
        os.utime(directory / name, (modified, modified))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
