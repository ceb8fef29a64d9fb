"""Parse the raw lines of price files into typed bars.

Spark's CSV reader maps columns by position and provides no line numbers, but column order varies
between price files. Files are therefore read as text, and each line is joined to its file's header.
Large files are still read in parallel: only one summary row per file block is shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickermart.functions.calendar import wall_time_to_instant
from tickermart.functions.fields import (
    HEADER_TYPES,
    TICKER_HEADER,
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    split_fields,
)
from tickermart.functions.keys import all_not_null
from tickermart.operators.keyed import get_max_row_per_key
from tickermart.operators.pinning import Pinned, pin
from tickermart.schemas import BAR_COLUMNS, BAR_KEY, DELIVERY_ORDER, PRICES

_SOURCE_COLUMNS = ["source", "aliased"]
_DECODED_SOURCE_SQL = "url_decode(replace(source, '+', '%2B'))"
_FILE_PATH_SQL = (
    f"if(aliased, url_decode({_DECODED_SOURCE_SQL}), {_DECODED_SOURCE_SQL})"
)
_COLUMN_POSITIONS_SQL = "array({})".format(
    ", ".join(f"int(array_position(header, '{name}')) - 1" for name in HEADER_TYPES)
)


@dataclass(frozen=True)
class Scan:
    """The raw lines of a set of files, as read by `sources.folder`.

    Attributes:
        rows: DataFrame with columns source, aliased, modified_at, block and line.
        times: Lookup tables (file, modified_at) that override modification times. The first match takes precedence.
    """

    rows: DataFrame
    times: tuple[DataFrame, ...] = ()

    def dated_by(self, overrides: DataFrame | None) -> "Scan":
        """Return a copy in which these modification times take precedence. `timestamp_ntz` is treated as UTC."""
        if overrides is None:
            return self
        if dict(overrides.dtypes)["modified_at"] == "timestamp_ntz":
            overrides = overrides.withColumn(
                "modified_at", wall_time_to_instant("modified_at", "UTC")
            )
        return replace(self, times=(overrides, *self.times))

    def of_file(self, file_path: str) -> "Scan":
        return replace(self, rows=self.rows.where(F.expr(_FILE_PATH_SQL) == file_path))


@contextmanager
def numbered_lines(scan: Scan) -> Iterator[DataFrame]:
    """Yield a DataFrame of the scan's non-empty lines with their line numbers and headers.

    Columns: file, modified_at, line_no, line, is_header, header (its fields) and places (each bar
    column's index in the header, or -1). Line numbers start at 1 and count empty lines.

    The scan is cached inside the context, so files are opened once and both passes see the same
    blocks. Materialize any derived result by pinning it before leaving the context.
    """
    cached = scan.rows.withColumns(
        {
            "scan_no": F.monotonically_increasing_id(),
            # Cache as binary to skip dictionary encoding, which would be wasted on these strings.
            "line": F.expr("binary(line)"),
        }
    ).persist()
    lines = cached.withColumn("line", F.expr("string(line)"))
    try:
        blocks = pin(
            _override_modification_times(_get_block_metadata(lines), scan.times)
        )
        yield (
            lines.where("line <> ''")
            .join(blocks.as_join_side(), [*_SOURCE_COLUMNS, "block"])
            .withColumns(
                {
                    "line_no": F.expr("scan_no + shift"),
                    "modified_at": F.coalesce("given_time", "modified_at"),
                }
            )
            .selectExpr(
                *DELIVERY_ORDER,
                "line",
                "line_no = header_no AS is_header",
                "header",
                "places",
            )
        )
    finally:
        cached.unpersist()


def _get_block_metadata(lines: DataFrame) -> DataFrame:
    """Return each block's file name, file header and offset (`shift`) from `scan_no` to `line_no`."""
    file_window = Window.partitionBy(*_SOURCE_COLUMNS).orderBy("block")
    line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.groupBy(*_SOURCE_COLUMNS, "block")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("min(scan_no) AS first_no"),
            F.expr("min(if(line <> '', scan_no, NULL)) AS first_text_no"),
            F.expr("min_by(line, if(line <> '', scan_no, NULL)) AS first_text"),
        )
        .withColumn("shift", line_offset + 1 - F.col("first_no"))
        .withColumn("first_text_no", F.expr("first_text_no + shift"))
        .withColumns(
            {
                "header_no": F.min("first_text_no").over(full_file_window),
                "header": F.min_by("first_text", "first_text_no").over(
                    full_file_window
                ),
            }
        )
        .withColumn("header", split_fields(F.col("header")))
        .selectExpr(
            *_SOURCE_COLUMNS,
            "block",
            f"{_FILE_PATH_SQL} AS file",
            "shift",
            "header_no",
            "header",
            f"{_COLUMN_POSITIONS_SQL} AS places",
        )
    )


def _override_modification_times(
    blocks: DataFrame, override_tables: tuple[DataFrame, ...]
) -> DataFrame:
    blocks = blocks.withColumn("given_time", F.lit(None).cast("timestamp"))
    for overrides in override_tables:
        joined = blocks.join(
            overrides.groupBy("file").agg(F.max("modified_at").alias("time")),
            "file",
            "left",
        )
        blocks = joined.withColumn("given_time", F.coalesce("given_time", "time")).drop(
            "time"
        )
    return blocks


def read_file_headers(scan: Scan) -> Pinned:
    """Read each file's first non-empty line, if any, for use with `attach_headers`."""
    return pin(
        scan.rows.where("line <> ''")
        .selectExpr(
            *_SOURCE_COLUMNS,
            "line",
            "struct(block, monotonically_increasing_id()) AS place",
        )
        .groupBy(*_SOURCE_COLUMNS)
        .agg(F.min_by("line", "place").alias("header_line"))
        .withColumn("header", split_fields(F.col("header_line")))
        .selectExpr(
            *_SOURCE_COLUMNS,
            f"{_FILE_PATH_SQL} AS file",
            "header_line",
            "header",
            f"{_COLUMN_POSITIONS_SQL} AS places",
        )
    )


def attach_headers(scan: Scan, headers: Pinned) -> tuple[DataFrame, Callable[[], int]]:
    """Return the non-empty lines that differ from their header, with file, header and places but no line numbers.

    Also return a callable that counts the lines dropped for matching their header. Call it after reading the lines.
    """
    header_observation = Observation()
    lines = (
        scan.rows.where("line <> ''")
        .join(headers.as_join_side(), _SOURCE_COLUMNS)
        .observe(header_observation, F.expr("count_if(line = header_line) AS count"))
    )
    return lines.where("line <> header_line"), lambda: (
        header_observation.get["count"] if headers.count else 0
    )


def parse_bars(
    lines: DataFrame, parse_options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Parse each numbered data line into file, modified_at, line_no, line, the bar columns and `damaged`."""
    # The generator blocks predicate pushdown, which would re-parse the line for every column in a filter.
    bar = F.inline(F.array(F.struct(*BAR_COLUMNS, "damaged")))
    return add_bar_columns(lines.where("NOT is_header"), parse_options).select(
        *DELIVERY_ORDER, "line", bar
    )


def add_bar_columns(lines: DataFrame, parse_options: ParseOptions) -> DataFrame:
    """Add the bar columns and the `damaged` flag to data lines that have `header` and `places` columns.

    `damaged` marks a malformed line: one with more fields than its header, or with a field that cannot
    be parsed as its column's type. Columns missing from the header or from a short line are null.
    """
    raw_columns = {}
    parsed_columns = {}
    error_conditions = [F.expr("size(fields) > size(header)")]
    for index, (header_name, data_type) in enumerate(HEADER_TYPES.items()):
        column = header_name.lower()
        raw_value = F.col(f"{column}_text")
        raw_columns[f"{column}_text"] = F.expr(f"get(fields, places[{index}])")
        parsed_columns[column] = parse_options.parse(raw_value, data_type)
        error_conditions.append(
            F.isnull(column)
            & ~parse_options.is_missing(raw_value, header_name == TICKER_HEADER)
        )
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
        .withColumn("damaged", reduce(or_, error_conditions))
    )


def defect() -> Column:
    """Return the reason a parsed line cannot be merged by key ('damaged' or 'null_key'), or null if it is valid."""
    return F.when(F.col("damaged"), "damaged").when(~all_not_null(BAR_KEY), "null_key")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, with columns file, line_no, reason and line."""
    return parsed.select("file", "line_no", defect().alias("reason"), "line").where(
        "reason IS NOT NULL"
    )


def get_latest_valid_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid lines by bar key, keeping the last delivered. `n_lines` counts the key's valid lines."""
    return get_max_row_per_key(
        parsed.where(defect().isNull()),
        BAR_KEY,
        DELIVERY_ORDER,
        PRICES,
        n_lines=F.count("*"),
    )
