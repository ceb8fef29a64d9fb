"""List and read a flat folder of price files. The driver pages through listings and never loads file contents."""

import fnmatch
import heapq
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickermart.errors import (
    MalformedLinesError,
    NoPriceFilesError,
    UnreadableFileError,
)
from tickermart.functions.fields import DEFAULT_PARSE_OPTIONS, ParseOptions
from tickermart.operators.lines import (
    Scan,
    read_file_headers,
    numbered_lines,
    parse_bars,
    attach_headers,
    add_bar_columns,
)
from tickermart.operators.pinning import Pinned, pin_table
from tickermart.schemas import BAR_COLUMNS
from tickermart.scratch import new_scratch_path
from tickermart.sources.file_tasks import copy_files
from tickermart.sources.filesystem import (
    ENTRIES_PER_PAGE,
    Entry,
    Folder,
    escape_glob,
    use_small_file_settings,
)

# A price file has lower-case 'csv' anywhere after the first character of its name.
PRICE_FILE_PATTERN = "*?csv*"

# Spark's file sources silently skip these file names or fail on them.
_UNSCANNABLE_NAME = re.compile(r"^\.|^_[^=]*$|:|\._COPYING_$")
# Spark infers a compression codec from these file extensions.
_DECOMPRESSION_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE.* file (\S+\.(?:gz|bz2|deflate|lz4|snappy|zst))\.\s"
)

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("ms", "UTC"),
    }
)
_LISTING_SCHEMA = "file string, size_bytes bigint, modified_at timestamp"


def list_files(
    spark: SparkSession, folder: str, pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """List top-level files without opening them: file, tipo ('1' if it matches `pattern`, else '0') and size_bytes."""
    files = (
        entry for entry in _require_folder(spark, folder).entries() if entry.is_file
    )
    listing_df = _write_listing(spark, files) or spark.createDataFrame(
        [], _LISTING_SCHEMA
    )
    match_flag = F.when(
        F.col("file").rlike("^" + fnmatch.translate(pattern)), "1"
    ).otherwise("0")
    return listing_df.select("file", match_flag.alias("tipo"), "size_bytes")


@contextmanager
def folder_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = PRICE_FILE_PATTERN,
    delivered: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the `numbered_lines` of the files that match the pattern.

    Args:
        delivered: Delivery times (file, modified_at) that override file system timestamps, which have
            only millisecond precision and, on object stores, only reflect the upload time.
    """
    with _file_read_context(spark), numbered_lines(
        _PriceFileSummary(spark, folder, pattern).scan().dated_by(delivered)
    ) as lines_df:
        yield lines_df


def read_bars(
    spark: SparkSession,
    folder: str,
    pattern: str = PRICE_FILE_PATTERN,
    limit: int | None = None,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    **metrics: Column,
) -> Pinned:
    """Parse the folder's price files into bars with a `file` column, materialized with the given metrics.

    One pass reads the headers and a second parses the lines. Line numbers are computed only if a file is
    malformed or repeats its header. Materializing ensures that the validated rows are the ones loaded.

    Args:
        limit: Maximum number of files to read, in name order. The remaining files are not opened.

    Raises:
        NoPriceFilesError: No file matches the pattern.
        UnreadableFileError: A file cannot be decompressed.
        MalformedLinesError: At least one line is malformed.
    """
    files = _PriceFileSummary(spark, folder, pattern, limit)
    if not files.count:
        raise NoPriceFilesError(f"No file in {folder} matches {pattern!r}.")
    with _file_read_context(spark):
        scan = files.scan()
        headers = read_file_headers(scan)
        lines_df, get_skipped_count = attach_headers(scan, headers)
        bars = _materialize_bars(add_bar_columns(lines_df, spelling), metrics)
        if get_skipped_count() != headers.count:
            with numbered_lines(scan) as lines_df:
                bars = _materialize_bars(parse_bars(lines_df, spelling), metrics)
        if malformed_count := bars.metrics["n_damaged"]:
            file_name = bars.metrics["first_damaged"]
            with numbered_lines(scan.of_file(file_name)) as lines_df:
                first_malformed = (
                    parse_bars(lines_df, spelling)
                    .where("damaged")
                    .orderBy("line_no")
                    .first()
                )
            error_detail = f"line {first_malformed.line_no} of {file_name}: {first_malformed.line!r}"
            raise MalformedLinesError(
                f"{malformed_count} damaged line(s) in {folder}; the first is {error_detail}"
            )
    return bars.reduced_to(bars.rows.drop("damaged"))


def stream_lines(
    spark: SparkSession,
    folder: str,
    alias_folder: str,
    pattern: str = PRICE_FILE_PATTERN,
    files_per_batch: int | None = None,
) -> Scan:
    """Stream raw lines from the matching files. Each micro-batch can be passed to `numbered_lines`.

    `alias_folder` must be the same on every run of the stream.
    """
    files = _PriceFileSummary(spark, folder, pattern)
    text_df = create_file_stream_reader(spark, files_per_batch).text(
        escape_glob(files.folder.uri), lineSep="\n", pathGlobFilter=pattern
    )
    alias_text_df = create_file_stream_reader(spark, files_per_batch).text(
        files.copy_unscannable(alias_folder), lineSep="\n"
    )
    return Scan(
        files.own_lines(text_df).union(
            _add_source_metadata(alias_text_df, aliased=True)
        )
    ).dated_by(files.unscannable)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file in a folder exactly once."""
    reader = spark.readStream.options(
        # By default a stream ignores files that are a week older than the latest one it has seen.
        maxFileAge="100000d",
        # Without this, Spark 4.1 reads the files of a micro-batch repeatedly if their paths contain '['.
        recursiveFileLookup=True,
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class _PriceFileSummary:
    """Metadata needed to scan a folder, collected in a single pass over its listing.

    Attributes:
        count: Number of files that match the pattern.
        unscannable: Listing of the matching files that Spark can only read from a renamed copy, or None.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str, limit: int | None = None
    ):
        if limit is not None and limit < 1:
            raise ValueError(f"The file limit must be at least 1, not {limit}.")
        self.spark = spark
        self.folder = _require_folder(spark, folder)
        self.pattern = pattern
        self.count, self._has_subfolders = 0, False
        self._first = heapq.nsmallest(limit, self._matches()) if limit else None
        selected_entries = self._first if limit else self._matches()
        self.unscannable = _write_listing(
            spark,
            (
                entry
                for entry in selected_entries
                if _UNSCANNABLE_NAME.search(entry.name)
            ),
        )

    def scan(self) -> Scan:
        # Listing one folder is much faster in Spark than looking up many individual files.
        paths = [self.folder.uri]
        if self._first:
            names = (
                entry.name
                for entry in self._first
                if not _UNSCANNABLE_NAME.search(entry.name)
            )
            paths = [f"{self.folder.uri}/{name}" for name in names]
        options = {"lineSep": "\n", "recursiveFileLookup": True}
        text_df = self.spark.read.text(
            list(map(escape_glob, paths)), pathGlobFilter=self.pattern, **options
        )
        lines_df = self.own_lines(text_df)
        if self.unscannable:
            alias_path = self.copy_unscannable(new_scratch_path(self.spark, "aliases"))
            lines_df = lines_df.union(
                _add_source_metadata(
                    self.spark.read.text(alias_path, **options), aliased=True
                )
            )
        return Scan(lines_df).dated_by(self.unscannable)

    def own_lines(self, text: DataFrame) -> DataFrame:
        """Filter a text scan to top-level files and add source metadata. Files in subfolders are not opened."""
        if self._has_subfolders:
            top_level_path = F.concat(
                F.lit(f"{self.folder.encoded_path}/"), "_metadata.file_name"
            )
            text = text.where(F.col("_metadata.file_path").endswith(top_level_path))
        return _add_source_metadata(text)

    def copy_unscannable(self, location: str) -> str:
        """Copy unscannable files to URL-encoded names on the executors, and return the path to read them from."""
        alias_folder = Folder(self.spark, location)
        alias_folder.create()
        if self.unscannable:
            encoded_name = F.col("file")
            for char in "%_:+":
                encoded_name = F.replace(
                    encoded_name, F.lit(char), F.lit(f"%{ord(char):02X}")
                )
            names_df = self.unscannable.select(
                "file", F.regexp_replace(encoded_name, r"^\.", "%2E")
            )
            repartitioned_df = names_df.repartition(
                self.spark.sparkContext.defaultParallelism, "file"
            )
            repartitioned_df.foreachPartition(
                partial(copy_files, self.folder.uri, alias_folder.uri)
            )
        return escape_glob(alias_folder.uri)

    def _matches(self) -> Iterator[Entry]:
        for entry in self.folder.entries():
            self._has_subfolders |= not entry.is_file
            if entry.is_file and fnmatch.fnmatchcase(entry.name, self.pattern):
                self.count += 1
                yield entry


def _require_folder(spark: SparkSession, location: str) -> Folder:
    folder = Folder(spark, location)
    if not folder.exists():
        raise NoPriceFilesError(f"The folder {folder.uri} does not exist.")
    return folder


def _write_listing(spark: SparkSession, entries: Iterable[Entry]) -> DataFrame | None:
    """Write entries to scratch storage in pages. Return their file, size_bytes and modified_at, or None if empty."""
    entries, location = iter(entries), None
    while page := list(islice(entries, ENTRIES_PER_PAGE)):
        location = location or new_scratch_path(spark, "listing")
        names, sizes, mtimes, _ = zip(*page, strict=True)
        page_df = spark.createDataFrame(
            pa.table([names, sizes, mtimes], _LISTING_ARROW_SCHEMA), _LISTING_SCHEMA
        )
        page_df.coalesce(1).write.parquet(location, mode="append")
    return location and spark.read.schema(_LISTING_SCHEMA).parquet(
        escape_glob(location)
    )


@contextmanager
def _file_read_context(spark: SparkSession) -> Iterator[None]:
    try:
        with use_small_file_settings(spark):
            yield
    except Exception as error:
        if match := _DECOMPRESSION_ERROR_PATTERN.search(str(error)):
            raise UnreadableFileError(
                f"{match[1]} is named like a compressed file, but cannot be read as one."
            ) from error
        raise


def _materialize_bars(parsed_df: DataFrame, metrics: dict[str, Column]) -> Pinned:
    malformed_metrics = {
        "n_damaged": F.count_if("damaged"),
        "first_damaged": F.expr("min(if(damaged, file, NULL))"),
    }
    return pin_table(
        parsed_df.select("file", *BAR_COLUMNS, "damaged"),
        **malformed_metrics,
        **metrics,
    )


def _add_source_metadata(text: DataFrame, aliased: bool = False) -> DataFrame:
    """Add each line's source file name (`source`, URL-encoded), modification time and block offset."""
    return text.where("NOT contains(_metadata.file_name, ':')").selectExpr(
        "_metadata.file_name AS source",
        f"{aliased} AS aliased",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
