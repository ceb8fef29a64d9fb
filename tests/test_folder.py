"""Tests for reading price files. The malformed lines are synthetic test data."""

import gzip
from collections import Counter
from datetime import date

import pytest

from tests.building import HEADER, MONDAY, collect_row_counts, write_price_file
from tests.failing import drop_cached_blocks
from tests.odd_rows import MALFORMED_FILES, VALID_FILES
from tickermart.errors import (
    MalformedLinesError,
    NoPriceFilesError,
    UnreadableFileError,
)
from tickermart.functions.fields import LENIENT_PARSE_OPTIONS, ParseOptions
from tickermart.operators.lines import parse_bars
from tickermart.sources import filesystem, folder
from tickermart.sources.filesystem import escape_glob
from tickermart.sources.folder import folder_lines, list_files, read_bars

LINE = "2016-01-04,1,2,0.5,1.5,10,A"


def test_list_files_flags_price_files_and_is_not_recursive(spark, landing):
    for name in (
        "a.csv",
        "b.csv.bak",
        "mycsv.txt",
        "_e.csv",
        "D.CSV",
        "csv",
        "notes.txt",
    ):
        (landing / name).write_text("" if name == "a.csv" else "é", encoding="utf-8")
    (landing / "old.csv").mkdir()
    write_price_file(landing / "old.csv", "inner.csv", LINE)
    assert set(collect_row_counts(list_files(spark, landing))) == {
        ("a.csv", "1", 0),
        *((name, "1", 2) for name in ("b.csv.bak", "mycsv.txt", "_e.csv")),
        *((name, "0", 2) for name in ("D.CSV", "csv", "notes.txt")),
    }


def test_columns_are_aligned_by_header(spark, landing):
    write_price_file(landing, "plain.csv", LINE, LINE)
    write_price_file(
        landing,
        "turned.csv",
        "A,10,1.5,0.5,2,1,2016-01-04",
        header="Name,volume,close,low,high,open,date",
    )
    write_price_file(
        landing,
        "other.csv",
        "2016-01-04,1,2,note,1.5,10,A",
        header=HEADER.replace("low", "remark"),
    )
    (landing / "day=1").mkdir()
    write_price_file(landing / "day=1", "inner.csv", LINE)
    assert collect_row_counts(read_bars(spark, landing).rows) == {
        ("plain.csv", MONDAY, 1.0, 2.0, 0.5, 1.5, 10, "A"): 2,
        ("turned.csv", MONDAY, 1.0, 2.0, 0.5, 1.5, 10, "A"): 1,
        ("other.csv", MONDAY, 1.0, 2.0, None, 1.5, 10, "A"): 1,
    }


def test_reads_edge_case_file_names_and_fields(spark, landing):
    for name, text in VALID_FILES.items():
        (landing / name).write_bytes(text.encode())
    assert collect_row_counts(
        read_bars(spark, landing).rows, "file", "date", "close", "volume", "name"
    ) == {
        ("_hidden.csv", date(2016, 5, 2), 1.5, 1, "HID"): 1,
        (".dotted.csv", date(2016, 5, 3), 1.5, 1, "HID"): 1,
        ("at 12:30 +50%20 [a]{b}*é.csv", date(2016, 5, 4), None, None, "NA"): 1,
        ("twice.csv", date(2016, 5, 5), 1.0, -3, "Q "): 1,
        ("twice.csv", None, 4.0, None, None): 1,
        ("twice.csv", None, None, None, None): 1,
        ("unknown.csv.bak", None, None, None, None): 3,
    }


def test_detects_each_kind_of_malformed_line(spark, landing):
    (landing / "faults.csv").write_text(MALFORMED_FILES["faults.csv"])
    with folder_lines(spark, landing) as lines:
        malformed_by_line = dict(
            parse_bars(lines).select("line_no", "damaged").collect()
        )
    assert malformed_by_line == {line_no: line_no < 10 for line_no in range(2, 12)}


def test_malformed_line_raises_with_file_name_and_line_number(spark, landing):
    write_price_file(landing, "a.csv", LINE)
    write_price_file(landing, "b.csv", LINE, "", "2016-01-05,1,2,0.5,1.5,12k,A")
    with pytest.raises(MalformedLinesError, match="line 4 of b.csv"):
        read_bars(spark, landing)


def test_folder_without_price_files_raises(spark, landing):
    write_price_file(landing, "A.CSV", LINE)
    for location in (landing, landing / "absent"):
        with pytest.raises(NoPriceFilesError):
            read_bars(spark, location)


def test_repeated_header_is_malformed(spark, landing, either_size):
    write_price_file(landing, "a.csv", LINE, HEADER, LINE)
    with pytest.raises(MalformedLinesError, match="line 3 of a.csv"):
        read_bars(spark, landing)


@pytest.mark.parametrize("content", ["", "\n\n", HEADER])
def test_files_without_data_return_no_bars(spark, landing, content):
    (landing / "a.csv").write_text(content)
    assert read_bars(spark, landing).count == 0


def test_decompresses_by_extension_and_rejects_invalid_gzip(spark, landing):
    (landing / "a.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{LINE}".encode()))
    assert read_bars(spark, landing).count == 1
    write_price_file(landing, "b.csv.gz", LINE)
    with pytest.raises(UnreadableFileError, match="b.csv.gz"):
        read_bars(spark, landing)


def test_paginates_and_reads_many_files_with_colons_in_names(
    spark, landing, monkeypatch
):
    for module in (filesystem, folder):
        monkeypatch.setattr(module, "ENTRIES_PER_PAGE", 900)
    names = [f"prices {index // 60:02}:{index % 60:02}.csv" for index in range(2000)]
    for index, name in enumerate(names):
        write_price_file(landing, name, str(index), header="volume")
    listing_df = list_files(spark, landing)
    assert len(listing_df.inputFiles()) == 3 and collect_row_counts(
        listing_df, "file"
    ) == Counter(zip(names))
    assert collect_row_counts(
        read_bars(spark, landing).rows, "volume", "file"
    ) == Counter(enumerate(names))


def test_additional_date_and_number_formats_are_opt_in(spark, landing):
    lines = [
        "2016/01/04,+5,None",
        "01/02/2016,.5,null",
        "13/02/2016,5.,A",
        "2016-01-04,1e-05,A",
        "#N/A,nan,A",
    ]
    write_price_file(landing, "a.csv", *lines, header="date,close,Name")
    with pytest.raises(MalformedLinesError, match="5 damaged"):
        read_bars(spark, landing)
    assert set(
        collect_row_counts(
            read_bars(spark, landing, spelling=LENIENT_PARSE_OPTIONS).rows,
            "date",
            "close",
            "name",
        )
    ) == {
        (MONDAY, 5.0, "None"),
        (date(2016, 1, 2), 0.5, "null"),
        (date(2016, 2, 13), 5.0, "A"),
        (MONDAY, 1e-05, "A"),
        (None, None, "A"),
    }
    lines = ["4.1.2016,1", "30.2.2016,1", "4x1x2016,1", "1.1.0000,1", ",1e999"]
    write_price_file(landing, "a.csv", *lines, header="date,close")
    with pytest.raises(MalformedLinesError, match="4 damaged.* line 3 "):
        read_bars(spark, landing, spelling=ParseOptions(("d.M.yyyy",), ("exponent",)))


def test_limit_reads_only_first_files_in_name_order(spark, landing):
    (landing / "A.csv").touch()
    write_price_file(landing, "B [1].csv", LINE)
    write_price_file(landing, "_c.csv", LINE)
    write_price_file(landing, "a.csv", "not,a,bar")
    assert collect_row_counts(
        read_bars(spark, landing, limit=3).rows, "file"
    ) == Counter([("B [1].csv",), ("_c.csv",)])


def test_line_numbers_are_preserved_across_file_splits(
    spark, landing, configure, either_size
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    raw_lines = (
        [""] * 200
        + ["volume,Name"]
        + [f"{line_no},A" if line_no % 7 else "" for line_no in range(202, 600)]
    )
    (landing / "big.csv").write_bytes("\r\n".join(raw_lines).encode())
    assert spark.read.text(escape_glob(str(landing))).rdd.getNumPartitions() > 5
    with folder_lines(spark, landing) as lines:
        actual = collect_row_counts(parse_bars(lines), "line_no", "volume", "name")
    assert actual == Counter(
        (line_no, line_no, "A") for line_no in range(202, 600) if line_no % 7
    )


def test_line_numbers_are_stable_after_cache_loss(spark, landing, configure):
    for name in "abcdef":
        write_price_file(
            landing, f"{name}.csv", *map(str, range(2, 300)), header="volume"
        )
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    with folder_lines(spark, landing) as lines:
        # Simulate executor loss: cached blocks are dropped, and a rescan would produce different splits.
        assert drop_cached_blocks(spark) > 6
        configure({"spark.sql.files.maxPartitionBytes": "700"})
        actual = collect_row_counts(parse_bars(lines), "line_no", "volume")
    assert actual == {(line_no, line_no): 6 for line_no in range(2, 300)}
