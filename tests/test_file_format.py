"""Compare the distributed parser with a line-by-line reference parser on randomly generated files."""

import random
import re
from collections import Counter
from collections.abc import Iterator
from datetime import date

from tests.building import HEADER, collect_row_counts
from tickermart.operators.lines import parse_bars
from tickermart.schemas import BAR_COLUMNS
from tickermart.sources.folder import folder_lines

COLUMNS = HEADER.split(",")
FIELDS = [
    *("", "NA", "N/A", "NaN", "NULL", "null", " ", "A", "é ", "date"),
    *(
        "2016-02-29",
        "2015-02-29",
        "0000-01-01",
        "1582-10-10",
        "2016-1-1",
        "2016-01-01 ",
        "2016-01-01T00",
        "2016",
    ),
    *(
        "7",
        "-7",
        "+7",
        "007",
        "7 ",
        "7.",
        ".5",
        "-0.5",
        ".",
        "-",
        "1e3",
        "1f",
        "0x1p3",
        "inf",
    ),
    *("\u0667", "7\u2028", "7\r", str(2**63 - 1), str(2**63), str(-(2**63))),
]


def random_file(rng: random.Random) -> str:
    def make_line(values: list[str], n_fields: int) -> str:
        return ",".join(
            rng.choice(["{}", "{}", '"{}"']).format(value)
            for value in rng.choices(values, k=n_fields)
        )

    n_columns = rng.randint(1, 4)
    lines = [""] * rng.randrange(2) + [
        make_line([*COLUMNS, *COLUMNS, "name", " date", ""], n_columns)
    ]
    lines += [
        make_line(FIELDS, rng.randint(0, n_columns + 1))
        for _ in range(rng.randrange(40))
    ]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return rng.choice(["", "\ufeff"]) + rng.choice([text, text.rstrip("\r\n")])


def parse_field(column: str, text: str):
    """Parse a field as the column's type, raising ValueError if it is invalid."""
    if column == "Name":
        return text or None
    if text in ("", "NA", "N/A", "NaN", "NULL"):
        return None
    if not re.fullmatch(
        r"[0-9+-]+" if column in ("date", "volume") else r"-?[0-9]+(\.[0-9]+)?", text
    ):
        raise ValueError(text)
    if column == "date":
        return date.fromisoformat(text if len(text) == 10 else "")
    if column == "volume" and int(text) not in range(-(2**63), 2**63):
        raise ValueError(text)
    return int(text) if column == "volume" else float(text)


def reference_parse(content: str) -> Iterator[tuple]:
    header = None
    for line_no, raw_line in enumerate(content.removeprefix("\ufeff").split("\n"), 1):
        if not (line := raw_line.removesuffix("\r")):
            continue
        fields = [field.strip('"') for field in line.split(",")]
        if header is None:
            header = fields
            continue
        fields_by_column = dict(
            reversed(list(zip(header, fields + [""] * len(header))))
        )
        values = []
        is_malformed = len(fields) > len(header)
        for column in COLUMNS:
            try:
                values.append(parse_field(column, fields_by_column.get(column, "")))
            except ValueError:
                values.append(None)
                is_malformed = True
        yield line_no, line, is_malformed, *values


def test_parser_matches_reference_on_random_files(spark, landing, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(8)
    files = {f"{index}.csv": random_file(rng) for index in range(200)}
    files["long.csv"] = "\n".join(files.values())
    for name, content in files.items():
        (landing / name).write_bytes(content.encode())
    with folder_lines(spark, landing) as lines:
        actual = collect_row_counts(
            parse_bars(lines), "file", "line_no", "line", "damaged", *BAR_COLUMNS
        )
    assert actual == Counter(
        (name, *row)
        for name, content in files.items()
        for row in reference_parse(content)
    )
