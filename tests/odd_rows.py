"""Synthetic edge-case rows and files to append to a sample snapshot."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import HEADER

DELIVERY_TIME = datetime(2016, 3, 1, 12)

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = [None, "", "ODD", "odd", "ODD ", "NA", "Ñ", "\uff21", "\U0001d400"]
PRICES = [None, nan, inf, -inf, 0.0, -0.0, -1.0, 1.5, 1.5, 1.5, 2.0, 2.25, 20.0]
VOLUMES = [None, -1, 0, 7, 7, 8, 2**53 + 1]
DATES = [
    None,
    date(216, 10, 1),
    date(2012, 12, 31),
    date(2013, 1, 1),
    date(2014, 12, 31),
    date(2100, 3, 1),
]
DATES += [date(2015, 12, 30) + timedelta(days) for days in range(7)]

VALID_FILES = {
    "_hidden.csv": f"{HEADER}\n2016-05-02,1,2,0.5,1.5,1,HID\n",
    ".dotted.csv": f"{HEADER}\n2016-05-03,1,2,0.5,1.5,1,HID",
    "at 12:30 +50%20 [a]{b}*é.csv": f"\ufeff\r\n\r\n{HEADER}\r\n\r\n2016-05-04,NA,N/A,NaN,NULL,,NA\r\n",
    "Empty.csv": "",
    "Mark only.csv": "\ufeff",
    "twice.csv": 'close,"Name",close,date,name,volume\n"1.0","Q ",2.0,"2016-05-05",other,"-3"\n4\n"",""\n',
    "unknown.csv.bak": "a,b\nx,y\na,b\n \n",
    "csv": "not a price file\n",
    "UPPER.CSV": f"{HEADER}\nnot,a,bar\n",
}
MALFORMED_FILES = {
    "faults.csv": "\n".join(
        [
            HEADER,
            "2016-02-30,1,1,1,1,1,BAD",
            "2016-2-3,1,1,1,1,1,BAD",
            "2016-02-03, 1,1,1,1,1,BAD",
            "2016-02-03,1d,1,1,inf,1,BAD",
            "2016-02-03,1,1,1,1,1.0,BAD",
            "2016-02-03,1,1,1,1,9223372036854775808,BAD",
            "2016-02-03,1,1,1,1,1,BAD,",
            HEADER,
            "2016-02-03,1,1,1,1,9223372036854775807,BIG",
            "2016-05-02,3,3,3,3,1,HID",
        ]
    ),
    "spelled.csv": (
        f"{HEADER}\n05/02/2016,+5,.5,5.,1e-05,1,HID\n2016/05/03,null,1,1,1,1,HID\n31/05/2016,1,1,1,1,None,HID"
    ),
    "Spelled.csv": f"{HEADER}\n05/02/2016,1,1,1,1,1,HID\n2016-05-09,1e999,1,1,1,1,HID\n13/13/2016,1,1,1,1,1,HID",
}


def write_with_edge_cases(
    source_dir: Path, target_dir: Path, seed: int = 7, include_inf: bool = True
) -> None:
    rng = random.Random(seed)
    prices = [price for price in PRICES if include_inf or price not in (inf, -inf)]

    def make_random_bar() -> tuple:
        return (
            rng.choice(DATES),
            *rng.choices(prices, k=4),
            rng.choice(VOLUMES),
            rng.choice(NAMES),
        )

    staging_rows = [
        (*make_random_bar(), rng.choice([None, datetime(2015, 9, 27, 2, 30)]))
        for _ in range(600)
    ]
    flat_price_rows = [
        (date(2015, 1, 5) + timedelta(day), 4.0, 4.0, 4.0, 4.0, 0, "FLAT", None)
        for day in range(70)
    ]
    # Two batches share the same end time, and their rows have tied timestamps.
    batch_rows = [
        (
            -n,
            rng.choice([-1, 9]),
            DELIVERY_TIME + timedelta(hours=n % 3),
            *make_random_bar(),
        )
        for n in range(1, 400)
    ]
    batch_rows += [(-400 - n, *row[1:]) for n, row in enumerate(batch_rows[:50])]
    week_keys = [
        "20160153",
        "20160101",
        "20151253",
        "20141201",
        "20141249",
        "2013011",
        "20131399",
        "201",
        "",
        "2013-1-1",
    ]
    fact_rows = [
        (week_key, name, volume, *rng.choices(prices, k=4), None)
        for week_key in week_keys
        for name in NAMES[1:]
        for volume in rng.sample(["7", "7.0", "007", "-1", "0", "", "1" * 16], 3)
    ]
    rows_by_table = {
        "staging_bars": staging_rows + staging_rows[:50] + flat_price_rows,
        "bar_batches": batch_rows,
        "weekly_fact": fact_rows,
        "landing_files": [
            (name, DELIVERY_TIME, text) for name, text in VALID_FILES.items()
        ],
        "arriving_files": [
            (name, DELIVERY_TIME, text)
            for name, text in (VALID_FILES | MALFORMED_FILES).items()
        ],
    }
    for table_name, rows in rows_by_table.items():
        sample = pq.read_table(source_dir / f"{table_name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row, strict=True)) for row in rows],
            sample.schema,
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), target_dir / f"{table_name}.parquet"
        )
