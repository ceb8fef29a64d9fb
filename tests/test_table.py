from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.building import bar, make_staging_df
from tickermart.errors import ConcurrentWriteError
from tickermart.functions.calendar import month_range
from tickermart.schemas import FACT, STAGING
from tickermart.sources.filesystem import Folder
from tickermart.sources.table import MARKS_PER_KIND, PartitionGrain, StoredTable

BARS = [
    bar(1.0, date=date(2015, 12, 1)),
    bar(2.0),
    bar(3.0, date=date(2016, 2, 1)),
    bar(4.0, date=None),
]


def read_closes(table: StoredTable, months=None) -> list[float]:
    return sorted(row.close for row in table.read(months).collect())


def reopen_table(table: StoredTable) -> StoredTable:
    return StoredTable.open(table.spark, table.location, STAGING)


@pytest.fixture
def table(spark, tmp_path, request) -> StoredTable:
    grain = getattr(request, "param", PartitionGrain.MONTH)
    return StoredTable.open(spark, tmp_path / "my [table]", STAGING, grain).commit(
        make_staging_df(spark, BARS)
    )


def test_missing_table_is_empty_with_declared_schema(spark, tmp_path):
    df = StoredTable.open(spark, tmp_path / "absent", STAGING).read()
    assert dict(df.dtypes) == STAGING.types
    assert df.isEmpty()


@pytest.mark.parametrize("table", list(PartitionGrain), indirect=True)
def test_replacing_a_month_preserves_other_months(spark, table):
    table.commit(make_staging_df(spark, [bar(9.0)]), replacing=[201601])
    current = reopen_table(table)
    assert read_closes(current) == [1.0, 3.0, 4.0, 9.0]
    assert read_closes(current, [201602, 0]) == [3.0, 4.0]
    assert current.read([201512]).inputFiles() == table.read([201512]).inputFiles()
    assert 201601 in current.months_changed_since(1)
    assert 201512 not in current.months_changed_since(1)


def test_multi_month_rewrite_writes_one_file_per_month(spark, table):
    days = [date(2015, month, day) for month in range(1, 13) for day in range(1, 9)]
    shuffled_df = make_staging_df(
        spark, [bar(7.0, date=day) for day in days]
    ).repartition(4)
    months = month_range(201501, 201512)
    rewritten = table.commit(shuffled_df, replacing=months)
    assert read_closes(rewritten) == [2.0, 3.0, 4.0] + [7.0] * len(days)
    assert len(rewritten.read(months).inputFiles()) == 12


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "close", F.when(F.col("close") == 3, F.raise_error("lost")).otherwise(0.0)
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, {"done": True})
    assert reopen_table(table) == table
    assert read_closes(reopen_table(table)) == [1.0, 2.0, 3.0, 4.0]


def test_stale_writer_raises_concurrent_write_error(spark, table):
    table.commit(make_staging_df(spark, [bar(5.0)]))
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(make_staging_df(spark, [bar(6.0)]))
    assert read_closes(reopen_table(table)) == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    barrier = Barrier(6)

    def publish_all(writer_id: int) -> list[bool]:
        return [
            barrier.wait() >= 0 and folder.publish_text(f"{i}.json", str(writer_id))
            for i in range(15)
        ]

    with ThreadPoolExecutor(6) as pool:
        results = list(pool.map(publish_all, range(6)))
    for i, succeeded in enumerate(zip(*results, strict=True)):
        assert sum(succeeded) == 1 and folder.read_text(f"{i}.json") == str(
            succeeded.index(True)
        )
    assert len(list(folder.entries())) == 15


def test_retains_only_latest_marks_per_kind(table):
    run_marks = {f"run/{i}": i for i in range(MARKS_PER_KIND)}
    table.commit(marks={"stream/a": 1, "compaction": 1, **run_marks}).commit(
        marks={"run/0": "again", "run/new": 1}
    )
    assert reopen_table(table).marks.keys() == {
        "stream/a",
        "compaction",
        "run/new",
        *run_marks,
    } - {"run/1"}


def test_open_rejects_mismatched_layout(spark, table):
    with pytest.raises(ValueError, match="not a fact table"):
        StoredTable.open(spark, table.location, FACT)
