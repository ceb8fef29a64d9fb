"""Tests for the database jobs, using an in-process embedded Derby database."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from math import inf, nan
from unittest.mock import patch

import pytest

from tests.building import (
    MONDAY,
    NOW,
    bar,
    collect_row_counts,
    series,
    make_staging_df,
    write_price_file,
)
from tickermart.errors import AmbiguousMatchError, UnsupportedValueError
from tickermart.operators.merge import STAGING_RULE, MergeRule
from tickermart.plans.database import DatabaseMart
from tickermart.schemas import FACT, PRICES, STAGING
from tickermart.sources.database import Database
from tickermart.sources.dialects import DIALECTS, SqlTable, get_dialect
from tickermart.sources.embedded import embedded_database


@pytest.fixture
def database_mart(spark) -> Iterator[DatabaseMart]:
    with embedded_database(spark) as database:
        yield DatabaseMart(database)


def list_table_names(database: Database) -> set[str]:
    tables_df = database.spark.read.jdbc(database.url, "SYS.SYSTABLES").where(
        "TABLETYPE = 'T'"
    )
    return {row.TABLENAME for row in tables_df.collect()}


def test_load_and_refresh_compare_names_exactly(spark, database_mart, landing):
    database_mart.create_staging(
        make_staging_df(spark, [bar(1.0), bar(1.0, name=None)])
    )
    database_mart.create_fact()
    write_price_file(
        landing,
        "a.csv",
        *(f"2016-01-04,2,2,2,2,10,{name}" for name in ("A", "a", "A ", "")),
    )
    database_mart.load_and_refresh(landing, NOW)
    database_mart.refresh_fact(NOW)
    assert collect_row_counts(
        database_mart.read_staging(), "name", "close", "created_at"
    ) == Counter(
        [
            ("A", 2.0, NOW),
            ("a", 2.0, None),
            ("A ", 2.0, None),
            (None, 1.0, None),
            (None, 2.0, None),
        ]
    )
    assert collect_row_counts(
        database_mart.read_fact(), "name", "created_at"
    ) == Counter([("A", NOW), ("a", NOW), ("A ", NOW)])
    assert list_table_names(database_mart.database) == {"STAGING", "FACT"}


def test_ambiguous_merge_rolls_back_and_drops_temp_table(spark, database_mart):
    database_mart.create_staging(make_staging_df(spark, [bar(1.0)]))
    batch_df = make_staging_df(spark, [bar(name="B"), bar(2.0), bar(3.0)])
    with pytest.raises(AmbiguousMatchError):
        database_mart.database.merge(SqlTable("staging"), batch_df, STAGING_RULE, NOW)
    assert collect_row_counts(database_mart.read_staging(), "name", "close") == Counter(
        [("A", 1.0)]
    )
    assert list_table_names(database_mart.database) == {"STAGING"}


def test_task_retry_does_not_duplicate_merged_rows(spark, database_mart):
    database_mart.create_staging()
    original_insert, calls = Database._insert, []

    def insert_with_task_retry(database, *args):
        calls.append(args)
        for _ in range(2 if len(calls) == 1 else 1):
            original_insert(database, *args)

    with patch.object(Database, "_insert", insert_with_task_retry):
        database_mart.database.merge(
            SqlTable("staging"), make_staging_df(spark, [bar()]), STAGING_RULE, NOW
        )
    assert database_mart.read_staging().count() == 1


def test_reads_use_balanced_partitions_and_predicate_pushdown(spark, database_mart):
    df = make_staging_df(
        spark, [*series([1.0] * 40, start=date(2012, 12, 22)), bar(date=None)]
    )
    database_mart.create_staging(df)
    assert collect_row_counts(database_mart.read_staging()) == collect_row_counts(df)
    partition_sizes = collect_row_counts(
        database_mart.read_staging().selectExpr("spark_partition_id() AS partition")
    )
    assert sorted(partition_sizes.values()) == [10, 10, 10, 11]
    assert database_mart.read_staging(since=date(2013, 1, 1)).count() == 30


def test_reads_and_upserts_into_existing_table_with_different_schema(
    database_mart, landing
):
    database_mart = replace(
        database_mart,
        staging_table=SqlTable("staging", {"name": "Name", "date": "Day"}),
    )
    price_ddl = ", ".join(f'"{column}" DECIMAL(18, 4)' for column in PRICES)
    database_mart.database.execute(
        f'CREATE TABLE staging ("Day" CHAR(10), {price_ddl}, "volume" INT, "Name" VARCHAR(9), "created_at" TIMESTAMP)',
        f"INSERT INTO staging VALUES ('{MONDAY}', 1, 2, 0.5, 1.5, 10, 'A', '{NOW}')",
    )
    staging_df = database_mart.read_staging(since=MONDAY)
    assert dict(staging_df.dtypes) == STAGING.types
    assert collect_row_counts(staging_df) == Counter(
        [(MONDAY, 1.0, 2.0, 0.5, 1.5, 10, "A", NOW)]
    )
    write_price_file(
        landing, "a.csv", "2016-01-04,2,2,2,2,10,A", "2016-01-04,3,3,3,3,10,B"
    )
    database_mart.load_folder(landing, NOW)
    assert collect_row_counts(database_mart.read_staging(), "name", "close") == Counter(
        [("A", 2.0), ("B", 3.0)]
    )


def test_converts_nan_to_null_and_rejects_unsupported_values(spark, database_mart):
    database = replace(database_mart.database, text_width=4)
    database_mart = replace(database_mart, database=database)
    database_mart.create_staging(
        make_staging_df(spark, [bar(nan, name="ABCD", high=1e308)])
    )
    for row, message in (
        (bar(close=-inf), "an infinite close"),
        (bar(name="ABC\U0001d400"), "a name of over 4"),
    ):
        with pytest.raises(UnsupportedValueError, match=message):
            database.merge(
                database_mart.staging_table,
                make_staging_df(spark, [bar(), row]),
                STAGING_RULE,
                NOW,
            )
    assert collect_row_counts(
        database_mart.read_staging(), "name", "close", "high"
    ) == Counter([("ABCD", None, 1e308)])
    assert list_table_names(database) == {"STAGING"}


def test_writes_infinity_and_long_text_when_dialect_supports_them(spark):
    database = Database(spark, "jdbc:postgresql://host/db")
    df = make_staging_df(spark, [bar(inf, name="A" * 99_999)])
    assert database._count_storable(df) == 1
    with patch("pyspark.sql.DataFrameWriter.jdbc", autospec=True) as mock_jdbc:
        database._insert(SqlTable("staging"), df, ())
    assert collect_row_counts(mock_jdbc.call_args.args[0]._df) == collect_row_counts(df)


def test_reload_replaces_every_row(spark, database_mart, landing):
    database_mart.create_staging(make_staging_df(spark, [bar(name="OLD")]))
    write_price_file(landing, "a.csv", "2016-01-04,2,2,2,2,10,NEW")
    database_mart.replace_from_folder(landing)
    assert collect_row_counts(
        database_mart.read_staging(), "name", "created_at"
    ) == Counter([("NEW", None)])


MERGE = (
    'MERGE INTO t stored USING w incoming ON stored."date" = incoming."date" AND stored."Name" = incoming."name"{exact}'
    ' WHEN MATCHED THEN UPDATE SET "close" = incoming."close", "created_at" = {stamp}'
    ' WHEN NOT MATCHED THEN INSERT ("date", "Name", "close")'
    ' VALUES (incoming."date", incoming."name", incoming."close")'
)
EXPECTED_STATEMENTS = {
    "derby": [
        "LOCK TABLE t IN EXCLUSIVE MODE",
        MERGE.format(
            exact=' AND LENGTH(stored."Name") = LENGTH(incoming."name")',
            stamp="TIMESTAMP('2024-02-01 00:00:00')",
        ),
    ],
    "postgresql": [
        "LOCK TABLE t IN EXCLUSIVE MODE",
        MERGE.format(exact="", stamp="TIMESTAMP '2024-02-01 00:00:00'"),
    ],
    "sqlserver": [
        "SELECT TOP 1 1 FROM t WITH (TABLOCKX, HOLDLOCK)",
        f"{MERGE};".format(
            exact=' AND CAST(CAST(stored."Name" AS NVARCHAR(MAX)) AS VARBINARY(MAX))'
            ' = CAST(CAST(incoming."name" AS NVARCHAR(MAX)) AS VARBINARY(MAX))',
            stamp="CAST('2024-02-01 00:00:00' AS DATETIME2)",
        ),
    ],
}


@pytest.mark.parametrize("product", DIALECTS)
def test_generates_merge_sql_from_rule(product):
    dialect = get_dialect(f"jdbc:{product}://host/db")
    rule = MergeRule(("date", "name"), ("close",))
    tables = SqlTable("t", {"name": "Name"}), SqlTable("w")
    assert (
        dialect.merge(*tables, STAGING.types, rule, NOW) == EXPECTED_STATEMENTS[product]
    )
    _, update_only_sql = dialect.merge(
        *tables, STAGING.types, replace(rule, insert=False), NOW
    )
    assert (
        "WHEN MATCHED" in update_only_sql and "WHEN NOT MATCHED" not in update_only_sql
    )


def test_repr_does_not_expose_credentials(spark):
    # These are dummy credentials for testing.
    database = Database(
        spark, "jdbc:postgresql://host/db?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(DatabaseMart(database))
