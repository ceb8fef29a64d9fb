"""Compare every query that has reference SQL with DuckDB's result on the same snapshot."""

import shutil

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tickermart.catalog import get_all_queries
from tickermart.crosscheck import get_reference_sql, load_statement
from tickermart.streaming.queries import stream_drop_resent_bars

QUERIES = get_all_queries()
DATABASE_QUERIES = [name for name in QUERIES if "database" in name]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if get_reference_sql(QUERIES[name]) and name not in DATABASE_QUERIES
    ],
)
def test_query_matches_sql(spark, odd_snapshot, name):
    assert_matches_sql(QUERIES[name], spark, odd_snapshot)


def test_deduplicated_bars_match_sql(spark, odd_snapshot):
    deduplicated_df = stream_drop_resent_bars(spark, odd_snapshot).drop("row_id")
    assert_same_rows(
        deduplicated_df.toArrow(),
        run_sql(load_statement("streaming", "distinct_bars"), odd_snapshot),
    )


@pytest.fixture(scope="module")
def refused_snapshot(odd_snapshot, tmp_path_factory) -> str:
    """Return a snapshot whose landing files are replaced by the arriving files, including malformed lines."""
    snapshot_dir = shutil.copytree(
        odd_snapshot, tmp_path_factory.mktemp("refused"), dirs_exist_ok=True
    )
    shutil.copyfile(
        snapshot_dir / "arriving_files.parquet", snapshot_dir / "landing_files.parquet"
    )
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "name",
    [
        "read_landing_folder",
        "load_folder_and_refresh_fact",
        "first_load_into_empty_mart",
    ],
)
def test_rejected_load_is_logged_and_leaves_data_unchanged(
    spark, refused_snapshot, caplog, name
):
    assert_matches_sql(QUERIES[name], spark, refused_snapshot)
    assert "damaged line(s)" in caplog.text
