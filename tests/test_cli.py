from collections import Counter

import pytest

from tests.building import NOW, collect_row_counts, write_price_file
from tickermart.catalog import get_all_queries
from tickermart.cli import EXIT_REJECTED, main
from tickermart.schemas import FACT, STAGING


def test_mart_commands_end_to_end(spark, mart, landing, tmp_path):
    landing_dir = str(landing)
    output_dir = str(tmp_path / "means")
    assert main(["init", mart.root, "--grain", "year", "--buckets", "3"]) == 0
    assert main(["run", mart.root, landing_dir]) == EXIT_REJECTED

    write_price_file(landing, "a.csv", "2016-01-04,1,1,1,1,10,A")
    assert main(["run", mart.root, landing_dir]) == 0
    write_price_file(landing, "a.csv", "2016-01-04,2,2,2,2,10,A")
    assert main(["load", mart.root, landing_dir, "--limit", "5"]) == 0
    assert (
        main(["query", "weekly_volume_means", mart.root, "--output", output_dir]) == 0
    )
    assert collect_row_counts(spark.read.parquet(output_dir), "media_close") == Counter(
        [(2.0,)]
    )

    assert main(["refresh", mart.root, "--run-time", NOW.isoformat()]) == 0
    assert collect_row_counts(mart.read(STAGING), "close") == Counter([(2.0,)])
    assert collect_row_counts(mart.read(FACT), "media_close", "created_at") == Counter(
        [(2.0, NOW)]
    )
    assert (mart.open(FACT).grain, mart.open(FACT).buckets) == ("year", 3)


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_refresh_fails_on_missing_mart_without_creating_it(spark, tmp_path):
    with pytest.raises(SystemExit, match="There is no mart"):
        main(["refresh", str(tmp_path / "mrat")])
    assert not (tmp_path / "mrat").exists()
