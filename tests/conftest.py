import os
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.building import make_arrow_table
from tests.by_hand import rows
from tests.odd_rows import write_with_edge_cases
from tickermart.operators.pinning import BROADCAST_SETTING
from tickermart.plans.mart import Mart
from tickermart.schemas import FACT, RECEIVED_SCHEMA, STAGING
from tickermart.session import overriding, session_builder
from tickermart.sources.snapshot import FILES_SCHEMA

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use session and JVM time zones far from UTC and from each other to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.extraJavaOptions": "-Duser.timezone=America/Denver",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(data_dir, tmp_path_factory) -> str:
    """Copy the smallest sample snapshot, add edge-case rows and files, and return its path."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_with_edge_cases(data_dir / "sf0.001", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def sample_snapshot(data_dir) -> str:
    """Return the path of a snapshot with enough tickers to evaluate models and searches."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def answer(spark, tmp_path) -> Callable[..., Counter]:
    """Return a function that runs a query on a snapshot of the given rows and collects all or selected columns."""
    schemas = {
        "staging_bars": STAGING.schema,
        "weekly_fact": FACT.schema,
        "bar_batches": RECEIVED_SCHEMA,
    }

    def run_query(query, columns: str = "*", **tables) -> Counter:
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(schemas.get(name, FILES_SCHEMA), records),
                tmp_path / f"{name}.parquet",
            )
        return rows(*query(spark, str(tmp_path)).select(*columns.split()).collect())

    return run_query


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    return Mart(spark, str(tmp_path / "mart"))


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing [new]"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overriding(spark, settings))


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Disable size-based broadcasting so that jobs take their large-data code paths."""
    configure({BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
