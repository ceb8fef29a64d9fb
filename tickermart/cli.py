"""Load, maintain and query a data mart of daily stock prices.

The exit status is 0 on success and 3 if the input was rejected, in which case nothing has changed.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tickermart.catalog import get_all_queries
from tickermart.errors import InputRejectedError
from tickermart.functions.fields import NUMBER_FORMS, ParseOptions
from tickermart.plans import corrections, load, refresh, upkeep
from tickermart.plans.database import DatabaseMart
from tickermart.plans.full_run import load_and_refresh
from tickermart.plans.importing import import_mart
from tickermart.plans.mart import Mart
from tickermart.plans.replay import replay_quarantine
from tickermart.quality.deliveries import audit_files, infer_schemas
from tickermart.quality.reconciliation import compare_folder
from tickermart.reports.dashboard import DASHBOARD, build_dashboard_panels
from tickermart.reports.fact import ROLLUP, rollup
from tickermart.schemas import CUTOFF_DATE, FACT, RECEIVED_SCHEMA, STAGING
from tickermart.scratch import scratch_scope
from tickermart.session import get_or_create_session
from tickermart.sources.database import Database
from tickermart.sources.dialects import SqlTable
from tickermart.sources.folder import PRICE_FILE_PATTERN, list_files
from tickermart.sources.table import PartitionGrain
from tickermart.streaming import feed
from tickermart.streaming.ingest import ingest_new_files

log = logging.getLogger(__name__)

EXIT_REJECTED = 3

MERGE_POLICIES = {
    "update-only": corrections.correct_stored_bars,
    "insert-only": corrections.add_missing_bars,
    "replace-days": corrections.replace_days,
    "upsert-and-refresh": corrections.merge_and_refresh,
}
STREAMS = {
    "means": feed.update_live_means,
    "board": feed.update_board,
    "distinct": feed.pass_distinct_bars,
    "health": feed.update_feed_health,
    "alerts": feed.raise_restatement_alerts,
}
CREDENTIAL_ENV_VARS = {
    "user": "TICKERMART_DB_USER",
    "password": "TICKERMART_DB_PASSWORD",
}

ARGUMENTS = {
    "mart": {"help": "the mart's root folder"},
    "folder": {"help": "the folder of price files"},
    "received": {"help": "the folder of Parquet files with received bars"},
    "first_month": {"type": int, "help": "as yyyyMM"},
    "last_month": {"type": int, "help": "as yyyyMM"},
    "policy": {"choices": MERGE_POLICIES},
    "stream": {"choices": STREAMS},
    "check": {"choices": ("files", "schemas", "lines", "tickers")},
    "url": {
        "help": f"a JDBC URL; the login comes from {' and '.join(CREDENTIAL_ENV_VARS.values())}"
    },
    "name": {"help": "one of the names that `queries` lists"},
    "snapshot": {
        "help": "a snapshot's folder or a mart's root folder; it is only read"
    },
    "--grain": {
        "type": PartitionGrain,
        "choices": list(PartitionGrain),
        "default": PartitionGrain.MONTH,
        "help": "the span of a partition",
    },
    "--buckets": {
        "type": int,
        "default": 1,
        "help": "into how many partitions that span is split by ticker",
    },
    "--pattern": {
        "default": PRICE_FILE_PATTERN,
        "help": "a glob for the names of price files (default: %(default)s)",
    },
    "--date-patterns": {
        "nargs": "+",
        "default": (),
        "help": "further spellings of dates, such as dd/MM/yyyy",
    },
    "--number-forms": {
        "nargs": "+",
        "default": (),
        "choices": NUMBER_FORMS,
        "help": "further spellings of prices",
    },
    "--missing-tokens": {
        "nargs": "+",
        "default": (),
        "help": "further spellings of null",
    },
    "--delivered": {
        "help": "a Parquet table of file and modified_at, to use instead of the files' own times"
    },
    "--since": {
        "type": date.fromisoformat,
        "default": CUTOFF_DATE,
        "help": "the fact's cutoff (default: %(default)s)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the stamp for matched rows (default: now, in UTC)",
    },
    "--run-id": {"help": "give the id of a stopped run to finish it"},
    "--limit": {"type": int, "help": "load only this many files, the first by name"},
    "--stamp-inserts": {"action": "store_true", "help": "stamp new rows too"},
    "--changed-only": {
        "action": "store_true",
        "help": "skip months in which staging has not changed",
    },
    "--files-per-batch": {"type": int, "help": "commit after this many files"},
    "--staging-table": {"default": "staging"},
    "--fact-table": {"default": "fact"},
    "--columns": {
        "nargs": "+",
        "default": (),
        "help": "the database's own column names, such as name=Name",
    },
    "--text-width": {
        "type": int,
        "help": "the width of the text columns that are created",
    },
    "--output": {
        "help": "a new folder for the result as Parquet (default: show the first rows)"
    },
}
FILE_OPTIONS = ("--pattern", "--date-patterns", "--number-forms", "--missing-tokens")
DATABASE_OPTIONS = ("--staging-table", "--fact-table", "--columns", "--text-width")

Command = Callable[[argparse.Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `ARGUMENTS`. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickermart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.set_defaults(
            function=handler, run_time=datetime.now(UTC).replace(tzinfo=None)
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickermart").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.function(args)
    except InputRejectedError as error:
        log.error("Refused: %s", error)
        return EXIT_REJECTED
    return 0


def _open_mart(args: argparse.Namespace) -> Mart:
    """Open an existing mart. New tables inherit the staging table's partitioning."""
    staging = Mart(get_or_create_session(), args.mart).open(STAGING)
    if not staging.version:
        raise SystemExit(
            f"There is no mart in {args.mart}; create one with `tickermart init`."
        )
    return Mart(get_or_create_session(), args.mart, staging.grain, staging.buckets)


def _read_received(args: argparse.Namespace) -> DataFrame:
    return get_or_create_session().read.schema(RECEIVED_SCHEMA).parquet(args.received)


def _get_file_options(args: argparse.Namespace) -> dict:
    """Return the file selection and parsing options as keyword arguments for the load functions."""
    parse_options = ParseOptions(
        tuple(args.date_patterns), tuple(args.number_forms), tuple(args.missing_tokens)
    )
    delivery_options = (
        {"delivered": get_or_create_session().read.parquet(args.delivered)}
        if getattr(args, "delivered", None)
        else {}
    )
    return {"pattern": args.pattern, "spelling": parse_options, **delivery_options}


def _open_database_mart(args: argparse.Namespace) -> DatabaseMart:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    column_mapping = dict(pair.split("=", 1) for pair in args.columns)
    tables = (
        SqlTable(name, column_mapping) for name in (args.staging_table, args.fact_table)
    )
    return DatabaseMart(
        Database(
            get_or_create_session(), args.url, credentials, text_width=args.text_width
        ),
        *tables,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


@command("init", "mart", "--grain", "--buckets")
def _init(args):
    """Create an empty mart."""
    Mart(get_or_create_session(), args.mart, args.grain, args.buckets).create()


@command(
    "run",
    "mart",
    "folder",
    *FILE_OPTIONS,
    "--since",
    "--run-time",
    "--run-id",
    "--stamp-inserts",
)
def _run(args):
    """Upsert a folder into staging, then refresh the fact table."""
    options = {
        "since": args.since,
        "run_id": args.run_id,
        "stamp_inserts": args.stamp_inserts,
    }
    load_and_refresh(
        _open_mart(args),
        args.folder,
        args.run_time,
        **_get_file_options(args),
        **options,
    )


@command(
    "load", "mart", "folder", *FILE_OPTIONS, "--limit", "--run-time", "--stamp-inserts"
)
def _load(args):
    """Upsert a folder into staging."""
    options = {"limit": args.limit, "stamp_inserts": args.stamp_inserts}
    load.load_folder(
        _open_mart(args),
        args.folder,
        args.run_time,
        **_get_file_options(args),
        **options,
    )


@command("load-leniently", "mart", "folder", *FILE_OPTIONS, "--delivered", "--run-time")
def _load_with_quarantine(args):
    """Upsert a folder's valid lines into staging and quarantine the rest."""
    load.load_leniently(
        _open_mart(args), args.folder, args.run_time, **_get_file_options(args)
    )


@command(
    "replay", "mart", "folder", *FILE_OPTIONS, "--delivered", "--run-time", "--output"
)
def _replay(args):
    """Reparse quarantined malformed lines with additional formats and load those that are now valid."""
    _write_or_show(
        replay_quarantine(
            _open_mart(args), args.folder, args.run_time, **_get_file_options(args)
        ),
        args,
    )


@command("reload", "mart", "folder", *FILE_OPTIONS)
def _reload(args):
    """Overwrite staging with the contents of a folder."""
    load.replace_from_folder(_open_mart(args), args.folder, **_get_file_options(args))


@command(
    "refresh", "mart", "--since", "--changed-only", "--run-time", "--stamp-inserts"
)
def _refresh(args):
    """Refresh the fact table from staging."""
    options = {
        "since": args.since,
        "changed_only": args.changed_only,
        "stamp_inserts": args.stamp_inserts,
    }
    refresh.refresh_fact(_open_mart(args), args.run_time, **options)


@command("rebuild", "mart", "first_month", "last_month")
def _rebuild(args):
    """Rebuild the fact table for a range of months."""
    refresh.rebuild_months(_open_mart(args), args.first_month, args.last_month)


@command(
    "ingest",
    "mart",
    "folder",
    *FILE_OPTIONS,
    "--delivered",
    "--since",
    "--run-time",
    "--files-per-batch",
)
def _ingest(args):
    """Ingest the files that arrived since the last ingest, and update the staging and fact tables."""
    options = {"since": args.since, "files_per_batch": args.files_per_batch}
    ingest_new_files(
        _open_mart(args),
        args.folder,
        args.run_time,
        **_get_file_options(args),
        **options,
    )


@command("backlog", "mart", "received")
def _merge_backlog(args):
    """Merge pending batches into staging sequentially."""
    for batch_no, outcome in corrections.merge_backlog(
        _open_mart(args), _read_received(args)
    ).items():
        print(batch_no, outcome)


@command("merge", "policy", "mart", "received", "--run-time")
def _merge(args):
    """Merge all received bars into staging as a single batch."""
    MERGE_POLICIES[args.policy](_open_mart(args), _read_received(args), args.run_time)


@command("publish-changes", "mart", "received", "--run-time", "--run-id")
def _publish_changes(args):
    """Upsert all received bars into staging and append the changes to the change feed."""
    run_id = args.run_id or args.run_time.isoformat()
    corrections.merge_and_publish_changes(
        _open_mart(args), _read_received(args), args.run_time, run_id
    )


@command("history", "mart", "received")
def _rebuild_history(args):
    """Rebuild the version history table for all received bars."""
    upkeep.record_history(_open_mart(args), _read_received(args))


@command("reports", "mart")
def _rebuild_reports(args):
    """Rebuild the rollup and dashboard tables from the fact table."""
    mart = _open_mart(args)
    fact_df = mart.read(FACT)
    mart.open(ROLLUP).overwrite(rollup(fact_df))
    mart.open(DASHBOARD).overwrite(build_dashboard_panels(fact_df))


@command("inspect", "check", "mart", "folder", "--pattern", "--output")
def _inspect(args):
    """Check a folder without loading it."""
    checks = {
        "files": lambda: list_files(get_or_create_session(), args.folder, args.pattern),
        "schemas": lambda: infer_schemas(
            get_or_create_session(), args.folder, args.pattern
        ),
        "lines": lambda: audit_files(
            args.folder, _open_mart(args).read(STAGING), args.pattern
        ),
        "tickers": lambda: compare_folder(
            args.folder, _open_mart(args).read(STAGING), args.pattern
        ),
    }
    _write_or_show(checks[args.check](), args)


@command("stream", "stream", "mart", "received", "--files-per-batch")
def _stream(args):
    """Update a table from the bars received since its last update."""
    STREAMS[args.stream](
        _open_mart(args),
        feed.read_feed(get_or_create_session(), args.received, args.files_per_batch),
    )


@command("compact", "mart")
def _compact(args):
    """Deduplicate staging to one bar per ticker and day, and archive the removed rows."""
    upkeep.deduplicate_daily_bars(_open_mart(args))


@command("repair-keys", "mart")
def _repair_keys(args):
    """Normalize fact table volume keys such as 1200.0 to their integer form."""
    upkeep.repair_volume_keys(_open_mart(args))


@command("db-init", "url", *DATABASE_OPTIONS)
def _database_init(args):
    """Create the staging and fact tables in a SQL database."""
    mart = _open_database_mart(args)
    mart.create_staging()
    mart.create_fact()


@command(
    "db-run", "url", "folder", *FILE_OPTIONS, "--since", "--run-time", *DATABASE_OPTIONS
)
def _database_run(args):
    """Upsert a folder into a database's staging table, then refresh its fact table."""
    _open_database_mart(args).load_and_refresh(
        args.folder, args.run_time, since=args.since, **_get_file_options(args)
    )


@command(
    "db-load",
    "url",
    "folder",
    *FILE_OPTIONS,
    "--limit",
    "--run-time",
    *DATABASE_OPTIONS,
)
def _database_load(args):
    """Upsert a folder into a database's staging table."""
    _open_database_mart(args).load_folder(
        args.folder, args.run_time, limit=args.limit, **_get_file_options(args)
    )


@command("db-reload", "url", "folder", *FILE_OPTIONS, *DATABASE_OPTIONS)
def _database_reload(args):
    """Overwrite a database's staging table with the contents of a folder."""
    _open_database_mart(args).replace_from_folder(
        args.folder, **_get_file_options(args)
    )


@command("db-refresh", "url", "--since", "--run-time", *DATABASE_OPTIONS)
def _database_refresh(args):
    """Refresh a database's fact table from its staging table."""
    _open_database_mart(args).refresh_fact(args.run_time, since=args.since)


@command("db-import", "url", "mart", *DATABASE_OPTIONS, "--output")
def _database_import(args):
    """Overwrite a mart's staging and fact tables from a database, and show monthly control totals."""
    _write_or_show(import_mart(_open_database_mart(args), _open_mart(args)), args)


@command("queries")
def _list_queries(args):
    """List the available queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {query.__doc__}")


@command("query", "name", "snapshot", "--output")
def _query(args):
    """Run a query on a snapshot or a mart."""
    queries = get_all_queries()
    if args.name not in queries:
        raise SystemExit(f"There is no query {args.name!r}; see `tickermart queries`.")
    _write_or_show(queries[args.name](get_or_create_session(), args.snapshot), args)
