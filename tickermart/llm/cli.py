"""Run a text operator over a corpus, which is a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from tickermart.catalog import get_package_queries
from tickermart.scratch import scratch_scope
from tickermart.session import get_or_create_session


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    queries = get_package_queries("llm")
    parser = argparse.ArgumentParser(prog="tickermart.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="query", dest="query", required=True)
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the corpus folder; it is only read")
        subparser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    queries[args.query](get_or_create_session(), args.corpus).write.parquet(args.output)
