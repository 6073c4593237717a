"""Apply one corpus operator to a folder of tables and save its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, getmembers, isfunction

from sessionbook.llm import queries
from sessionbook.runtime import start_spark

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m sessionbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(query), description=getdoc(query)
        )
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = start_spark(f"sessionbook {args.query}")
    QUERIES[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
