"""Run one of the corpus queries: `python -m tallyhall.llm QUERY DATA_DIR [--output FOLDER]`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhall.llm.queries import QUERIES
from tallyhall.session import build_session
from tallyhall.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(
        prog="tallyhall.llm",
        description="Prepare a text corpus for training, on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output",
            help="write the result here as Parquet instead of showing its first rows",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or build_session(args.master), args.data_dir
    )
    if args.output:
        replace_table(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
