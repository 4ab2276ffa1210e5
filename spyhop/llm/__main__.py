"""``python -m spyhop.llm``: run a corpus query on a directory of input tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spyhop.catalog import discover_queries
from spyhop.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and show the result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="spyhop.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(["spyhop.llm"]).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="a folder of tables named NAME.parquet"
        )
        subparser.add_argument("--output", help="a new folder to write the result to")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
