"""Run a corpus query from the CLI: ``python -m postloom.llm NAME --tables IN --output OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from postloom.llm import queries
from postloom.session import build_session

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m postloom.llm", description=queries.__doc__
    )
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--tables", required=True, help="folder of the tables, as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(args.master), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
