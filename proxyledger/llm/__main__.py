"""CLI entry point: `python -m proxyledger.llm <query> --data <corpus folder> --output <new folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from proxyledger.llm.queries import QUERIES
from proxyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m proxyledger.llm", description="Run one operator over a corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the corpus folder"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder for the result, as Parquet",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
