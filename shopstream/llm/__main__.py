"""CLI entry point: `python -m shopstream.llm PLAN DATA_DIR OUTPUT` runs one operator over a corpus."""

import argparse
import inspect
from collections.abc import Sequence

from shopstream.llm import plans
from shopstream.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shopstream.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(metavar="PLAN", required=True)
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        if plan.__module__ == plans.__name__:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=plan.__doc__, description=plan.__doc__
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the corpus tables"
            )
            subparser.add_argument("output", help="a new Parquet folder")
            subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(
        build_session(f"shopstream {args.plan.__name__}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
