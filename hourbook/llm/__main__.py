"""Run a corpus report on a directory of tables: ``python -m hourbook.llm REPORT FOLDER OUTPUT``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from hourbook.llm import queries
from hourbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report to a new directory as Parquet."""
    parser = ArgumentParser(prog="python -m hourbook.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        argspec = inspect.getfullargspec(report)
        if argspec.args == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(report).splitlines()[0]
            )
            subparser.set_defaults(report=report)
            subparser.add_argument("data_dir", help="a folder of Parquet tables")
            subparser.add_argument("output", help="a new folder for the report")
            for option in argspec.kwonlyargs:
                subparser.add_argument(f"--{option.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output_dir = options.pop("output")
    report(build_session(), **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
