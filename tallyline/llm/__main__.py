"""Run a corpus report by name: ``python -m tallyline.llm NAME --input FOLDER --output FOLDER``."""

import argparse
import os
from collections.abc import Sequence

from tallyline.__main__ import run
from tallyline.llm.queries import REPORTS
from tallyline.settings import INPUT_ENV_VAR, OUTPUT_ENV_VAR, Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report in a dedicated Spark session and write its rows to a new run folder."""
    args = build_parser().parse_args(argv)
    env_overrides = {INPUT_ENV_VAR: args.input, OUTPUT_ENV_VAR: args.output}
    settings = Settings.from_environment(os.environ | env_overrides)
    with settings.session(args.report.__name__) as spark:
        run(spark, args.report, settings)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per report."""
    parser = argparse.ArgumentParser(
        prog="tallyline.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("--input", required=True, help="the corpus folder")
        subparser.add_argument("--output", required=True, help="where to write")
        subparser.set_defaults(report=report)
    return parser


if __name__ == "__main__":
    main()
