"""Run any job or analysis by name: ``python -m tallyline NAME``."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.catalog import QUERIES_BY_CATEGORY, QUERIES, SELF_PUBLISHING_QUERIES
from tallyline.settings import INPUT_ENV_VAR, OUTPUT_ENV_VAR, Settings
from tallyline.sinks.runs import RunFolder
from tallyline.storage.locations import Location

QueryFn = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected query in a dedicated Spark session."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("name")
    rows_to_show = options.pop("show")
    env_overrides = {
        INPUT_ENV_VAR: options.pop("input"),
        OUTPUT_ENV_VAR: options.pop("output"),
    }
    settings = Settings.from_environment(
        os.environ | {k: v for k, v in env_overrides.items() if v}
    )
    with settings.session(name) as spark:
        result_df = run(spark, QUERIES[name], settings, **options)
        if rows_to_show:
            result_df.show(rows_to_show, truncate=False)


def run(
    spark: SparkSession, query: QueryFn, settings: Settings, **options: object
) -> DataFrame:
    """Run ``query`` and save the result to a run folder, unless it writes its own output."""
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = settings.output_dir
    result_df = query(spark, settings.input_dir, **options)
    if query in SELF_PUBLISHING_QUERIES:
        return result_df
    output_location = Location(spark, settings.output_dir)
    run_folder = RunFolder.start(output_location, query.__name__, settings.input_dir)
    path = (run_folder.location / "rows").path
    result_df.write.parquet(path)
    run_folder.mark_complete()
    return spark.read.parquet(path)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per query, exposing keyword-only parameters as options."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="tallyline",
        description="Analytics for raw ledger exports. NAME --help explains a result in full.",
        epilog=format_query_list(),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in QUERIES.items():
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, description=description, formatter_class=formatter
        )
        subparser.add_argument(
            "--input", help=f"the folder of exports (default: ${INPUT_ENV_VAR})"
        )
        subparser.add_argument(
            "--output", help=f"where to write (default: ${OUTPUT_ENV_VAR})"
        )
        subparser.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def format_query_list() -> str:
    """List each query's name and docstring summary, grouped by category."""
    lines = []
    for category, queries in QUERIES_BY_CATEGORY.items():
        lines.append(f"\n{category}:")
        lines += [
            f"  {query.__name__}\n      {query.__doc__.splitlines()[0]}"
            for query in queries
        ]
    return "\n".join(lines)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=str if parameter.default is None else type(parameter.default),
        nargs="+" if parameter.annotation == Sequence[str] | None else None,
        default=parameter.default,
        help=None if parameter.default is None else f"default: {parameter.default}",
    )


if __name__ == "__main__":
    main()
