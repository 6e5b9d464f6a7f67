"""Normalize or rate CSV and Parquet files, or run a ready-made job, from the command line."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.index import get_all_jobs
from formwright.model import Columns, Declarations, NormalForm
from formwright.operators.audits import highest_normal_form
from formwright.operators.profiling import build_manifest
from formwright.plans.normalize import normalize, normalize_csv
from formwright.plans.stages import STATEMENTS_FILE, Output
from formwright.session import get_session
from formwright.sources import files
from formwright.sources.csv_scan import read_csv, trim_headers

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input or a declaration is invalid."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(get_session(options.local_cores), options).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    except (ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_normalize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    write_all_stages = not options.final_only
    dialect = options.dialect
    output = Output(
        options.output,
        options.format,
        write_all_stages,
        options.resume,
        dialect=dialect,
    )
    common_args = (_build_declarations(options), options.target, output)
    if options.input_format == "csv":
        result = normalize_csv(
            spark, options.input, *common_args, options.schema, options.on_violation
        )
    else:
        result = normalize(
            _read_input(spark, options), *common_args, options.on_violation
        )
    print(
        files.read_text(
            spark, f"{options.output}/{options.target.label}/{STATEMENTS_FILE}"
        )
    )
    return build_manifest(result.tables).orderBy("table_name")


def _run_rate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rating_df = highest_normal_form(
        options.input, _read_input(spark, options), _build_declarations(options)
    )
    return rating_df.drop("table_name")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_all_jobs()[options.name]
    if "output" in inspect.signature(job).parameters:
        return job(spark, options.data_dir, options.output)
    result_df = job(spark, options.data_dir)
    if options.output is None:
        return result_df
    result_df.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.input_format == "csv":
        return read_csv(spark, options.input, options.schema).rows
    return trim_headers(
        spark.read.load(options.input, options.input_format, options.schema)
    )


def _build_declarations(options: argparse.Namespace) -> Declarations:
    return Declarations(
        key=options.key,
        fds=options.fd,
        mvds=options.mvd,
        jds=options.jd and [jd for jd in options.jd if jd],
        lists=options.lists,
        separator=options.separator,
        verbatim=options.verbatim,
    )


def _columns(text: str) -> Columns:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formwright", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "normalize", help="split a table and write the result"
    )
    subparser.set_defaults(command=_run_normalize)
    _add_table_arguments(subparser)
    add = subparser.add_argument
    add("output", help="folder for the tables, statements and findings")
    add(
        "--target", type=NormalForm.of, default="3", help="1, 2, 3, 3.5 or BCNF, 4 or 5"
    )
    add("--on-violation", choices=["stop", "report", "trust"], default="stop")
    add(
        "--format",
        choices=["csv", "parquet", "orc"],
        default="csv",
        help="of the output",
    )
    add(
        "--dialect",
        choices=["spark", "standard"],
        default="spark",
        help="of the statements",
    )
    add("--final-only", action="store_true", help="write no stage below the target")
    add(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run completed",
    )

    subparser = subparsers.add_parser(
        "rate", help="tell which normal forms a table meets"
    )
    subparser.set_defaults(command=_run_rate)
    _add_table_arguments(subparser)

    subparser = subparsers.add_parser("job", help="run a ready-made job")
    subparser.set_defaults(command=_run_job)
    subparser.add_argument(
        "name", choices=sorted(get_all_jobs()), metavar="name", help="%(choices)s"
    )
    subparser.add_argument("data_dir", help="folder with the raw Parquet tables")
    subparser.add_argument(
        "--output", help="folder for what the job writes, or else for its result"
    )
    return parser


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    dependency_kwargs = {
        "nargs": 2,
        "type": _columns,
        "action": "append",
        "metavar": ("LEFT", "RIGHT"),
    }
    add("input", help="a file, or a folder of files")
    add("--input-format", choices=["csv", "parquet", "orc"], default="csv")
    add("--schema", help='such as "id bigint, name string"; inferred if left out')
    add(
        "--key",
        type=_columns,
        required=True,
        help="the key's columns, separated by commas",
    )
    add(
        "--fd",
        **dependency_kwargs,
        default=[],
        help="a functional dependency; may be repeated",
    )
    add(
        "--mvd",
        **dependency_kwargs,
        default=[],
        help="a multi-valued dependency; may be repeated",
    )
    add(
        "--jd",
        nargs="*",
        type=_columns,
        action="append",
        metavar="PIECE",
        help="a join dependency; searched for if left out, and none if given without pieces",
    )
    add(
        "--lists",
        type=_columns,
        help='the list columns; detected if left out, "" for none',
    )
    add("--separator", default=",", help="between the elements of a list")
    add(
        "--verbatim",
        type=_columns,
        default=(),
        help="text columns that must not be cleaned",
    )
