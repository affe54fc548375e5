"""Command-line interface. Each job is a subcommand, and its keyword arguments are that subcommand's options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import JOBS, Job
from tillwise.session import build_session
from tillwise.sources.scratch import temporary_space
from tillwise.sources.warehouse import Warehouse


def sql(spark: SparkSession, output_dir: str, query: str) -> DataFrame:
    """Run a SQL query on the stored tables and results, each registered as a view of the same name."""
    Warehouse(spark, output_dir).register_views()
    return spark.sql(query)


def superseded(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the directories of superseded or incomplete writes, which a retention policy may remove."""
    warehouse = Warehouse(spark, output_dir)
    folders = [
        (name, folder)
        for name in warehouse.names()
        for folder in warehouse.superseded(name)
    ]
    return spark.createDataFrame(folders, "output_name STRING, folder STRING")


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument if required, otherwise as an option. Dataclasses expand per field."""
    if is_dataclass(parameter.annotation):
        for field in inspect.signature(parameter.annotation).parameters.values():
            _add_parameter(parser, field)
        return
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_parameter_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if is_dataclass(parameter.annotation):
        return parameter.annotation(
            *[getattr(args, field.name) for field in fields(parameter.annotation)]
        )
    return getattr(args, parameter.name)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Order and clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**JOBS, "sql": sql, "superseded": superseded}.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="the cluster to run on, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="also write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, print the first rows of its result and clean up its scratch directories."""
    job_kwargs = {
        parameter.name: _get_parameter_value(parameter, args)
        for parameter in _get_job_parameters(args.job)
    }
    with temporary_space(spark):
        result = args.job(spark, **job_kwargs)
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job in its own Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        try:
            run(spark, args)
        except AnalysisException as error:
            parser.exit(1, f"{parser.prog}: {error.getMessage()}\n")
        except (FileNotFoundError, ValueError) as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
