"""Command-line interface. See `python -m wellsift --help`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from wellsift import jobs
from wellsift.plans import submission
from wellsift.plans.modelling import MODEL, SUBMISSION
from wellsift.plans.settings import Settings
from wellsift.session import get_or_create_session
from wellsift.sources.csv_files import CsvTables
from wellsift.sources.stages import StageVersion, IncompleteStageError, Stage
from wellsift.sources.tables import Tables


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions in `wellsift.jobs` and return them keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(jobs.__path__, "wellsift.jobs.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings", inspect.getdoc(Settings))
    for field in fields(Settings):
        flag = "--" + field.name.replace("_", "-")
        if isinstance(field.default, bool):
            group.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=field.default
            )
        elif isinstance(field.default, tuple):
            group.add_argument(
                flag,
                nargs="+",
                type=type(next(iter(field.default), "")),
                default=field.default,
            )
        else:
            group.add_argument(flag, type=type(field.default), default=field.default)


def _build_settings(args: argparse.Namespace) -> Settings:
    values = {
        field.name: getattr(args, field.name, field.default)
        for field in fields(Settings)
    }
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wellsift", description="From raw water point records to predictions."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=summary, formatter_class=argparse.RawDescriptionHelpFormatter
        )

    run_parser = add_command("run", "clean, transform, tune and write the submission")
    resume_parser = add_command("resume", "finish a run from one of its stored stages")
    predict_parser = add_command(
        "predict", "score another folder's scoring table with a finished run"
    )
    job_parser = add_command("job", "run a single job and store its result")
    add_command("jobs", "list the jobs")

    resume_parser.add_argument("stage", choices=submission.RESUMABLE)
    job_parser.add_argument("name", choices=available_jobs(), metavar="name")
    for input_parser in (run_parser, predict_parser, job_parser):
        input_parser.add_argument("data_dir", help="folder of the input tables")
    for output_parser in (run_parser, resume_parser, predict_parser, job_parser):
        output_parser.add_argument("output_dir", help="folder of the stored stages")
    for input_parser in (run_parser, predict_parser):
        input_parser.add_argument(
            "--csv", action="store_true", help="the tables are CSV files, not Parquet"
        )
    _add_settings_arguments(run_parser)
    _add_settings_arguments(resume_parser)
    return parser


def _open_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return (CsvTables if args.csv else Tables)(spark, args.data_dir)


def _report_run(
    spark: SparkSession, output_dir: str, submission_version: StageVersion
) -> None:
    model = Stage(spark, output_dir, MODEL).current()
    print(model.details["setting"])
    print(
        "accuracy:",
        ", ".join(
            f"{scope} {value:.4f}" for scope, value in model.details["accuracy"].items()
        ),
    )
    test_confusion_df = model.table("confusion").filter("scope = 'test'")
    test_confusion_df.groupBy("actual").pivot("predicted").sum("n").orderBy(
        "actual"
    ).show()
    print(submission_version.path(SUBMISSION))


def _run_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    output_dir = args.output_dir
    if args.command == "run":
        _report_run(
            spark,
            output_dir,
            submission.run(_open_tables(spark, args), output_dir, settings),
        )
    elif args.command == "resume":
        _report_run(
            spark,
            output_dir,
            submission.resume(spark, output_dir, args.stage, settings),
        )
    elif args.command == "predict":
        predictions_df = submission.predict_records(
            _open_tables(spark, args).read("scoring_points"), output_dir
        )
        print(
            Stage(spark, output_dir, "scored")
            .publish({"result": predictions_df}, file_format="csv")
            .path("result")
        )
    else:
        job = available_jobs()[args.name]
        job_kwargs = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        version = Stage(spark, output_dir, args.name).publish(
            {"result": job(spark, args.data_dir, **job_kwargs)}
        )
        version.table("result").show()
        print(version.path("result"))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        settings = _build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    try:
        _run_command(get_or_create_session(args.master), args, settings)
    except IncompleteStageError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()
