"""The command line: build, check and query the warehouse, load arriving files, or run a job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.jobs import JOBS
from kerbline.plans.build import build_all_models
from kerbline.plans.warehouse import MODELS, Warehouse
from kerbline.quality.validation import check_warehouse
from kerbline.session import start_session
from kerbline.streaming.csv_files import ingest_csv_files
from kerbline.streaming.runner import Pace

_PREVIEW_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=60)


def _list_jobs(given: argparse.Namespace) -> None:
    if given.job:
        print(inspect.getdoc(JOBS[given.job]))
        return
    for name, job in JOBS.items():
        print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")


def _build(given: argparse.Namespace) -> None:
    options = {"select": given.select, "run_id": given.run_id}
    _show(
        build_all_models(start_session(), given.data_dir, given.target_dir, **options)
    )


def _check(given: argparse.Namespace) -> int:
    validation = check_warehouse(start_session(), given.target_dir)
    _show(validation.results.orderBy("passed", "model", "column_name"))
    return 0 if validation.passed else 1


def _sql(given: argparse.Namespace) -> None:
    spark = start_session()
    Warehouse(spark, given.target_dir).create_views()
    _show(spark.sql(given.query))


def _ingest(given: argparse.Namespace) -> None:
    trigger_config = Pace(interval=given.every)
    _show(
        ingest_csv_files(
            start_session(), given.landing_dir, given.target_dir, trigger_config
        )
    )


def _run(given: argparse.Namespace) -> None:
    job = JOBS[given.job]
    options = {
        "target_dir": given.target_dir,
        "pace": given.every and Pace(interval=given.every),
    }
    options = {name: value for name, value in options.items() if value}
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{given.job} takes no {' or '.join(sorted(unsupported_options))}"
        )
    result = job(start_session(), given.data_dir, **options)
    if given.output:
        result.write.parquet(given.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    interval_help = (
        "keep the stream running and look for files this often, such as '1 minute'"
    )

    jobs = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    jobs.set_defaults(action=_list_jobs)

    build = subparsers.add_parser("build", help="build the models as tables")
    build.add_argument("data_dir", help="folder of the raw sources")
    build.add_argument("target_dir", help="folder for the tables; may be the same")
    build.add_argument(
        "--select", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    build.add_argument(
        "--run-id", help="give a stopped build's id to keep its finished tables"
    )
    build.set_defaults(action=_build)

    check = subparsers.add_parser(
        "check", help="check the built tables; exit with 1 on a failure"
    )
    check.add_argument("target_dir")
    check.set_defaults(action=_check)

    sql = subparsers.add_parser("sql", help="query the built tables with Spark SQL")
    sql.add_argument("target_dir")
    sql.add_argument("query")
    sql.set_defaults(action=_sql)

    ingest = subparsers.add_parser(
        "ingest", help="load the crash CSV files that are new in a folder"
    )
    ingest.add_argument("landing_dir")
    ingest.add_argument("target_dir")
    ingest.add_argument("--every", help=interval_help)
    ingest.set_defaults(action=_ingest)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="folder of the raw sources and any built models")
    run.add_argument(
        "--target-dir", help="folder for the tables of a job that keeps some"
    )
    run.add_argument("--every", help=interval_help)
    run.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    run.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.action(args) or 0
