"""List the jobs, run one of them, query published tables, compact tables, or find outdated files."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from plantlake.compaction import compact_tables
from plantlake.functions.tokens import TokenKey
from plantlake.jobs import JOBS, PACKAGES
from plantlake.plans.workforce.access import Role
from plantlake.session import build_session
from plantlake.sources.loads import build_load_windows
from plantlake.sources.sql_names import sync_catalog, list_stale_table_folders
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming.runner import TriggerConfig


def _parse_naive_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo:
        raise argparse.ArgumentTypeError(
            "times are local wall-clock times, without a zone"
        )
    return parsed


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder that holds the raw tables")
    run.add_argument(
        "--output",
        help="folder for the job's tables; a report is stored there under its own name",
    )
    run.add_argument(
        "--as-of",
        type=_parse_naive_datetime,
        help="reporting time, such as 2026-04-15T12:00",
    )
    run.add_argument(
        "--window-start",
        type=_parse_naive_datetime,
        help="first time of the automation log to use",
    )
    run.add_argument(
        "--excluded-sites",
        nargs="*",
        metavar="PREFIX",
        help="site prefixes kept out of reports",
    )
    run.add_argument(
        "--principal", metavar="ADDRESS", help="the one signed-in user to report for"
    )
    run.add_argument(
        "--role", choices=[role.value for role in Role], help="that user's access role"
    )
    run.add_argument(
        "--loads",
        nargs="+",
        type=_parse_naive_datetime,
        metavar="END",
        help="ends of the last and of new loads",
    )
    run.add_argument(
        "--pace",
        metavar="INTERVAL",
        help="keep following a stream, for example every '1 minute'",
    )
    run.add_argument(
        "--month",
        type=_parse_month,
        help="month to read back from the archive, such as 2026-02",
    )
    run.add_argument(
        "--database", help="catalog database in which the tables get their names"
    )
    run.add_argument(
        "--key-version",
        type=int,
        help="version of the secret under which tokens are made",
    )
    run.add_argument(
        "--secret-file", type=Path, help="file whose exact bytes are that secret"
    )
    run.add_argument("--master", help="Spark master, if not given by spark-submit")
    sql = subparsers.add_parser(
        "sql",
        help="query the tables that output folders have published under SQL names",
    )
    sql.add_argument("statement", metavar="STATEMENT")
    sql.add_argument(
        "--output",
        required=True,
        action="append",
        help="an output folder; may be given repeatedly",
    )
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    retired = subparsers.add_parser(
        "retired",
        help="list the folders of an output folder that no table uses any more",
    )
    retired.add_argument("--output", required=True, help="the output folder")
    compact = subparsers.add_parser(
        "compact", help="fold the appended changes of an output folder's keyed tables"
    )
    compact.add_argument("--output", required=True, help="the output folder")
    return parser


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _list_jobs() -> None:
    for package in PACKAGES:
        print(f"\n{_docstring_summary(package)}")
        for name in package.__all__:
            print(f"  {name:<35}{_docstring_summary(JOBS[name])}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "sql":
        spark = build_session()
        for output_dir in args.output:
            sync_catalog(Warehouse(spark, output_dir))
        spark.sql(args.statement).show(args.rows, truncate=False)
        return
    if args.command == "retired":
        warehouse = Warehouse(build_session(), args.output)
        # An interrupted job may have left a catalog entry pointing to a directory about to be listed as retired.
        sync_catalog(warehouse)
        print(
            *warehouse.retired_folders(), *list_stale_table_folders(warehouse), sep="\n"
        )
        return
    if args.command == "compact":
        print(*compact_tables(build_session(), args.output), sep="\n")
        return

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    if "keys" in job_params and None in (args.key_version, args.secret_file):
        parser.error(f"{args.job} needs --key-version and --secret-file")
    cli_params = {
        "as_of": args.as_of,
        "window_start": args.window_start,
        "excluded_sites": args.excluded_sites,
        "principal": args.principal,
        "role": args.role,
        "loads": args.loads and build_load_windows(*args.loads, with_rest=False),
        "pace": args.pace and TriggerConfig(args.pace),
        "month": args.month,
        "database": args.database,
        "keys": args.secret_file
        and [TokenKey(args.key_version, args.secret_file.read_bytes())],
    }
    job_kwargs = {
        name: value for name, value in cli_params.items() if value is not None
    }
    for name in job_kwargs.keys() - job_params.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    # A scheduled refresh publishes today's rows without replaying earlier ones first.
    job_kwargs |= {
        name: value
        for name, value in {"replays": [], "cutoffs": [None]}.items()
        if name in job_params
    }

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plantlake").setLevel(logging.INFO)
    spark = build_session(f"plantlake {args.job}", args.master)
    if "output_dir" in job_params:
        result_df = job(spark, args.input, output_dir=args.output, **job_kwargs)
    else:
        result_df = job(spark, args.input, **job_kwargs)
        if args.output:
            result_df = Warehouse(spark, args.output).publish(args.job, result_df)
    result_df.show(truncate=40)
