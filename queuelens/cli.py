"""Run a job from the command line: ``python -m queuelens JOB --data DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from queuelens.errors import InputError
from queuelens.plans.catalog import JOBS
from queuelens.session import build_session
from queuelens.settings import DEFAULTS, Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, optionally save the result as Parquet, and show its first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output or parser.error(
            f"{args.job} stores results and needs --output"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("queuelens").setLevel(logging.INFO)
    try:
        settings = Settings(**dict(args.set))
        result = job(build_session(), args.data, settings=settings, **job_kwargs)
    except InputError as error:
        raise SystemExit(f"{args.job}: {error}") from None
    if args.save:
        result.write.parquet(args.save)
        result = result.sparkSession.read.parquet(args.save)
    result.show(args.rows, truncate=60)


def parse_setting(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of the setting's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = asdict(DEFAULTS)
    if name not in defaults:
        raise argparse.ArgumentTypeError(
            f"unknown setting {name}; choose from {', '.join(defaults)}"
        )
    return name, _parse_as_type_of(defaults[name], raw_value)


def _parse_as_type_of(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_type_of(default[0], part) for part in raw_value.split(",") if part
        )
    if isinstance(default, bool):
        return bool(["false", "true"].index(raw_value.lower()))
    return (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="queuelens",
        description="Support-ticket triage and workload analytics on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "--output", metavar="DIR", help="folder for stages, reports and checkpoints"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also store the result as a new Parquet table"
    )
    parser.add_argument("--rows", type=int, default=40, help="result rows to show")
    parser.add_argument(
        "--set",
        type=parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    return parser
