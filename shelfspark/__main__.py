"""CLI entry point. Run with ``python -m shelfspark`` or pass this file to ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from shelfspark.plans.catalog import all_jobs
from shelfspark.plans.morning import MorningRun
from shelfspark.plans.settings import Settings
from shelfspark.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run jobs and record their outcomes. Rerunning a command resumes any unfinished work."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        toml = args.settings.read_text(encoding="utf-8") if args.settings else ""
        settings = Settings.from_toml(toml)
        spark = build_session(args.master)
        run = MorningRun(spark, args.input, args.output, args.run_time, settings)
        run_log_df = run.attempt(args.jobs, args.stop_after)
    except ValueError as error:
        parser.exit(2, f"nothing was run: {error}\n")
    run_log_df.orderBy("attempt", "job").show(len(all_jobs()), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in all_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfspark",
        description=main.__doc__,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "jobs", nargs="*", help="the jobs to run (default: the morning's eight)"
    )
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the folder for outputs and the record"
    )
    parser.add_argument(
        "--run-time", required=True, type=datetime.fromisoformat, help="ISO 8601"
    )
    parser.add_argument(
        "--settings", type=Path, help="a TOML file of codes, limits and wording"
    )
    parser.add_argument(
        "--stop-after", type=int, metavar="N", help="run at most N jobs"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


if __name__ == "__main__":
    main()
