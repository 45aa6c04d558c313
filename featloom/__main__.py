"""Command line: ``python -m featloom list`` and ``python -m featloom run JOB --data DIR --work-dir DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from featloom.plans import Job, all_jobs
from featloom.session import build_session
from featloom.sources.workspace import Workspace


def run_job(spark: SparkSession, job: Job, data_dir: str, work_dir: str) -> str:
    """Run a job in a workspace, write its output to the ``result`` table and return that table's path."""
    options = (
        {"work_dir": work_dir}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result_table = Workspace(spark, work_dir).table("result")
    result_table.write(job(spark, data_dir, **options), job=job.__name__)
    return result_table.path()


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs or run one."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="featloom", description="Feature, forecast and validation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")
    run_parser = subparsers.add_parser(
        "run", help="run a job and print the folder of its result"
    )
    run_parser.add_argument("job", help="a name from 'featloom list'")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--work-dir",
        required=True,
        help="folder for this job's result, tables, models and reports",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'featloom list'")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("featloom").setLevel(logging.INFO)
    print(
        run_job(
            build_session(f"featloom {args.job}"),
            jobs[args.job],
            args.data,
            args.work_dir,
        )
    )


if __name__ == "__main__":
    main()
