"""Run any job by name: `python -m tillroll.jobs NAME --data DIR`. Omit NAME to list the jobs."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillroll import models, plans, streaming
from tillroll.session import build_session
from tillroll.sources.tables import write_table
from tillroll.workspace import generate_unique_path

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public `(spark, data_dir)` functions in the job packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    candidates = {
        name: member for name, member in vars(module).items() if _is_job(member)
    }
    return {
        name: job
        for name, job in candidates.items()
        if job.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        description="Run a job by name. Without a name, list them."
    )
    parser.add_argument("name", nargs="?", metavar="NAME", help="the job to run")
    parser.add_argument("--data", help="the folder that holds the source tables")
    parser.add_argument(
        "--output", help="where a job that publishes files or tables puts them"
    )
    parser.add_argument(
        "--result", help="save the returned rows here instead of showing a few"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run the named job, or list all jobs with summaries. `jobs` defaults to `discover_jobs()`."""
    parser = _build_parser()
    jobs = jobs or discover_jobs()
    args = parser.parse_args(argv)
    if args.name is None:
        for name, job in jobs.items():
            print(f"{name:<32}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.name not in jobs:
        parser.error(f"Unknown job {args.name!r}. Run without a name to list the jobs.")
    if not args.data:
        parser.error("--data is required")
    job = jobs[args.name]
    accepts_output = "output" in inspect.signature(job).parameters
    if args.output and not accepts_output:
        parser.error(
            f"{args.name} publishes nothing itself; use --result to keep its rows"
        )

    spark = spark or build_session(args.name)
    if accepts_output:
        output = args.output or generate_unique_path(spark, args.name)
        result_df = job(spark, args.data, output=output)
        print(f"{args.name}: published in {output}")
    else:
        result_df = job(spark, args.data)
    if args.result:
        write_table(result_df, args.result)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
