"""Run one of the corpus jobs: ``python -m blotter.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from blotter.errors import BlotterError
from blotter.llm import queries
from blotter.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet. The output folder must not already exist."""
    parser = argparse.ArgumentParser(
        prog="python -m blotter.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--store", help="folder for the job's shards, index, ledger or slot map"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.store and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing besides its result")
    options = {"output_dir": args.store} if args.store else {}
    try:
        job(build_session(), args.data, **options).write.parquet(args.output)
    except (BlotterError, AnalysisException) as error:
        raise SystemExit(f"blotter: {error}") from error


if __name__ == "__main__":
    main()
