"""Run one corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import jobs
from tillworks.session import build_session
from tillworks.sources.workspace import temporary_steps

JOBS = {
    name.removeprefix("run_"): job
    for name, job in vars(jobs).items()
    if name[:4] == "run_"
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its result as Parquet and clean up its temporary directories."""
    parser = argparse.ArgumentParser(prog="tillworks.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "--save", required=True, metavar="DIR", help="new folder for the result"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillworks {args.job}")
    with temporary_steps(spark):
        JOBS[args.job](spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
