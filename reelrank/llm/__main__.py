"""Command-line interface for the corpus jobs: `python -m reelrank.llm JOB --data-dir DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm.queries import JOBS
from reelrank.runtime import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show its first rows or write the full result. Scratch files are cleaned up on exit."""
    parser = argparse.ArgumentParser(
        prog="python -m reelrank.llm", description="Prepare text for language models."
    )
    commands = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder of corpus tables"
        )
        command.add_argument(
            "--result-dir",
            help="write the result to this new folder instead of showing its start",
        )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"reelrank {args.name}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with scratch_scope(spark):
        result_df = JOBS[args.name](spark, args.data_dir)
        if args.result_dir:
            result_df.write.parquet(args.result_dir)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
