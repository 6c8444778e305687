"""Run a built-in corpus job: ``python -m wattloom.llm <job> --data <folder> --output <folder>``."""

import argparse

from wattloom.llm import jobs
from wattloom.session import build_session, drop_scratch


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in jobs.JOBS}
    jobs_help = "\n".join(
        f"{name:20} {job.__doc__}" for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "wattloom.llm", epilog=jobs_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        jobs_by_name[args.job](spark, args.data).write.parquet(args.output)
    finally:
        drop_scratch(spark)


if __name__ == "__main__":
    main()
