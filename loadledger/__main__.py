"""Run the billing recommendation job, or any other jobs, from the command line or with ``spark-submit``.

Omitted options fall back to each job's defaults. Passing an option that a job doesn't support is an error.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from loadledger.config import Lookback, RateCard, ScalingPolicy
from loadledger.jobs import all_jobs
from loadledger.options import bind_options
from loadledger.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadledger", description=__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "output_dir",
        help="folder for the jobs' reports, and for their results as Parquet",
    )
    parser.add_argument(
        "--job",
        action="append",
        choices=sorted(all_jobs()),
        metavar="NAME",
        help="may be repeated",
    )
    parser.add_argument(
        "--table", dest="table_name", help="analyse only this table and its indexes"
    )
    parser.add_argument("--days", type=int, help="length of the look-back")
    parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="end of the look-back; default: last UTC midnight",
    )
    parser.add_argument(
        "--debug",
        action="store_true",
        help="also write usage, estimates and the hourly ledger",
    )
    parser.add_argument("--namespace", help="the database's metric namespace")
    parser.add_argument(
        "--service", help="the database's prefix in scalable dimensions"
    )
    for field in (*fields(ScalingPolicy), *fields(RateCard)):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=float,
            help=f"usually {field.default}",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    data_dir = options.pop("data_dir")
    output_dir = options.pop("output_dir")
    jobs = [all_jobs()[name] for name in options.pop("job", ["recommendation_summary"])]
    try:
        job_kwargs = bind_options(jobs, options, default_end=Lookback.until_today().end)
    except ValueError as exc:
        parser.error(str(exc))
    spark = build_session()
    for job, kwargs in zip(jobs, job_kwargs):
        if "output_dir" in kwargs:
            kwargs["output_dir"] = (
                output_dir if len(jobs) == 1 else f"{output_dir}/{job.__name__}"
            )
        job(spark, data_dir, **kwargs).write.mode("overwrite").parquet(
            f"{output_dir}/{job.__name__}.parquet"
        )


if __name__ == "__main__":
    main()
