"""Run one job from the command line and store its result.

    spark-submit --py-files bazaar.zip bazaar/__main__.py JOB SOURCE_DIR OUTPUT_DIR
    python -m bazaar JOB SOURCE_DIR OUTPUT_DIR [--master local[8]]

``JOB`` is any function of :mod:`bazaar.jobs` (``python -m bazaar --list``
prints them).  The result is written as Parquet to ``OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
import inspect

from bazaar import jobs
from bazaar.settings import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and name != "mart")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    result.write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
