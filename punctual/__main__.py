"""Run one job from the command line.

    spark-submit --py-files punctual.zip punctual/__main__.py JOB DATA_DIR [--output PATH] [--show N]
    python -m punctual JOB DATA_DIR ...

JOB is the name of a function in `punctual.jobs` (for example
`carriers_by_route` or `archive_ingest`); DATA_DIR holds the Parquet tables.
With `--output` the result is written there as Parquet, otherwise its first
rows are printed.  `--list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from punctual.jobs import analyses, ingest, network, publish, streaming


def available_jobs() -> dict:
    jobs = {}
    for module in (analyses, ingest, network, publish, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="punctual", description="Run a flight punctuality job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result here, as Parquet or as the job's own files")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40} {doc}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"punctual-{args.job}").getOrCreate()
    job = jobs[args.job]
    if "output" in inspect.signature(job).parameters:
        # The job writes its own files, such as a report, to the folder.
        job(spark, args.data_dir, output=args.output).show(args.show, truncate=False)
        return
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
