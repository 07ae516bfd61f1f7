"""Command line: run one job over a source folder and store or show its result.

    python -m visitwise patient_profile --sources /data/clinic --target /data/out/profile
    python -m visitwise visit_totals --sources /data/clinic --as-of "2026-03-15 12:00:00" --show 20
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from visitwise import jobs
from visitwise.sources.tables import publish_table


def job_names() -> list[str]:
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or name in ("config",):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "sources"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitwise", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--sources", required=True, help="folder holding <table>.parquet for every source")
    parser.add_argument("--as-of", help="reporting instant, e.g. '2026-03-15 12:00:00' or 'now'")
    parser.add_argument("--target", help="store the result here (parquet path or catalog table), replacing it")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"visitwise-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.target and "target" in params:
        kwargs["target"] = args.target
    df = fn(spark, args.sources, **kwargs)
    if args.target and "target" not in params:
        df = publish_table(df, args.target)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
