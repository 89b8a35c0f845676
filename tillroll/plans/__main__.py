"""Run a scheduled build from the command line.

    python -m tillroll.plans nightly --input /data/raw --output /data/models

Builds: ``nightly`` (everything), ``store_sales``, ``web_analytics``, ``histories``. The
session comes from ``spark-submit`` or the environment; only the time zone and ANSI
mode are set here, because the models assume UTC wall-clock times and exact arithmetic.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tillroll.plans import builds

BUILDS = {
    "nightly": builds.nightly_build,
    "store_sales": lambda s, i, o, t: builds.store_sales_build(s, i, o, t)["mart_sales_performance"],
    "web_analytics": lambda s, i, o, t: builds.web_analytics_build(s, i, o)["fct_session"],
    "histories": lambda s, i, o, t: builds.account_history_build(s, i, o, t)["dim_customer"],
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll.plans", description="Run a scheduled build.")
    parser.add_argument("build", choices=sorted(BUILDS))
    parser.add_argument("--input", required=True, help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--output", required=True, help="folder the models are written to")
    parser.add_argument("--run-at", type=dt.datetime.fromisoformat, help="time of the run in UTC; now by default")
    args = parser.parse_args(argv)
    run_at = args.run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark = (
        SparkSession.builder.appName(f"tillroll-{args.build}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    result = BUILDS[args.build](spark, args.input, args.output, run_at)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
