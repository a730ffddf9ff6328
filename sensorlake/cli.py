"""Command line for the scheduled runs.

    python -m sensorlake.cli medallion --data DIR [--workspace DIR] [--no-train]
    python -m sensorlake.cli standalone --data DIR [--workspace DIR]

``medallion`` exits with status 2 when a critical quality rule fails, so a
scheduler stops downstream work.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sensorlake.plans import jobs, runs
from sensorlake.sources.workspace import WORKSPACE_CONF, output_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorlake")
    parser.add_argument("run", choices=["medallion", "standalone"])
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--workspace", help="shared output folder (default: from the session)")
    parser.add_argument("--no-train", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorlake-{args.run}").getOrCreate()
    if args.workspace:
        spark.conf.set(WORKSPACE_CONF, args.workspace)
    if args.run == "standalone":
        runs.standalone_clean_run(spark, args.data, output_path(spark, args.data, "standalone")).show(truncate=False)
        return 0
    try:
        report = runs.medallion_run(
            spark, args.data, runs.run_folder(spark, args.data), *jobs.model_folders(spark, args.data),
            train=not args.no_train,
        )
    except runs.QualityGateFailed as exc:
        print(f"quality gate failed: {exc}", file=sys.stderr)
        return 2
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
