"""Command line: ``python -m starloom <job> <tables_dir> [--show N]``.

Runs one job of the catalog on a folder of Parquet tables and prints rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starloom.catalog import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = (SparkSession.builder.appName(f"starloom-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    JOBS[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
