"""Run one job on a folder of raw tables and show or store its result.

    python -m feira JOB RAW_FOLDER [--out PATH] [--rows N]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feira.plans.catalog import jobs


def main(argv=None) -> None:
    registry = jobs()
    p = argparse.ArgumentParser(prog="feira", description=__doc__)
    p.add_argument("job", choices=sorted(registry))
    p.add_argument("root", help="folder holding the raw tables")
    p.add_argument("--out", help="write the result as Parquet here instead of printing it")
    p.add_argument("--rows", type=int, default=20, help="rows to print")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"feira-{a.job}").getOrCreate()
    df = registry[a.job](spark, a.root)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.rows, truncate=False)


if __name__ == "__main__":
    main()
