"""Command line: run one job over a data folder and write or show its result.

    python -m carelens list
    python -m carelens run top_providers --data /data/raw/2024-05 --out /data/reports/top --format parquet
    python -m carelens run kpi_cards --data /data/raw/2024-05          # prints the rows
    python -m carelens prepare --raw /data/delivery --text --out /data/raw/2024-05 --overwrite
    python -m carelens export-scored --data /data/raw/2024-05 --out /data/scored
"""

from __future__ import annotations

import argparse
import sys

from carelens.jobs import JOBS
from carelens.plans import anomaly
from carelens.session import build_session, materialize
from carelens.sources import exports, extracts


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="carelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet raw extracts")
    run.add_argument("--out", help="new folder to write the result to; rows are printed when absent")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    prepare = sub.add_parser("prepare", help="clean every extract of a folder into a table of its own")
    prepare.add_argument("--raw", required=True, help="folder holding the raw extracts")
    prepare.add_argument("--out", required=True, help="folder for the clean tables")
    prepare.add_argument("--text", action="store_true", help="the extracts are delimited text files, not Parquet tables")
    prepare.add_argument("--sep", default="|", help="what separates the values of text files")
    prepare.add_argument("--overwrite", action="store_true", help="replace the tables of an earlier run")
    export = sub.add_parser("export-scored", help="score inpatient claims and write all of them and the flagged sample as CSV")
    export.add_argument("--data", required=True, help="folder holding <table>.parquet raw extracts")
    export.add_argument("--out", required=True, help="new folder for both tables")
    for command in (run, prepare, export):
        command.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
        command.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "prepare":
        mode = "overwrite" if args.overwrite else "errorifexists"
        found = (extracts.prepare_file_delivery(spark, args.raw, args.out, sep=args.sep, mode=mode) if args.text
                 else extracts.prepare_extracts(spark, args.raw, args.out, mode=mode))
        found.show(100, truncate=False)
        return 0
    if args.command == "export-scored":
        written = exports.export_scored_claims(materialize(anomaly.detect_anomalies(spark, args.data)), args.out)
        print("\n".join((written or {}).values()))
        return 0
    result = JOBS[args.job](spark, args.data)
    if args.out:
        from carelens.sources.delimited import write_table

        write_table(result, args.out, args.format)
    else:
        result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
