"""Command line: ``python -m rosterkit refresh --input EXPORT_FOLDER --output LISTS_FOLDER``.

Builds the personal list, the work list and the review sample from an export
folder and writes them as CSV folders; prints the row counts.
"""

from __future__ import annotations

import argparse

from rosterkit.plans import refresh
from rosterkit.session import build_session
from rosterkit.sources.csv import CsvExtracts
from rosterkit.sources.extracts import Extracts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rosterkit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="build and write both lists and the review sample")
    run.add_argument("--input", required=True, help="folder with one <name>.parquet table per extract")
    run.add_argument("--csv", action="store_true", help="the input holds raw CSV exports, one <name>.csv file or folder each")
    run.add_argument("--output", required=True, help="folder that receives the CSV folders")
    run.add_argument("--single-files", action="store_true", help="write each list as one file <name>.csv instead of a folder")
    run.add_argument("--sample-size", type=int, default=100)
    run.add_argument("--seed", type=int, default=2024)
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    spark = build_session("rosterkit-refresh", master=args.master)
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{args.output}/_checkpoints")
    extracts = (CsvExtracts if args.csv else Extracts).of(spark, args.input)
    for name, rows in refresh.write_lists(extracts, args.output, args.sample_size, args.seed, args.single_files).items():
        print(f"{name}\t{rows.count()}")


if __name__ == "__main__":
    main()
