"""Command line for the feature job.

    python -m sharelens --input /data/in --output /data/out
    spark-submit sharelens/cli.py --input /data/in --output /data/out --share-window 3 \\
        --event-window 3 --event-weights 0.2,0.2,0.6 --write-stages

Reads ``sales_files``, ``product_aliases`` and ``crm_events`` (Parquet) below
``--input``, or with ``--exports`` and ``--crm-csv`` a folder of export files and a
CRM log in CSV in place of the first and last, and writes the feature table as CSV below ``--output``; errors
stop the run with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from sharelens.jobs import core
from sharelens.session import build_session
from sharelens.sources.tables import read_table


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="sharelens", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--exports", help="folder of export files as delivered (needs --crm-csv)")
    parser.add_argument("--crm-csv", help="CRM log as CSV with a header (needs --exports)")
    parser.add_argument("--output", required=True, help="folder for the CSV outputs")
    parser.add_argument("--share-window", type=int, default=3, help="months in the trailing share mean")
    parser.add_argument("--event-window", type=int, default=3, help="months in the trailing CRM mean")
    parser.add_argument("--event-weights", default="0.2,0.2,0.6",
                        help="comma-separated weights of the recent-activity score, oldest first")
    parser.add_argument("--compat", action="store_true", help="keep the legacy share arithmetic")
    parser.add_argument("--write-stages", action="store_true",
                        help="also write sales, monthly totals, market share and CRM features")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    args.event_weights = [float(w) for w in args.event_weights.split(",") if w.strip()]
    if bool(args.exports) != bool(args.crm_csv):
        parser.error("--exports and --crm-csv belong together")
    if args.share_window < 1 or args.event_window < 1 or not args.event_weights:
        parser.error("windows must be at least 1 and weights must not be empty")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(args.master)
    options = {"share_window": args.share_window, "event_window": args.event_window, "event_weights": args.event_weights,
               "output_dir": args.output, "write_stages": args.write_stages, "compat": args.compat}
    if args.exports:
        aliases = read_table(spark, args.input, "product_aliases")
        table = core.landing_folder_feature_table(spark, args.exports, args.crm_csv, aliases, **options)
    else:
        table = core.account_feature_table(spark, args.input, **options)
    print(f"feature table: {len(table.columns)} columns written below {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
