"""Command line.

``python -m viewloom QUERY DATA_ROOT`` runs one named query of ``viewloom.queries``
over the Parquet tables in DATA_ROOT and prints the first rows, or writes the full
result as Parquet.

``python -m viewloom demo DELIVERY --out FOLDER`` runs the whole demo on raw files:
DELIVERY holds users/ (text), videos/ and quotas/ (CSV) and categories/ (JSON).
"""

from __future__ import annotations

import argparse
import sys

from viewloom import queries
from viewloom.plans.delivery import Delivery, read_delivery
from viewloom.plans.demo import run_demo
from viewloom.plans.experiment import Setting
from viewloom.operators.synth import category_dimension
from viewloom.session import build_session


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="viewloom")
    parser.add_argument("query", help="query name, e.g. report_by_category, or demo")
    parser.add_argument("data_root", help="folder of the input tables as NAME.parquet; for demo, of the raw files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write here instead: the result as Parquet, or the demo's tables and reports")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    demo = parser.add_argument_group("settings of the demo")
    demo.add_argument("--keep-fraction", type=float, default=1.0, help="share of watched pairs that train the model")
    demo.add_argument("--lambda", dest="lam", type=float, default=1.0, help="smoothing of the likelihoods")
    demo.add_argument("--threshold", type=float, default=0.0, help="head start of the watch prediction")
    demo.add_argument("--name", default="demo", help="experiment name")
    demo.add_argument("--user-fraction", type=float, default=1.0, help="share of users with a history")
    demo.add_argument("--video-fraction", type=float, default=1.0, help="share of videos in the history")
    args = parser.parse_args(argv)
    if args.query == "demo":
        if not args.out:
            parser.error("demo needs --out")
    elif not hasattr(queries, f"q_{args.query}"):
        names = sorted(n[2:] for n in dir(queries) if n.startswith("q_"))
        parser.error(f"unknown query {args.query!r}; known: demo, {', '.join(names)}")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(argv)
    spark = build_session(args.master)
    if args.query == "demo":
        raw = read_delivery(spark, Delivery.under(args.data_root))
        result = run_demo(spark, raw["user_lines"], raw["video_catalog"], raw["view_quotas"],
                          category_dimension(raw["category_feed"]), args.out,
                          Setting(args.keep_fraction, args.lam, args.threshold, name=args.name),
                          args.user_fraction, args.video_fraction)
        print(result["sentence"])
        return 0
    df = getattr(queries, f"q_{args.query}")(spark, args.data_root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
