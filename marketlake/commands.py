"""The three batch jobs as commands, for a scheduler to submit.

    spark-submit marketlake/commands.py ingest --products-csv F --stocks-csv F --raw-base DIR --run-date D --hive-db NAME
    spark-submit marketlake/commands.py refine --raw-base DIR --silver-base DIR --run-date D --hive-db NAME
    spark-submit marketlake/commands.py publish --gold-base DIR --run-date D --hive-db NAME

A command checks its arguments and inputs before it changes anything.  Its exit
status is 0 if it did its job, 2 if the arguments can't be right, and 1 if
something they name isn't there.  Session settings, such as the shared folder
``spark.checkpoint.dir`` that refining needs, are the caller's.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlake.plans import layers
from marketlake.sources import jdbc
from marketlake.sources.lake import Lake, partition_suffix, path_exists, work_root

# Categories that refining accepts and tickers that it follows unless told otherwise.
CATEGORIES = "iPhone,iPad,MacBook,iMac,Apple Watch,AirPods"
TICKERS = "AAPL"


def _names(text: str) -> list[str]:
    names = [name.strip() for name in text.split(",") if name.strip()]
    if not names:
        raise argparse.ArgumentTypeError("names no value")
    return names


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter,
                                     allow_abbrev=False)
    jobs = parser.add_subparsers(dest="job", required=True)

    def command(name: str, what: str, *needed: str) -> argparse.ArgumentParser:
        own = jobs.add_parser(name, help=what, allow_abbrev=False)
        own.add_argument("--run-date", required=True, type=dt.date.fromisoformat, help="as YYYY-MM-DD")
        for option in (*needed, "--hive-db"):
            own.add_argument(option, required=True)
        return own

    command("ingest", "land one product and one quote file", "--products-csv", "--stocks-csv", "--raw-base")
    refine = command("refine", "refine the landed loads up to the run date", "--raw-base", "--silver-base")
    refine.add_argument("--allowed-categories", type=_names, default=_names(CATEGORIES), help="separated by commas")
    refine.add_argument("--tickers", type=_names, default=_names(TICKERS), help="separated by commas")
    publish = command("publish", "publish the refined aggregates as marts", "--gold-base")
    publish.add_argument("--jdbc-url", help="also copy the marts to this database")
    publish.add_argument("--jdbc-driver")
    publish.add_argument("--jdbc-schema", default="marts")
    publish.add_argument("--jdbc-mode", choices=["overwrite", "append"], default="overwrite")
    return parser


def _need(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"there is no {path}")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the two files for the run date, each replacing what it landed before."""
    files = [("products", args.products_csv), ("quotes", args.stocks_csv)]
    for _, path in files:
        _need(spark, path)
    layers.bronze_ingest(Lake(spark, args.raw_base, args.hive_db, folders={layers.RAW: args.raw_base}), files, args.run_date)


def refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the catalogue up to date and write the run date's refined tables."""
    lake = Lake(spark, args.silver_base, args.hive_db, folders={layers.RAW: args.raw_base, layers.REFINED: args.silver_base})
    for table in layers.RAW_TABLES.values():
        _need(spark, lake.path(layers.RAW, table))
    work_root(spark)
    raw = layers.raw_feeds(lake, args.allowed_categories, args.tickers, args.tickers)
    layers.sync_catalogue(lake, raw, args.run_date)
    layers.silver_refine(lake, raw, args.run_date, from_catalogue=True)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the run date's five marts from the refined tables that the database names."""
    lake = Lake(spark, args.gold_base, args.hive_db)
    refined = lake.folder_of("product_stock_yearly")
    if refined is None:
        raise FileNotFoundError(f"database {args.hive_db} has no refined tables")
    lake = Lake(spark, args.gold_base, args.hive_db, folders={layers.REFINED: refined, layers.GOLD: args.gold_base})
    # The last table that refining writes.
    _need(spark, f"{lake.path(layers.REFINED, 'product_stock_yearly')}/{partition_suffix(args.run_date)}/_SUCCESS")
    layers.gold_publish(lake, args.run_date)
    if args.jdbc_url:
        properties = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
        jdbc.publish_marts(layers.published_marts(lake), args.jdbc_url, args.jdbc_schema, properties, args.jdbc_mode)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; its exit status."""
    try:
        args = _parser().parse_args(arguments)
    except SystemExit as done:
        return int(done.code or 0)
    try:
        {"ingest": ingest, "refine": refine, "publish": publish}[args.job](SparkSession.builder.getOrCreate(), args)
    except (FileNotFoundError, ValueError) as problem:
        print(problem, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
