"""Command line for the warehouse jobs, for use with ``spark-submit`` or ``python -m``.

    python -m tierhouse refresh   --lines <extract_lines.parquet> --warehouse <dir> [--as-of ...]
    python -m tierhouse bronze    --lines <extract_lines.parquet> --warehouse <dir>
    python -m tierhouse bronze    --folder <landing folder of the six extract files> --warehouse <dir>
    python -m tierhouse silver    --warehouse <dir> [--as-of ...]
    python -m tierhouse gold      --warehouse <dir> [--as-of ...]
    python -m tierhouse checks    --warehouse <dir> [--as-of ...]
    python -m tierhouse init      --raw <folder of raw tables> --warehouse <dir>

Each command prints its audit or summary rows. The session is the one ``spark-submit``
configures (or a default local one).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tierhouse import model
from tierhouse.plans import warehouse
from tierhouse.session import resolve_as_of
from tierhouse.sources.store import LayerStore
from tierhouse.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierhouse", description="Layered sales warehouse jobs")
    parser.add_argument("command", choices=["refresh", "bronze", "silver", "gold", "checks", "init"])
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--lines", help="Parquet table of feed lines (line_id, file_path, line)")
    parser.add_argument("--folder", help="landing folder with the six extract files, for bronze")
    parser.add_argument("--raw", help="folder holding the raw tables, for init")
    parser.add_argument("--as-of", help="run instant, yyyy-MM-dd HH:mm:ss (default: session or model)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tierhouse-{args.command}").getOrCreate()
    store = LayerStore(spark, args.warehouse)
    as_of = resolve_as_of(spark, args.as_of)
    if args.command in ("refresh", "bronze") and not args.lines and not (args.folder and args.command == "bronze"):
        parser.error("--lines is required")
    if args.command == "refresh":
        out = warehouse.refresh_warehouse(store, spark.read.parquet(args.lines), as_of)
    elif args.command == "bronze" and args.folder:
        out = warehouse.feed_audit_frame(spark, warehouse.load_bronze_folder(store, args.folder))
    elif args.command == "bronze":
        out = warehouse.bronze_audit_frame(spark, warehouse.load_bronze(store, spark.read.parquet(args.lines)))
    elif args.command == "silver":
        bronze = {t: store.read(model.BRONZE, t) for t in model.RAW_TABLES}
        out = warehouse.silver_audit_frame(spark, warehouse.load_silver(store, bronze, as_of))
    elif args.command == "gold":
        out = warehouse.silver_audit_frame(spark, warehouse.load_gold(store, as_of))
    elif args.command == "checks":
        out = warehouse.run_quality_checks(store, warehouse.stored_check_tables(store), as_of)
    else:
        if not args.raw:
            parser.error("--raw is required")
        out = warehouse.init_warehouse(spark, store, {t: read_table(spark, args.raw, t).schema for t in model.RAW_TABLES})
    out.show(100, truncate=False)


if __name__ == "__main__":
    main()
