"""Command line: run a report or one triggered update of the pipeline.

    python -m cardwatch list
    python -m cardwatch report top_merchants --tables /data/raw --out /data/reports/top_merchants
    python -m cardwatch refresh --tables /data/raw --root /data/cardwatch

(or ``spark-submit cardwatch/__main__.py ...`` with the package on ``--py-files``).

``report`` writes the result as Parquet (or prints it without ``--out``).
``refresh`` reads the raw tables as file streams (or the Kafka topic with
``--kafka-settings`` and a JSON-lines landing folder with ``--landing``) and
processes only input not yet processed by the checkpoints under ``--root``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardwatch.plans import jobs


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardwatch", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True, help="folder of raw tables")
    rep.add_argument("--out", help="write the result as Parquet here (default: print it)")
    rep.add_argument("--pipeline-root", help="read silver and gold from the pipeline's stored tables here")
    ref = sub.add_parser("refresh", help="one triggered update of every layer")
    ref.add_argument("--tables", required=True, help="folder of raw tables (cardholders; replay sources)")
    ref.add_argument("--root", required=True, help="shared folder for the pipeline's tables and checkpoints")
    ref.add_argument("--kafka-settings", help="JSON settings document of the live topic")
    ref.add_argument("--landing", help="watchlist landing folder of JSON-lines files")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from cardwatch.session import build_session

    spark = build_session(app_name=f"cardwatch-{args.command}")
    if args.command == "report":
        if args.pipeline_root:
            spark.conf.set(jobs.PIPELINE_ROOT_CONF, args.pipeline_root)
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return 0

    from cardwatch.schemas import ENVELOPE_SCHEMA, WATCHLIST_LINE_SCHEMA
    from cardwatch.sources import TableFolder, subscribe, watchlist_landing_stream
    from cardwatch.streaming import StreamingPipeline

    tables = TableFolder(spark, args.tables)
    settings = None
    if args.kafka_settings:
        with open(args.kafka_settings, encoding="utf-8") as fh:
            settings = fh.read()

    def envelopes():
        if settings is not None:
            return subscribe(spark, settings)
        return tables.stream("card_envelopes", ENVELOPE_SCHEMA)

    def lines():
        if args.landing:
            return watchlist_landing_stream(spark, args.landing)
        return tables.stream("watchlist_lines", WATCHLIST_LINE_SCHEMA).select("source_file", "line")

    report = StreamingPipeline(spark, args.root, envelopes, lines, tables.cardholders).run_once()
    for name, rows in report.rows_written.items():
        print(f"{name}\t{rows}")
    for name, dropped in report.late_rows_dropped.items():
        print(f"late rows dropped by {name}\t{dropped}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
