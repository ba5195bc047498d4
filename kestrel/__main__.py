"""Command line for the nightly and on-demand jobs.

    python -m kestrel clean      --tables DIR --out DIR            # clean log by day + rejects
    python -m kestrel publish    --tables DIR --report regions [--day 20240101 ...]
    python -m kestrel word-count --tables DIR --out DIR [--mode overwrite]
    python -m kestrel counters   --tables DIR --out DIR [--day 20240101 ...]
    python -m kestrel postings   --tables DIR --out DIR
    python -m kestrel query      --tables DIR --name JOB_NAME [--show 20]

``--tables`` is a folder of ``<table>.parquet`` inputs. Outputs go through Spark writers:
day-partitioned Parquet replacing only the days present, catalog report tables replacing
the requested days, text folders that fail or replace by ``--mode``.
"""

from __future__ import annotations

import argparse
import os

from kestrel.session import build_session


def _jobs() -> dict:
    from kestrel.plans import articles, counters, devices, facets, search, staff, text, weblog

    out = {}
    for module in (weblog, devices, counters, staff, text, articles, facets, search):
        for name in dir(module):
            if name.endswith("_job"):
                out[name[: -len("_job")]] = getattr(module, name)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel")
    parser.add_argument("command", choices=["clean", "publish", "word-count", "counters", "postings", "query"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out")
    parser.add_argument("--report", default="regions")
    parser.add_argument("--day", type=int, action="append")
    parser.add_argument("--mode", default="error")
    parser.add_argument("--name")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master, "kestrel-" + args.command)

    from kestrel.plans import counters, nightly, search, text, weblog
    from kestrel.sources import sinks
    from kestrel.sources.tables import read_table

    if args.command == "clean":
        nightly.clean_access_log(spark, args.tables, args.out)
    elif args.command == "publish":
        table = f"report_{args.report}"
        days = weblog.publish_report(spark, weblog.clean_job(spark, args.tables), args.report, table, args.day)
        print(f"published {table} for {len(days)} day(s)")
    elif args.command == "word-count":
        sinks.sink_text(text.word_count_job(spark, args.tables), args.out, args.mode)
    elif args.command == "counters":
        totals = counters.backfill_daily_counters(counters.app_log_clean_job(spark, args.tables), args.day)
        sinks.sink_parquet_by_day(
            totals.withColumn("day", totals["row_key"].substr(1, 8).cast("int")), args.out, day_col="day"
        )
    elif args.command == "postings":
        ix = search.article_index(read_table(spark, args.tables, "articles"))
        from kestrel.operators.search import write_postings

        write_postings(ix.postings, os.path.join(args.out, "postings"))
        ix.field_stats_table().write.mode("overwrite").parquet(os.path.join(args.out, "field_stats"))
    elif args.command == "query":
        _jobs()[args.name](spark, args.tables).show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
