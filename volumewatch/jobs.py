"""Scheduled entry points.

    python -m volumewatch.jobs monthly-monitor --warehouse DIR --output DIR [--as-of DATE]
    python -m volumewatch.jobs daily-monitor   --warehouse DIR --output DIR [--as-of DATE]
    python -m volumewatch.jobs ranking         --fetch-log DIR --output DIR
    python -m volumewatch.jobs crawl           --list-pages FILE --fetch-log DIR --output DIR
    python -m volumewatch.jobs page-store      --fetch-log DIR --state DIR
    python -m volumewatch.jobs ranking-refresh --state DIR --output DIR
    python -m volumewatch.jobs alert-ledger    --warehouse DIR --state DIR [--until DATE]
    python -m volumewatch.jobs claim-intake    --source DIR --state DIR
    python -m volumewatch.jobs claim-store     --source DIR --state DIR [--until DATE]
    python -m volumewatch.jobs warehouse-load  --source DIR|JDBC-URL --target DIR

``--as-of`` defaults to today. The monitors write their segmented report to
a new folder in ``<output>/report`` (one part per sheet) and print its name; the daily
monitor also writes the weekly series to ``<output>/weekly``. The ranking writes
the top names, the failed lookups and the printed report lines. ``ranking-refresh`` repeats the
crawl over the pages that ``page-store`` keeps. ``claim-store`` adds the
newest deliveries to a store laid out by received month; given as ``--claim-store``, the
monthly monitor reads its claim lines there and only the dimensions from the warehouse.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.functions.dates import as_date
from volumewatch.operators.ranking import error_log
from volumewatch.plans import claim_store, crawl, daily, load, monthly, nights, ranking, refresh, totals
from volumewatch.plans.common import DEFAULT_THRESHOLD
from volumewatch.session import build_session
from volumewatch.sources.jdbc import load_warehouse_from_database
from volumewatch.sources.report import write_report
from volumewatch.sources.warehouse import scan_tables
from volumewatch.streaming import intake, page_hits, volume


def run_monthly_monitor(
    spark: SparkSession,
    warehouse: str,
    output: str,
    as_of=None,
    threshold: float = DEFAULT_THRESHOLD,
    format: str = "parquet",
    store: str | None = None,
) -> DataFrame:
    """Compute the monthly monitor for one as_of (default today) and write the report.

    With ``store``, claim lines come from there instead of the warehouse."""
    day = as_date(as_of) if as_of is not None else dt.date.today()
    wh = scan_tables(spark, warehouse)
    report = monthly.monitor_report(claim_store.window_warehouse(wh, store, day) if store else wh, day, threshold)
    print(write_report(report, f"{output.rstrip('/')}/report", format))
    return report


def run_daily_monitor(
    spark: SparkSession,
    warehouse: str,
    output: str,
    as_of=None,
    threshold: float = DEFAULT_THRESHOLD,
    project: bool = True,
    format: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Compute the daily monitor and, from the same scored rows, the weekly series.

    The daily history feeds both outputs, so it is persisted for the two writes
    (memory and disk; a lost block is recomputed from lineage).
    """
    day = as_date(as_of) if as_of is not None else dt.date.today()
    wh = scan_tables(spark, warehouse)
    history = daily.daily_history(wh, day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        factor = daily.factor_for(day, project)
        report = daily.daily_report(daily.scored_daily(history, factor), threshold)
        print(write_report(report, f"{output.rstrip('/')}/report", format))
        weekly = daily.weekly_series(history, daily.factor_for(day))
        weekly.write.mode("overwrite").format(format).save(f"{output.rstrip('/')}/weekly")
    finally:
        history.unpersist()
    return report, weekly


def run_ranking(spark: SparkSession, fetch_log: str, output: str, k: int = 5) -> None:
    """Rank the listed names over the fetch log as it stands, and write the top k,
    the failed lookups and the printed report lines."""
    write_ranking(ranking.score_fetch_log(spark, fetch_log), output, k)


def write_ranking(scored: DataFrame, output: str, k: int = 5) -> None:
    """Write the three outputs of the ranking, all from the same scored names."""
    base = output.rstrip("/")
    ranking.top_names(scored, k).write.mode("overwrite").parquet(f"{base}/top")
    error_log(scored).write.mode("overwrite").parquet(f"{base}/errors")
    ranking.report_lines(scored, k).write.mode("overwrite").parquet(f"{base}/lines")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="volumewatch.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("monthly-monitor", "daily-monitor"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--as-of", default=None, help="report date, default today")
        p.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        if name == "monthly-monitor":
            p.add_argument("--claim-store", default=None, help="folder kept by the claim-store job")
    p = sub.add_parser("alert-ledger")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--state", required=True, help="lasting folder of the ledger")
    p.add_argument("--until", default=None, help="last night to run, default the latest received day")
    p = sub.add_parser("warehouse-load")
    p.add_argument("--source", required=True, help="folder of the tables, or a jdbc: URL")
    p.add_argument("--target", required=True)
    p = sub.add_parser("crawl")
    p.add_argument("--list-pages", required=True, help="text file or folder with one list page URL a line")
    p.add_argument("--fetch-log", required=True, help="folder that keeps every response; a stopped run resumes from it")
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--concurrency", type=int, default=8, help="requests in flight at once")
    p = sub.add_parser("page-store")
    p.add_argument("--fetch-log", required=True, help="fetch log whose newest requests are merged into the store")
    p.add_argument("--state", required=True, help="lasting folder of the page store")
    p = sub.add_parser("ranking-refresh")
    p.add_argument("--state", required=True, help="folder of the page store; a stopped refresh resumes from it")
    p.add_argument("--output", required=True)
    p.add_argument("--concurrency", type=int, default=8, help="requests in flight at once")
    p = sub.add_parser("ranking")
    p.add_argument("--fetch-log", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=5)
    for name in ("monthly-totals", "stream-totals", "stream-alerts", "stream-page-hits", "claim-intake", "claim-store"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder of the tables")
        p.add_argument("--state", required=True, help="lasting folder for the stored table and its progress")
        if name == "stream-alerts":
            p.add_argument("--as-of", required=True, help="report date")
        if name == "claim-store":
            p.add_argument("--until", default=None, help="last delivery to add, default the latest")
    args = parser.parse_args(argv)

    spark = build_session(f"volumewatch-{args.job}")
    if args.job == "monthly-monitor":
        run_monthly_monitor(spark, args.warehouse, args.output, args.as_of, args.threshold, args.format, args.claim_store)
    elif args.job == "daily-monitor":
        run_daily_monitor(spark, args.warehouse, args.output, args.as_of, args.threshold, format=args.format)
    elif args.job == "monthly-totals":
        totals.monthly_totals_upsert(spark, args.source, state=args.state)
    elif args.job == "stream-totals":
        volume.streaming_monthly_volume(spark, args.source, state=args.state)
    elif args.job == "stream-alerts":
        volume.streaming_monitor_alerts(spark, args.source, args.as_of, state=args.state)
    elif args.job == "stream-page-hits":
        page_hits.streaming_page_hits(spark, args.source, state=args.state)
    elif args.job == "claim-intake":
        intake.claim_intake(spark, args.source, state=args.state)
    elif args.job == "claim-store":
        claim_store.add_deliveries(scan_tables(spark, args.source), args.state, args.until)
    elif args.job == "alert-ledger":
        nights.run_nights(spark, args.warehouse, args.state, args.until)
    elif args.job == "warehouse-load":
        database = args.source.startswith("jdbc:")
        source = load_warehouse_from_database(spark, args.source) if database else scan_tables(spark, args.source)
        load.load_warehouse(source, args.target)
        print(load.current_copy(spark, args.target))
    elif args.job == "page-store":
        log = crawl.read_log(spark, args.fetch_log)
        refresh.merge_log(ranking.page_store(spark, f"{args.state.rstrip('/')}/pages"), log)
    elif args.job == "ranking-refresh":
        moved = refresh.refresh_ranking(spark, args.state, crawl.over_http(args.concurrency))
        moved.write.mode("overwrite").parquet(args.output)
    elif args.job == "crawl":
        urls = spark.read.text(args.list_pages).select(F.col("value").alias("url"))
        scored = crawl.crawl_names(urls, args.fetch_log, crawl.over_http(args.concurrency))
        write_ranking(scored, args.output, args.k)
    else:
        run_ranking(spark, args.fetch_log, args.output, args.k)


if __name__ == "__main__":
    main()
