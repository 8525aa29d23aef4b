"""Command-line job runner: ``python -m ledgerline <job> [options]``.

Every job reads its tables from the paths given, runs one plan and writes
its result with the job's own output rules (format, save mode, header, file
count, order).  Arguments are validated before Spark does any work: the job
name, the output format, the input layout, dates and months, that each
needed input was given and exists, and that the target does not overlap an
input.

Example::

    python -m ledgerline daily_product_revenue \\
        --orders data/retail_orders.parquet --items data/order_items.parquet \\
        --target out/daily_product_revenue
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import re
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.plans import (
    audits, documents, feed, insights, orders, outputs, progress, refresh, revenue, sales, status, tables,
)
from ledgerline.session import build_session, input_bytes, matching_paths, scratch_dir, size_shuffles_for
from ledgerline.sources import files
from ledgerline.sources.tables import table_path
from ledgerline.sources.writers import (
    FORMATS, OutputError, check_not_overlapping, data_files, read_result, write_result,
)
from ledgerline.streaming import feed as feed_stream
from ledgerline.streaming import reports as streams
from ledgerline.streaming import status as status_stream

# Files that a streaming job takes in at a time.  Each batch reads the fixed tables
# and stores the whole report again, so a backlog of many files needs few batches.
FILES_PER_BATCH = 100
# Jobs that run at the same time when all are started: most leave cores idle.
JOBS_AT_ONCE = 4
INPUTS = ("orders", "items", "updates", "feed", "tracking")
_MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


class JobError(ValueError):
    """A job request rejected before any work is done."""


@dataclass
class JobArgs:
    job: str
    target: str
    orders: str | None = None
    items: str | None = None
    updates: str | None = None
    feed: str | None = None
    tracking: str | None = None
    checkpoint: str | None = None
    escaped: bool = False
    format: str = "csv"
    layout: str = "parquet"
    orders_layout: str | None = None
    items_layout: str | None = None
    files: int | None = None
    as_of: dt.date | None = None
    days_back: int = 1
    month: str | None = None
    database: str = tables.DATABASE
    show: int = 20


def _orders(spark: SparkSession, a: JobArgs) -> DataFrame:
    return files.load_by_layout(spark, a.orders, a.orders_layout or a.layout, schemas.ORDERS, a.escaped)


def _items(spark: SparkSession, a: JobArgs) -> DataFrame:
    return files.load_by_layout(spark, a.items, a.items_layout or a.layout, schemas.ITEMS, a.escaped)


def _updates(spark: SparkSession, a: JobArgs) -> DataFrame:
    return files.load_by_layout(spark, a.updates, a.layout, schemas.STATUS_UPDATES)


def _write(df: DataFrame, a: JobArgs, **kw) -> dict:
    inputs = [getattr(a, n) for n in INPUTS if getattr(a, n)]
    kw.setdefault("mode", "overwrite")
    fmt = kw.pop("fmt", a.format)
    if a.files:
        kw["files"] = a.files
        kw.pop("max_files", None)
    write_result(df, a.target, fmt, inputs=inputs, **kw)
    return {"target": a.target, "format": fmt, "files": len(data_files(df.sparkSession, a.target))}


def _csv_copy(spark, a):
    outputs.csv_copy(spark, a.feed, a.target)
    return {"target": a.target, "format": "csv"}


def _fulfilled(spark, a):
    return _write(orders.fulfilled_orders(_orders(spark, a)), a, header=True)


def _order_counts(spark, a):
    # one file: the small result is moved to one task after a parallel aggregation
    return _write(orders.order_count_by_date(_orders(spark, a)), a, fmt="orc", files=1)


def _revenue_by_date(spark, a):
    result = revenue.revenue_by_date(_orders(spark, a), _items(spark, a))
    return _write(result, a, mode="errorifexists", files=2)


def _recent(spark, a):
    result = revenue.recent_revenue(_orders(spark, a), _items(spark, a), a.as_of, a.days_back)
    return _write(result, a, mode="errorifexists", files=2)


def _recent_broadcast(spark, a):
    result = revenue.recent_revenue_broadcast(_orders(spark, a), _items(spark, a), a.as_of,
                                              a.days_back)
    return _write(result, a, mode="errorifexists", files=2)


def _by_item(spark, a):
    result = revenue.revenue_by_item(_items(spark, a))
    return _write(result, a, fmt="csv", max_files=2, sort_by=["order_item_id"])


def _by_date_status(spark, a):
    result = revenue.revenue_by_date_status(_orders(spark, a), _items(spark, a), sort=False)
    return _write(result, a, fmt="csv", files=2, sort_by=["order_date"])


def _monthly(spark, a):
    return _write(orders.monthly_order_lines(_orders(spark, a), _items(spark, a), a.month), a,
                  fmt="csv")


def _daily_product(spark, a):
    result = revenue.daily_product_revenue(_orders(spark, a), _items(spark, a))
    order = ["order_date", "order_item_product_id"]
    outcome = _write(result, a, fmt="csv", sort_by=order)
    read_result(spark, a.target, "csv", result.schema).orderBy(*order).show(a.show, truncate=False)
    return outcome


def _subtotals(spark, a):
    return _write(audits.subtotal_mismatches(_items(spark, a)), a)


def _without_items(spark, a):
    return _write(audits.orders_without_items(_orders(spark, a), _items(spark, a)), a)


def _orphans(spark, a):
    return _write(audits.orphan_items(_orders(spark, a), _items(spark, a)), a)


def _by_order(spark, a):
    return _write(revenue.revenue_by_order(_orders(spark, a), _items(spark, a)), a)


def _feed(spark, a):
    lines = spark.read.parquet(a.feed)
    got = {}
    for name, judge, cols in (
        ("orders", feed.judge_orders_feed, schemas.ORDER_COLUMNS),
        ("order_items", feed.judge_items_feed, schemas.ITEM_COLUMNS),
    ):
        counts = feed.load_feed(judge(lines), cols, f"{a.target}/{name}",
                                f"{a.target}/quarantine_{name}")
        got[name] = counts.__dict__
    return {"target": a.target, "counts": got}


def _status_loads(spark, a):
    tables.prepare_database(spark, a.database)
    name = f"{a.database}.order_status"
    run = tables.refresh_status_table(spark, name, _orders(spark, a), _updates(spark, a))
    tables.rejected_changes(spark, name).write.mode("overwrite").parquet(a.target)
    return {"table": name, "applied": run.applied, "rejected": run.rejected, "rejected_changes": a.target}


def _import(spark, a):
    tables.prepare_database(spark, a.database)
    names = refresh.import_tables(spark, a.orders, a.orders_layout or a.layout, a.items, a.items_layout or a.layout, a.database)
    _write(spark.table(names[0]).groupBy("order_status").count(), a, max_files=1)
    return {"tables": names, "orders_by_status": a.target}


def _nightly(spark, a):
    rows = refresh.refresh_revenue(_orders(spark, a), _items(spark, a), _updates(spark, a), spark.read.parquet(a.feed), a.target)
    return {"target": a.target, "rows": rows.count()}


def _documents(spark, a):
    rows = documents.write_order_documents(_orders(spark, a), _items(spark, a), a.target)
    return {"target": a.target, "rows": rows.count()}


def _report(report, *inputs, **rules):
    """A job that writes a report over the named inputs."""
    read = {"orders": _orders, "items": _items, "updates": _updates, "tracking": lambda spark, a: spark.read.parquet(a.tracking)}
    return lambda spark, a: _write(report(*[read[name](spark, a) for name in inputs]), a, **rules)


def _stream(keep, folder, *fixed):
    """A job that takes in what has arrived in an input folder and keeps its report under the target."""
    def run(spark, a):
        query = keep(spark, getattr(a, folder), *[_orders(spark, a) for _ in fixed], a.target, a.checkpoint, files_per_batch=FILES_PER_BATCH)
        query.awaitTermination()
        return {"target": a.target, "checkpoint": a.checkpoint}

    return run


def _stream_status(spark, a):
    tables.prepare_database(spark, a.database)
    name = f"{a.database}.order_status_stream"
    run = status_stream.keep_status_table(spark, a.updates, _orders(spark, a), name, a.target, a.checkpoint, files_per_batch=FILES_PER_BATCH)
    return {"table": name, "changes": a.target, "applied": run.applied, "rejected": run.rejected}


def _upsert(spark, a):
    tables.prepare_database(spark, a.database)
    name = tables.table_upsert(spark, _orders(spark, a), _updates(spark, a),
                               database=a.database)
    return {"table": name}


@dataclass(frozen=True)
class Job:
    needs: tuple[str, ...]
    run: Callable[[SparkSession, JobArgs], dict]
    about: str


JOBS: dict[str, Job] = {
    "csv_copy": Job(("feed",), _csv_copy, "copy headerless CSV files as text CSV"),
    "fulfilled_orders": Job(("orders",), _fulfilled, "COMPLETE/CLOSED orders in any case"),
    "order_count_by_date": Job(("orders",), _order_counts, "orders per timestamp, one ORC file"),
    "revenue_by_date": Job(("orders", "items"), _revenue_by_date, "revenue per timestamp"),
    "recent_revenue": Job(("orders", "items"), _recent, "revenue for as-of day and days before"),
    "recent_revenue_broadcast": Job(("orders", "items"), _recent_broadcast,
                                    "recent revenue with the orders broadcast"),
    "revenue_by_item": Job(("items",), _by_item, "revenue per line id, sorted, <=2 files"),
    "revenue_by_date_status": Job(("orders", "items"), _by_date_status,
                                  "revenue per timestamp and status, 2 sorted files"),
    "monthly_order_lines": Job(("orders", "items"), _monthly, "a month's fulfilled lines"),
    "daily_product_revenue": Job(("orders", "items"), _daily_product,
                                 "fulfilled revenue per timestamp and product"),
    "subtotal_mismatches": Job(("items",), _subtotals, "lines with wrong subtotals"),
    "orders_without_items": Job(("orders", "items"), _without_items, "orders with no lines"),
    "orphan_items": Job(("orders", "items"), _orphans, "lines of unknown orders"),
    "revenue_by_order": Job(("orders", "items"), _by_order, "revenue per order, to cents"),
    "feed_validation": Job(("feed",), _feed, "validate feed lines, quarantine bad ones"),
    "status_loads": Job(("orders", "updates"), _status_loads,
                        "apply pending status loads to the status table"),
    "table_upsert": Job(("orders", "updates"), _upsert, "merge load 1 into a status table"),
    "nightly_revenue_refresh": Job(("orders", "items", "updates", "feed"), _nightly, "orders and lines brought up to date, then revenue"),
    "revenue_restatements": Job(("orders", "items", "updates"), _report(refresh.revenue_restatements, "orders", "items", "updates"),
                                "revenue figures that status loads changed"),
    "order_documents": Job(("orders", "items"), _documents, "orders with their lines as JSON, a folder for each month"),
    "import_tables": Job(("orders", "items"), _import, "typed tables from files of mixed layouts"),
    "revenue_by_day": Job(("orders", "items"), _report(insights.revenue_by_day, "orders", "items", mode="errorifexists"), "revenue per calendar day"),
    "product_revenue_rank": Job(("orders", "items"), _report(insights.product_revenue_rank, "orders", "items"), "products ranked by month"),
    "products_bought_together": Job(("items",), _report(insights.products_bought_together, "items"), "orders that hold each pair of products"),
    "frequent_product_sets": Job(("items",), _report(sales.frequent_product_sets, "items"), "product sets often bought in one order"),
    "fulfilment_time": Job(("orders", "updates"), _report(insights.fulfilment_time, "orders", "updates"), "days until orders are fulfilled"),
    "conflicting_deliveries": Job(("orders", "items"), _report(insights.conflicting_deliveries, "orders", "items"), "ids delivered with differing values"),
    "order_status_history": Job(("orders", "updates"), _report(status.order_status_history, "orders", "updates"), "each order's statuses by load"),
    "revenue_subtotals": Job(("orders", "items"), _report(sales.revenue_subtotals, "orders", "items"), "revenue with every subtotal"),
    "product_price_periods": Job(("orders", "items"), _report(sales.product_price_periods, "orders", "items"), "periods of unchanged prices"),
    "unusual_sales_days": Job(("orders", "items"), _report(sales.unusual_sales_days, "orders", "items"), "days of unusual sales"),
    "month_end_order_book": Job(("orders", "items", "updates"), _report(progress.month_end_order_book, "orders", "items", "updates"),
                                "orders in each status at month ends"),
    "order_status_paths": Job(("tracking",), _report(progress.order_status_paths, "tracking"), "ways of orders through their statuses"),
    "status_transitions": Job(("tracking",), _report(progress.status_transitions, "tracking"), "how often and how fast statuses change"),
    "streaming_revenue_by_date": Job(("items", "orders", "checkpoint"), _stream(streams.keep_revenue_by_date, "items", "orders"),
                                     "revenue kept current from arriving lines"),
    "streaming_order_count_by_date": Job(("orders", "checkpoint"), _stream(streams.keep_order_count_by_date, "orders"),
                                         "order counts kept current from arriving orders"),
    "streaming_daily_product_revenue": Job(("items", "orders", "checkpoint"), _stream(streams.keep_daily_product_revenue, "items", "orders"),
                                           "product revenue kept current from arriving lines"),
    "streaming_status_loads": Job(("orders", "updates", "checkpoint"), _stream_status, "status table kept current from arriving loads"),
    "streaming_feed_ingest": Job(("feed", "checkpoint"), _stream(feed_stream.keep_ingesting, "feed"), "feed files taken in as they appear"),
}


def parse(argv: list[str]) -> JobArgs:
    p = argparse.ArgumentParser(
        prog="ledgerline", description="Run an order analytics job.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n" + "\n".join(f"  {name:26} {job.about}" for name, job in JOBS.items()),
    )
    p.add_argument("job", help="job name: " + ", ".join(JOBS))
    p.add_argument("--target", required=True, help="destination folder")
    for name in INPUTS:
        p.add_argument(f"--{name}", help=f"path of the {name} input")
    p.add_argument("--format", default="csv", help="output format: " + ", ".join(FORMATS))
    p.add_argument("--layout", default="parquet",
                   help="input layout: " + ", ".join(files.LAYOUTS))
    p.add_argument("--orders-layout", dest="orders_layout", help="layout of the orders, if another")
    p.add_argument("--items-layout", dest="items_layout", help="layout of the order lines, if another")
    p.add_argument("--files", type=int, help="number of output files, instead of the job's own")
    p.add_argument("--as-of", dest="as_of", help="yyyy-MM-dd, default today")
    p.add_argument("--days-back", dest="days_back", type=int, default=1)
    p.add_argument("--month", help="yyyy-MM, for monthly_order_lines")
    p.add_argument("--database", default=tables.DATABASE)
    p.add_argument("--checkpoint", help="folder where a streaming job records its progress")
    p.add_argument("--escaped", action="store_true", help="CSV inputs have \\n and \\r for line breaks in text")
    ns = p.parse_args(argv)
    try:
        as_of = dt.date.fromisoformat(ns.as_of) if ns.as_of else None
    except ValueError as e:
        raise JobError(f"--as-of must be yyyy-MM-dd: {ns.as_of!r}") from e
    return JobArgs(job=ns.job, target=ns.target, orders=ns.orders, items=ns.items,
                   updates=ns.updates, feed=ns.feed, format=ns.format.lower(),
                   layout=ns.layout, as_of=as_of, days_back=ns.days_back, month=ns.month,
                   database=ns.database, orders_layout=ns.orders_layout, items_layout=ns.items_layout,
                   files=ns.files, tracking=ns.tracking, checkpoint=ns.checkpoint, escaped=ns.escaped)


def check_request(a: JobArgs) -> Job:
    """Checks that need no Spark: job name, format, layout, month, window,
    inputs given, and target not overlapping an input."""
    job = JOBS.get(a.job)
    if job is None:
        raise JobError(f"unknown job {a.job!r}; known jobs: {', '.join(JOBS)}")
    if a.format not in FORMATS:
        raise JobError(f"unknown format {a.format!r}; expected one of {FORMATS}")
    for layout in (a.layout, a.orders_layout, a.items_layout):
        if layout is not None and layout not in files.LAYOUTS:
            raise JobError(f"unknown layout {layout!r}; expected one of {files.LAYOUTS}")
    if a.files is not None and a.files < 1:
        raise JobError("--files must be 1 or more")
    if a.job == "monthly_order_lines" and a.month is None:
        raise JobError("job monthly_order_lines needs --month")
    if a.month is not None and not _MONTH.match(a.month):
        raise JobError(f"--month must be yyyy-MM: {a.month!r}")
    if a.days_back < 0:
        raise JobError("--days-back must not be negative")
    for name in job.needs:
        if not getattr(a, name):
            raise JobError(f"job {a.job} needs --{name}")
    try:
        check_not_overlapping(a.target, [getattr(a, n) for n in INPUTS if getattr(a, n)])
    except OutputError as e:
        raise JobError(str(e)) from e
    return job


def validate(spark: SparkSession, a: JobArgs) -> Job:
    """Reject a request before any work starts, including missing inputs."""
    job = check_request(a)
    for name in job.needs:
        if name == "checkpoint":
            continue  # made by the first run
        path = getattr(a, name)
        if not matching_paths(spark, path):
            raise JobError(f"--{name} path does not exist: {path}")
    return job


def run_job(spark: SparkSession, argv: list[str], size_shuffles: bool = False) -> dict:
    """Parse, validate and run one job in an existing session.

    With ``size_shuffles`` the session's shuffle partition count is first
    set from the total size of the job's inputs.
    """
    args = parse(argv)
    job = validate(spark, args)
    if size_shuffles:
        paths = [p for n in job.needs if n != "checkpoint" for p in matching_paths(spark, getattr(args, n))]
        size_shuffles_for(spark, input_bytes(spark, paths))
    return {"job": args.job, **job.run(spark, args)}


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    try:
        args = parse(argv)
        check_request(args)
    except JobError as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    spark = build_session(f"ledgerline-{args.job}")
    try:
        print(json.dumps(run_job(spark, argv, size_shuffles=True), default=str))
        return 0
    except JobError as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    finally:
        spark.stop()


def run_job_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job fed by a data folder's tables through the runner.

    Each job is started as from the command line, validated, and writes to
    a fresh folder; the result has one row per job with its outcome.  Jobs don't
    depend on each other, so several run at a time.
    """
    paths = {
        "orders": table_path(data_dir, schemas.ORDERS_TABLE),
        "items": table_path(data_dir, schemas.ITEMS_TABLE),
        "updates": table_path(data_dir, schemas.STATUS_UPDATES_TABLE),
        "feed": table_path(data_dir, schemas.FEED_LINES_TABLE),
        "tracking": table_path(data_dir, schemas.TRACKING_TABLE),
    }
    database = tables.prepare_database(spark, tables.DATABASE, scratch_dir(spark, "warehouse"))
    requests = {}
    for name, job in JOBS.items():
        if name in ("csv_copy", "streaming_feed_ingest"):
            continue  # these read CSV files, not tables
        argv = [name, "--target", scratch_dir(spark, name), "--month", "2022-03",
                "--as-of", "2022-03-15", "--database", database]
        for needed in job.needs:
            if needed == "checkpoint":
                argv += ["--checkpoint", scratch_dir(spark, "checkpoint")]
            else:  # a stream wants a folder or a pattern, though the table may be one file
                argv += [f"--{needed}", paths[needed] + ("*" if "checkpoint" in job.needs else "")]
        requests[name] = argv
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(partial(run_job, spark, argv))) for name, argv in requests.items()}
        try:
            rows = [(name, json.dumps(job.result(), default=str, sort_keys=True)) for name, job in started.items()]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    return spark.createDataFrame(rows, "job string, outcome string")
