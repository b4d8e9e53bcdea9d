"""Command-line interface. See ``python -m barmart --help``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from barmart.catalog import QUERIES
from barmart.operators.daily import TiePolicy
from barmart.operators.watchlists import get_watched_tickers
from barmart.plans import loads, publish, repairs
from barmart.plans.fetch import LandingArea, fetch_snapshots
from barmart.plans.layers import migrate_ticker_tables
from barmart.runtime import build_session
from barmart.sources.database import Database
from barmart.sources.inputs import (
    read_bars,
    read_companies,
    read_core_history,
    read_payloads,
    read_watchlists,
)
from barmart.sources.price_feed import HttpPriceSource
from barmart.sources.tables import overwrite_table
from barmart.sources.warehouse import Warehouse
from barmart.streaming import alerts, bursts, candles, layers, snapshots
from barmart.streaming.poller import Poller
from barmart.streaming.runner import Inbox, run_jobs

log = logging.getLogger(__name__)

# Read secrets from the environment to keep them out of process lists and shell history.
ACCESS_KEY_ENV_VAR = "BARMART_ACCESS_KEY"
DB_CREDENTIAL_ENV_VARS = {"user": "BARMART_DB_USER", "password": "BARMART_DB_PASSWORD"}

_OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--run-date": {"required": True, "type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any bad payload or unknown ticker",
    },
    "--ties": {
        "type": TiePolicy,
        "choices": list(TiePolicy),
        "default": TiePolicy.EARLIEST,
    },
    "--ticker-key": {
        "action": "store_true",
        "help": "from now on, give the mart a surrogate key",
    },
    "--endpoint": {
        "required": True,
        "help": f"source URL; the key is in ${ACCESS_KEY_ENV_VAR}",
    },
    "--calls-per-minute": {
        "type": int,
        "default": 60,
        "help": "the source's call quota",
    },
}

# Maps each streaming job to its query start functions and the readers for their static tables.
_STREAMS = {
    "incremental": ([snapshots.start_incremental_load], {"companies": read_companies}),
    "payload-ingest": ([snapshots.start_payload_ingest], {}),
    "daily-summary": ([layers.start_daily_summaries], {}),
    "live-mart": ([layers.start_live_mart], {"companies": read_companies}),
    "candles": ([candles.start_candles], {}),
    "bursts": ([bursts.start_bursts], {}),
    "alerts": ([alerts.start_alerts], {"watchlists": read_watchlists}),
}


def _create_http_source(args: argparse.Namespace) -> HttpPriceSource:
    if ACCESS_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {ACCESS_KEY_ENV_VAR} to the price source's access key.")
    return HttpPriceSource(
        args.endpoint, os.environ[ACCESS_KEY_ENV_VAR], args.calls_per_minute
    )


def _open_existing_warehouse(
    spark: SparkSession, root: str, layer: str = "core"
) -> Warehouse:
    """Open the warehouse. Exit if ``layer`` is missing, so a mistyped path is not read as empty."""
    warehouse = Warehouse(spark, root)
    if not getattr(warehouse, layer).exists():
        raise SystemExit(f"There is no {layer} under {root}.")
    return warehouse


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    warehouse = Warehouse(spark, args.warehouse)
    if args.ticker_key:
        warehouse.use_ticker_keys()
    return (
        warehouse,
        read_payloads(spark, args.input),
        read_companies(spark, args.input),
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every watched ticker and land the responses in the input folder."""
    tickers = get_watched_tickers(read_watchlists(spark, args.input))
    landing = LandingArea(spark, args.input)
    report_df = fetch_snapshots(
        landing, _create_http_source(args), tickers, args.run_date
    )
    report_df.groupBy("fetched").count().show()


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every watched ticker once a day until stopped, respecting the rate limit."""
    landing = LandingArea(spark, args.input)
    load_watchlists = partial(read_watchlists, spark, args.input)
    poller = Poller(
        landing, _create_http_source(args), load_watchlists, quota=args.calls_per_minute
    )
    poller.start().awaitTermination()


def _full_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild raw, core and mart from one run, discarding earlier history."""
    loads.full_load(
        *_load_inputs(spark, args), args.run_date, strict=args.strict, ties=args.ties
    )


def _daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the day before the run date into core and rebuild the mart."""
    loads.daily_load(
        *_load_inputs(spark, args), args.run_date, strict=args.strict, ties=args.ties
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every landed run after the last completed one."""
    if not args.strict:
        loads.catch_up(*_load_inputs(spark, args))
        return
    runs_df = loads.catch_up_strictly(*_load_inputs(spark, args))
    runs_df.orderBy("run_date").show()
    if failed_count := runs_df.filter("outcome = 'failed'").count():
        raise loads.LoadRefusedError(f"{failed_count} runs failed; see the quarantine.")


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed a new warehouse from a legacy loader's core history instead of a full load."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.core.seed(read_core_history(spark, args.input))
    repairs.publish_company_names(warehouse, read_companies(spark, args.input))
    warehouse.rebuild_mart()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge missed days and corrections from all landed runs into core."""
    payloads_df = read_payloads(spark, args.input)
    merged_df = repairs.backfill_core(
        _open_existing_warehouse(spark, args.warehouse), payloads_df
    )
    merged_df.groupBy("origin").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate core to one row per ticker and day."""
    compacted_df = repairs.compact_core(_open_existing_warehouse(spark, args.warehouse))
    log.info("Compacted %d ticker-days.", compacted_df.count())


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute summaries for ticker-days that have late-arriving bars in the archive."""
    bars_df = read_bars(spark, args.input)
    restated_df = repairs.restate_late_days(
        _open_existing_warehouse(spark, args.warehouse), bars_df
    )
    log.info("Restated %d ticker-days.", restated_df.count())


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the raw layer with rows from legacy per-ticker CSV tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.report("migration", migrate_ticker_tables(warehouse, args.tables)).show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a layer, or one day of core, to a table in a relational database."""
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    warehouse = _open_existing_warehouse(spark, args.warehouse, args.layer)
    database = Database(args.url, credentials)
    if args.day:
        publish.publish_day(warehouse, args.day, database, args.table)
        return
    if args.layer == "mart":
        published_df = publish.publish_mart(warehouse.mart.read(), database, args.table)
    elif args.layer == "raw":
        published_df = publish.publish_raw(warehouse.raw.read(), database, args.table)
    else:
        published_df = publish.publish_core(
            warehouse.labelled_core(), database, args.table
        )
    log.info("Table %s holds %d rows.", args.table, published_df.count())


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write core as CSV files in ticker and date order."""
    exported_df = publish.export_core(
        _open_existing_warehouse(spark, args.warehouse).labelled_core(), args.output
    )
    log.info("Exported %d rows.", exported_df.count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder of incoming files."""
    start_fns, readers = _STREAMS[args.job]
    if readers and not args.input:
        raise SystemExit(f"This job needs --input for its {', '.join(readers)}.")
    static_tables = {
        name: reader(spark, args.input) for name, reader in readers.items()
    }
    inbox = Inbox(args.inbox, args.interval, args.max_files_per_batch)
    jobs = [partial(start_fn, **static_tables) for start_fn in start_fns]
    run_jobs(inbox, Warehouse(spark, args.warehouse), jobs)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job or report from `list` and show its first rows."""
    query = QUERIES[args.name]
    if "out_dir" in inspect.signature(query).parameters:
        query = partial(query, out_dir=args.output)
    result_df = query(spark, args.input)
    if args.output:
        result_df = overwrite_table(result_df, f"{args.output}/results/{args.name}")
    result_df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmart", description="A stock-price warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit gives"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made jobs and reports.")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    run_parser = add_command("run", _run, "--input")
    run_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its result"
    )
    add_command(
        "fetch", _fetch, "--input", "--run-date", "--endpoint", "--calls-per-minute"
    )
    add_command("poll", _poll, "--input", "--endpoint", "--calls-per-minute")
    load_options = ["--input", "--warehouse", "--strict", "--ticker-key"]
    add_command("full-load", _full_load, *load_options, "--run-date", "--ties")
    add_command("daily-load", _daily_load, *load_options, "--run-date", "--ties")
    add_command("catch-up", _catch_up, *load_options)
    add_command("import-history", _import_history, "--input", "--warehouse")
    add_command("backfill", _backfill, "--input", "--warehouse")
    add_command("restate", _restate, "--input", "--warehouse")
    add_command("migrate", _migrate, "--warehouse").add_argument(
        "--tables", required=True
    )
    add_command("compact", _compact, "--warehouse")
    publish_parser = add_command("publish", _publish, "--warehouse")
    publish_parser.add_argument(
        "--url", required=True, help="JDBC URL, without credentials"
    )
    publish_parser.add_argument("--table", required=True)
    scope_group = publish_parser.add_mutually_exclusive_group()
    scope_group.add_argument("--layer", choices=["raw", "core", "mart"], default="core")
    scope_group.add_argument(
        "--day", type=date.fromisoformat, help="upsert just this day of core"
    )
    add_command("export", _export, "--warehouse").add_argument(
        "--output", required=True
    )
    stream_parser = add_command("stream", _stream, "--warehouse")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--input", help="folder of the companies and watchlists tables"
    )
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; by default, catch up and end'
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barmart").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except loads.LoadRefusedError as error:
        log.error("%s", error)
        return 1
    return 0
