"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spyhop.catalog import discover_queries
from spyhop.plans import (
    compaction,
    database,
    holdings,
    ingest,
    metadata,
    refresh,
    usage,
    wash,
    whales,
)
from spyhop.schemas import INPUT_TABLES
from spyhop.session import build_session
from spyhop.sources.database import URL_SETTING, Database
from spyhop.sources.inputs import scan_table
from spyhop.sources.trade_table import MAX_ROWS_PER_FILE, TradeTable
from spyhop.streaming import alerts, feed, market, pages, runner

# Each stream's start function, the table that lands, and the fixed tables that it also needs.
STREAMS = {
    "ingest-trades": (feed.start_ingest_trades, "trade_responses", []),
    "usage-meter": (feed.start_usage_meter, "trade_responses", ["usage_ledger"]),
    "wash-alerts": (alerts.start_wash_alerts, "trades", ["blacklist"]),
    "blacklisted-trades": (alerts.start_blacklisted_trades, "trades", ["blacklist"]),
    "buying-sweeps": (alerts.start_buying_sweeps, "trades", []),
    "daily-whales": (market.start_daily_whales, "trades", ["blacklist"]),
    "market-windows": (market.start_market_windows, "trades", []),
    "token-owners": (market.start_token_owners, "trades", []),
    "page-chains": (pages.start_page_chains, "holding_pages", []),
}

_PATH_HELP = {
    "warehouse": "the folder of the stored tables",
    "data": "a folder that holds each input table as NAME.parquet",
    "landing": "the folder in which Parquet files arrive",
    "output": "a new folder to write the result to",
}


class Commands:
    """The subcommands. A method's docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def ingest(self) -> None:
        """Load landed trade responses into the warehouse."""
        ingest.ingest_trades(
            self.spark, self.options.trade_responses, self.options.warehouse
        )

    def screen(self) -> None:
        """Load trade responses, quarantining rows that lack any field of their response."""
        ingest.screen_feed_rows(self._read("trade_responses"), self.options.warehouse)

    def compact(self) -> None:
        """Merge the small files of stored trades, and print the folders that are no longer read."""
        table = self._trade_table()
        compaction.compact_trade_warehouse(
            table, self.options.days, self.options.rows_per_file
        )
        print(*table.superseded_folders(), sep="\n")

    def catch_up(self) -> None:
        """Load a backlog of trade responses, one fetch day at a time."""
        ingest.append_new_trades(self._read("trade_responses"), self.options.warehouse)

    def backfill(self) -> None:
        """Move trade history into the warehouse, setting incomplete rows aside."""
        ingest.backfill_trade_warehouse(self._read("trades"), self.options.warehouse)

    def usage(self) -> None:
        """Charge trade responses to the usage ledger and report on each."""
        inputs = (
            self._read("usage_ledger"),
            self._read("trade_responses"),
            self.options.warehouse,
        )
        usage.update_usage_ledger(*inputs)
        usage.ingest_run_report(*inputs)

    def wash_pairs(self) -> None:
        """Recompute the wash pairs of some months."""
        wash.store_wash_pairs(self._trades(), self.options.warehouse, self.options.when)

    def blacklist(self) -> None:
        """Recompute the wash pairs of some months and blacklist their wallets."""
        opening = self._read("blacklist") if self.options.blacklist else None
        wash.update_blacklist(
            self._trades(), self.options.warehouse, self.options.when, opening
        )

    def whales(self) -> None:
        """Recompute the whales of some days."""
        inputs = self._trades(), self._blacklist(), self.options.warehouse
        whales.store_daily_whales(*inputs, self.options.when)

    def restate(self) -> None:
        """Correct the whale mart for trades that arrived late."""
        inputs = self._trades(), self._blacklist(), self.options.warehouse
        whales.restate_late_days(*inputs, self.options.loaded_since)

    def fetch_list(self) -> None:
        """List the wallets that each holdings run should fetch."""
        mart = (
            whales.get_whales_table(self.spark, self.options.warehouse)
            .existing()
            .read()
        )
        whales.whale_fetch_list(
            mart, self._read("holding_pages"), self.options.warehouse
        )

    def holdings(self) -> None:
        """Snapshot the holdings of the top sellers, of the top buyers, or of every wallet."""
        options = self.options
        landed = self._read("holding_pages")
        scope = options.when, options.keep_fields
        if options.side:
            whales.get_whales_table(self.spark, options.warehouse).existing()
            holdings.store_whale_holdings(
                landed, options.warehouse, options.side, *scope
            )
        else:
            holdings.load_all_holdings(landed, options.warehouse, *scope)

    def owners(self) -> None:
        """Snapshot the owners of the tracked contracts."""
        inputs = self._read("tracked_contracts"), self._read("owner_pages")
        holdings.store_contract_owners(
            *inputs, self.options.warehouse, self.options.when
        )

    def metadata(self) -> None:
        """Merge days of holdings into the versioned collection details."""
        metadata.merge_collection_metadata(self._history(), self.options.warehouse)

    def refresh(self) -> None:
        """Run every job in order, resuming a run of the same name."""
        options = self.options
        refresh.refresh_all_marts(
            self.spark, options.data, options.warehouse, options.run_name
        )

    def publish(self) -> None:
        """Compute the marts from the database at spark.spyhop.jdbc.url and write them back."""
        target = Database(self.spark, self.spark.conf.get(URL_SETTING))
        inputs = map(self._read, ("holding_pages", "usage_ledger", "trade_responses"))
        database.publish_marts(target, *inputs, self.options.days).show()

    def stream(self) -> None:
        """Run a streaming job over the files that land in a folder."""
        options = self.options
        start, landing_table, fixed_tables = STREAMS[options.name]
        declared = INPUT_TABLES[landing_table]
        landed = runner.read_parquet_stream(
            self.spark, options.landing, declared, options.files_per_batch
        )
        fixed = map(self._read, fixed_tables)
        runner.await_queries(start(landed, *fixed, options.warehouse, options.every))

    def query(self) -> None:
        """Run one query over a folder of input tables, and show or save its result."""
        result = discover_queries()[self.options.name](self.spark, self.options.data)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)

    def _read(self, table: str) -> DataFrame:
        path = getattr(self.options, table)
        if path is None:
            raise SystemExit(f"this job needs {_to_flag(table)}")
        return scan_table(self.spark, path, INPUT_TABLES[table])

    def _trades(self) -> DataFrame:
        if self.options.trades:
            return self._read("trades")
        return self._trade_table().read()

    def _trade_table(self) -> TradeTable:
        table = ingest.TradeWarehouse(self.spark, self.options.warehouse).table()
        table.loads.existing()
        return table

    def _blacklist(self) -> DataFrame:
        if self.options.blacklist:
            return self._read("blacklist")
        return (
            wash.get_blacklist_table(self.spark, self.options.warehouse)
            .existing()
            .read()
        )

    def _history(self) -> DataFrame:
        if self.options.holding_history:
            return self._read("holding_history")
        return holdings.holding_history(self.spark, self.options.warehouse)


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _add_period_args(
    command: argparse.ArgumentParser, flag: str, parse: Callable, shape: str
) -> None:
    when = command.add_mutually_exclusive_group(required=True)
    when.add_argument(flag, dest="when", nargs="+", type=parse, metavar=shape)
    when.add_argument(
        "--run-time", dest="when", type=datetime.fromisoformat, metavar="TIME"
    )


def _add_days_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="by default, all",
    )


def _add_run_time_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-time",
        dest="when",
        nargs="+",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the runs to load; by default, all that have pages",
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="spyhop", description="NFT market analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def command(run: Callable, *paths: str, optional: Sequence[str] = ()):
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in (*paths, *optional):
            meaning = _PATH_HELP.get(
                path, f"the {path} table, as a Parquet file or folder"
            )
            added.add_argument(
                _to_flag(path), required=path in paths, metavar="PATH", help=meaning
            )
        return added

    stored = "trades", "blacklist"
    command(Commands.ingest, "trade_responses", "warehouse")
    command(Commands.screen, "trade_responses", "warehouse")
    compact = command(Commands.compact, "warehouse")
    compact.add_argument("--rows-per-file", type=int, default=MAX_ROWS_PER_FILE)
    _add_days_arg(compact)
    command(Commands.catch_up, "trade_responses", "warehouse")
    command(Commands.backfill, "trades", "warehouse")
    command(Commands.usage, "usage_ledger", "trade_responses", "warehouse")
    for monthly, inputs in {
        Commands.wash_pairs: ["trades"],
        Commands.blacklist: stored,
    }.items():
        _add_period_args(
            command(monthly, "warehouse", optional=inputs),
            "--months",
            _month,
            "YYYY-MM",
        )
    daily = command(Commands.whales, "warehouse", optional=stored)
    _add_period_args(daily, "--days", date.fromisoformat, "YYYY-MM-DD")
    restate = command(Commands.restate, "warehouse", optional=stored)
    restate.add_argument("--loaded-since", type=datetime.fromisoformat, metavar="TIME")
    command(Commands.fetch_list, "holding_pages", "warehouse")

    snapshot = command(Commands.holdings, "holding_pages", "warehouse")
    snapshot.add_argument("--side", choices=["seller", "buyer"])
    snapshot.add_argument("--keep-fields", nargs="+", default=[], metavar="FIELD")
    _add_run_time_arg(snapshot)
    _add_run_time_arg(
        command(Commands.owners, "tracked_contracts", "owner_pages", "warehouse")
    )
    command(Commands.metadata, "warehouse", optional=["holding_history"])
    command(Commands.refresh, "data", "warehouse").add_argument(
        "--run-name", required=True
    )
    _add_days_arg(
        command(Commands.publish, "holding_pages", "usage_ledger", "trade_responses")
    )

    fixed = "blacklist", "usage_ledger"
    stream = command(Commands.stream, "landing", "warehouse", optional=fixed)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    query = command(Commands.query, "data", optional=["output"])
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand. A failed job raises, so the process ends with an error status."""
    options = build_parser().parse_args(arguments)
    if options.run is None:
        for name, query in discover_queries().items():
            print(f"{name:<30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spyhop").setLevel(logging.INFO)
    options.run(Commands(SparkSession.getActiveSession() or build_session(), options))
