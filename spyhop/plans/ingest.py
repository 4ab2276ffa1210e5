"""Load trades into the warehouse, incrementally from feed responses or by historical backfill."""

import logging
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    date_diff,
    lit,
    size,
    when,
)

from spyhop.functions.money import to_money, total
from spyhop.functions.periods import is_on_days, utc_day
from spyhop.operators.trades import (
    collect_distinct_dates,
    drop_incomplete_rows,
    filter_trade_days,
    is_complete,
)
from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    TRADE,
    TRADE_RESPONSES,
    TRADES,
    schema,
)
from spyhop.session import new_scratch_path
from spyhop.sources.batch_log import BatchLog
from spyhop.sources.feed import (
    decode_responses,
    explode_feed_rows,
    is_malformed_response,
    deduplicate_responses,
    screen_responses,
)
from spyhop.sources.inputs import (
    input_path,
    read_input,
    read_inputs,
    require_columns,
    scan_table,
)
from spyhop.sources.tables import PartitionedTable, VersionedTable
from spyhop.sources.trade_table import TradeTable

logger = logging.getLogger(__name__)

BACKFILL_LOAD_ID = 0

LOAD_RECEIPTS = schema(
    response_id=LONG,
    address=TEXT,
    fetched_at=TIMESTAMP,
    outcome=TEXT,
    rows_before=LONG,
    rows_after=LONG,
    screened=BOOLEAN,
    fields_checked=INT,
    charge=LONG,
)
DROPPED_ROWS = schema(
    response_id=LONG, row_no=INT, missing_fields=TEXT, content=TEXT, load_id=LONG
)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for the new responses processed by a single load."""

    responses: int
    quarantined: int
    rows_before: int
    rows_after: int


class TradeWarehouse:
    """Trade storage, partitioned by day and then by load ID.

    Trades have no unique key, and a duplicate would look like a wash trade. Each load therefore
    writes only its own partitions, and commits by writing its receipts (one per response). A load
    interrupted before the commit stays invisible to readers and is retried with the same load ID.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self._spark, self._warehouse = spark, warehouse
        self._receipts = VersionedTable(
            spark, f"{warehouse}/loaded_responses", LOAD_RECEIPTS
        )
        self._loaded = BatchLog(self._receipts, ["response_id"])
        self._bad_rows = PartitionedTable(
            spark, f"{warehouse}/quarantined_feed_rows", DROPPED_ROWS, ["load_id"]
        )
        self._bad_responses = VersionedTable(
            spark,
            f"{warehouse}/quarantined_responses",
            schema(TRADE_RESPONSES, reason=TEXT),
        )
        self._bad_trades = PartitionedTable(
            spark, f"{warehouse}/quarantined_trades", schema(TRADES, day=DATE), ["day"]
        )
        self._backfilled = PartitionedTable(
            spark, f"{warehouse}/backfilled_days", schema(day=DATE, rows_read=LONG)
        )

    def table(self) -> TradeTable:
        """Return the trade table as of the last committed load, e.g. for compaction."""
        return TradeTable(
            self._spark, f"{self._warehouse}/trades", self._receipts.next_version()
        )

    def trades(self) -> DataFrame:
        """Return the backfilled trades and those from all committed loads."""
        return self.table().read()

    def receipts(self, matching: DataFrame | None = None) -> DataFrame:
        """Return one receipt per loaded response, with its outcome and row counts.

        ``matching`` is a pruning hint: receipts that cannot match those responses may be skipped.
        """
        return self._loaded.read(matching=matching).withColumnRenamed(
            "_version", "load_id"
        )

    def quarantined_responses(self) -> DataFrame:
        """Return malformed responses that had a success status, with the ``reason``."""
        quarantined = self._bad_responses.read_versions(self._receipts.versions())
        return quarantined.withColumnRenamed("_version", "load_id")

    def quarantined_trades(self) -> DataFrame:
        """Return the incomplete rows quarantined by backfills."""
        return self._bad_trades.read()

    def quarantined_feed_rows(self) -> DataFrame:
        """Return the rows rejected by screened loads, with their content and missing fields."""
        screened_receipts = self.receipts().filter("screened")
        return self._bad_rows.read().join(
            screened_receipts, ["response_id", "load_id"], "left_semi"
        )

    def load(self, responses: DataFrame, screen: bool = False) -> LoadReport:
        """Load the complete trades from ``responses``, skipping responses already loaded.

        By default, a row must have all declared feed fields. With ``screen``, it must instead have
        every field present in its response, and is quarantined otherwise.
        """
        load_id = self._receipts.next_version()
        loaded_ids = self.receipts(matching=responses).select("response_id")
        decode = screen_responses if screen else decode_responses
        batch = decode(
            deduplicate_responses(responses).join(
                loaded_ids, "response_id", "left_anti"
            )
        )
        is_malformed = is_malformed_response()
        batch, metrics = materialize_with_metrics(
            materialize,
            batch.withColumn("body", when(is_malformed, col("body"))),
            responses=count("*"),
            quarantined=count_if(is_malformed),
            rows_before=total("rows_before"),
            rows_after=total("rows_after"),
        )
        report = LoadReport(**metrics)
        if report.responses:
            metadata = {
                "loaded_at": col("fetched_at"),
                "day": utc_day(),
                "load_id": lit(load_id),
            }
            rows = explode_feed_rows(batch).withColumns(metadata)
            if screen:
                missing_fields = array_join("missing", ",").alias("missing_fields")
                rejected = rows.filter(size("missing") > 0).select("*", missing_fields)
                self._bad_rows.replace(rejected, load_id=[load_id])
            trades = (
                rows.filter(size("missing") == 0)
                if screen
                else drop_incomplete_rows(rows)
            )
            self.table().loads.sized_for(report.rows_after).replace(
                trades, load_id=[load_id]
            )
            quarantined = batch.filter(is_malformed).withColumnRenamed(
                "outcome", "reason"
            )
            self._bad_responses.write_version(load_id, quarantined)
            self._loaded.append(load_id, batch.withColumn("screened", lit(screen)))
        logger.info("trade load: %s", report)
        return report

    def backfill(
        self, history: DataFrame, check: bool = True, days_per_step: int = 120
    ) -> None:
        """Backfill the days in ``history`` that are new or have gained rows since the last run.

        ``history`` must contain complete days, so a drop in a day's row count raises an error. With
        ``check``, rows missing a trade field are quarantined. Progress is checkpointed every
        ``days_per_step`` days, so an interruption loses at most one batch.
        """
        require_columns(history.schema, TRADES, "trade history")
        counts = history.groupBy(utc_day().alias("day")).agg(
            count("*").alias("rows_read")
        )
        counts = counts.join(
            self._rows_backfilled().toDF("day", "known"), "day", "left"
        )
        pending = materialize(counts.filter(~col("known").eqNullSafe(col("rows_read"))))
        changed_counts = pending.collect()
        if shrunk_days := sorted(
            str(day)
            for day, current, previous in changed_counts
            if current < (previous or 0)
        ):
            raise ValueError(
                f"the history has fewer rows than are stored for {', '.join(shrunk_days)}"
            )
        metadata = {
            "response_id": lit(None),
            "row_no": lit(None),
            "load_id": lit(BACKFILL_LOAD_ID),
        }
        counts_by_day = {day: current for day, current, _ in changed_counts}
        for days in batched(sorted(counts_by_day), days_per_step):
            batch = filter_trade_days(history, days).withColumn("day", utc_day())
            if check:
                self._bad_trades.replace(batch.filter(~is_complete(TRADE)), day=days)
                batch = batch.filter(is_complete(TRADE))
            row_count = sum(counts_by_day[day] for day in days)
            self.table().replace_load(
                batch.withColumns(metadata), BACKFILL_LOAD_ID, days, row_count
            )
            self._backfilled.append(
                pending.filter(col("day").between(days[0], days[-1]))
            )

    def _rows_backfilled(self) -> DataFrame:
        return (
            self._backfilled.read()
            .groupBy("day")
            .agg(F.max("rows_read").alias("rows_read"))
        )

    def reconcile_backfill(self) -> DataFrame:
        """Compare daily backfill source row counts with the stored and quarantined counts."""
        stored = self.trades().filter(col("load_id") == BACKFILL_LOAD_ID).groupBy("day")
        stored = stored.agg(
            count("*").alias("rows_stored"),
            total(to_money()).cast("double").alias("stored_usd"),
            F.min("block_time").alias("first_time"),
            F.max("block_time").alias("last_time"),
        )
        quarantined = self.quarantined_trades().groupBy("day")
        quarantined = quarantined.agg(count("*").alias("rows_quarantined"))
        metric_columns = ["rows_stored", "rows_quarantined", "stored_usd"]
        return (
            self._rows_backfilled()
            .join(stored, "day", "left")
            .join(quarantined, "day", "left")
            .fillna(0, metric_columns)
            .select("day", "rows_read", *metric_columns, "first_time", "last_time")
        )

    def growth(self) -> DataFrame:
        """Return daily counts of backfilled rows and rows added by incremental loads."""
        is_incremental = col("load_id") != BACKFILL_LOAD_ID
        is_late = date_diff(utc_day("loaded_at"), "day") > 1
        return (
            self.trades()
            .groupBy("day")
            .agg(
                count_if(~is_incremental).alias("rows_before"),
                count_if(is_incremental).alias("rows_added"),
                count_if(is_incremental & is_late).alias("late_added"),
                count("*").alias("rows_after"),
                total(to_money()).cast("double").alias("usd_after"),
            )
        )


def ingest_trades(
    spark: SparkSession, responses_path: str, warehouse: str
) -> DataFrame:
    """Load the responses at ``responses_path`` and return all trades in the warehouse."""
    store = TradeWarehouse(spark, warehouse)
    store.load(scan_table(spark, responses_path, TRADE_RESPONSES))
    return store.trades().select(*TRADE.names)


def screen_feed_rows(responses: DataFrame, warehouse: str) -> DataFrame:
    """Load ``responses`` with screening and return validation results for all screened rows."""
    store = TradeWarehouse(responses.sparkSession, warehouse)
    store.load(responses, screen=True)
    row_key = "response_id", "row_no"
    valid = store.trades().selectExpr(*row_key, "'' AS missing_fields", "true AS kept")
    rejected = store.quarantined_feed_rows().selectExpr(
        *row_key, "missing_fields", "false AS kept"
    )
    results = valid.union(rejected).join(
        store.receipts().filter("screened"), "response_id"
    )
    return results.select(*row_key, "fields_checked", "missing_fields", "kept")


def backfill_trade_warehouse(history: DataFrame, warehouse: str) -> DataFrame:
    """Backfill trade history, quarantine incomplete rows and return the daily reconciliation."""
    store = TradeWarehouse(history.sparkSession, warehouse)
    store.backfill(history)
    return store.reconcile_backfill()


def append_new_trades(responses: DataFrame, warehouse: str) -> DataFrame:
    """Load ``responses`` in one batch per fetch day and return daily growth metrics."""
    store = TradeWarehouse(responses.sparkSession, warehouse)
    for fetch_day in collect_distinct_dates(responses, utc_day("fetched_at")):
        store.load(responses.filter(is_on_days("fetched_at", [fetch_day])))
    return store.growth()


def query_ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses into a new warehouse and return the valid trades."""
    responses_path = input_path(data_dir, "trade_responses")
    return ingest_trades(spark, responses_path, new_scratch_path(spark, "warehouse"))


def query_screen_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the fields in its response and report any missing ones."""
    responses = read_input(spark, data_dir, "trade_responses")
    return screen_feed_rows(responses, new_scratch_path(spark, "warehouse"))


def query_backfill_trade_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trade history into a new warehouse and return the daily reconciliation."""
    history = read_input(spark, data_dir, "trades")
    return backfill_trade_warehouse(history, new_scratch_path(spark, "warehouse"))


def query_append_new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses on top of the existing trades and return daily growth metrics."""
    history, responses = read_inputs(spark, data_dir, "trades", "trade_responses")
    warehouse = new_scratch_path(spark, "warehouse")
    TradeWarehouse(spark, warehouse).backfill(history, check=False)
    return append_new_trades(responses, warehouse)
