"""Streaming assembly of paginated holdings responses into snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, desc
from pyspark.sql.streaming import StreamingQuery

from spyhop.functions.parsing import parse_as
from spyhop.scale.lineage import materialize
from spyhop.scale.ranking import top_k
from spyhop.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, schema
from spyhop.session import new_scratch_path
from spyhop.sources.pages import HOLDINGS_SOURCE
from spyhop.streaming.keyed import KeyedTable
from spyhop.streaming.runner import await_queries, replay_input, start

_CHAIN_KEY = schema(owner_address=TEXT, run_ts=TIMESTAMP)
_CHAIN_HEADS = schema(
    _CHAIN_KEY,
    page_no=INT,
    broken=BOOLEAN,
    cursor=TEXT,
    elements=LONG,
    spam_collections=LONG,
)
_SNAPSHOTS = schema(_CHAIN_KEY, pages=LONG, collections=LONG, spam_collections=LONG)


def current_snapshots_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of each wallet's latest complete snapshot."""
    return KeyedTable(
        spark, f"{warehouse}/current_snapshots", _SNAPSHOTS, ["owner_address"]
    )


def start_page_chains(
    pages: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that upserts each wallet's latest complete snapshot.

    A newer snapshot is published in the micro-batch that delivers its last missing page.
    """
    spark = pages.sparkSession
    page_metadata = KeyedTable(
        spark,
        f"{warehouse}/page_heads",
        _CHAIN_HEADS,
        HOLDINGS_SOURCE.page,
        bucket_by=HOLDINGS_SOURCE.chain,
    )
    snapshots = current_snapshots_table(spark, warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spam_count = array_size(
            F.filter("items", lambda item: parse_as(item["isSpam"], BOOLEAN))
        )
        incoming_df = materialize(
            HOLDINGS_SOURCE.heads(batch_df, spam_collections=spam_count)
        )
        page_metadata.upsert(incoming_df, batch_id)
        affected_keys_df = incoming_df.select(*HOLDINGS_SOURCE.chain).distinct()
        complete_df = (
            HOLDINGS_SOURCE.chains(
                materialize(page_metadata.read(matching=affected_keys_df)),
                "spam_collections",
            )
            .filter("complete")
            .withColumnsRenamed({"live_pages": "pages", "elements": "collections"})
            .select(*_SNAPSHOTS.names)
        )
        existing_df = snapshots.read(
            before=batch_id, matching=affected_keys_df.select("owner_address")
        )
        latest_df = top_k(
            complete_df.unionByName(existing_df), ["owner_address"], [desc("run_ts")], 1
        )
        snapshots.upsert(latest_df, batch_id)

    return [
        start(
            pages.writeStream.foreachBatch(process_batch),
            warehouse,
            "page_chains",
            every,
        )
    ]


def query_stream_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the holdings pages as a stream and return each wallet's latest complete snapshot."""
    warehouse = new_scratch_path(spark, "warehouse")
    await_queries(
        start_page_chains(replay_input(spark, data_dir, "holding_pages"), warehouse)
    )
    return current_snapshots_table(spark, warehouse).read()
