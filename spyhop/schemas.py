"""Schemas for the input tables and the data marts shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


TRADE = schema(
    block_time=TIMESTAMP,
    number_of_items=LONG,
    amount_original=DOUBLE,
    amount_usd=DOUBLE,
    token_id=TEXT,
    buyer=TEXT,
    market=TEXT,
    trade_category=TEXT,
    trade_type=TEXT,
    seller=TEXT,
    blockchain=TEXT,
    currency_symbol=TEXT,
    nft_contract_address=TEXT,
)
FEED_ROW = schema(TRADE, block_number=LONG, collection=TEXT)
TRADES = schema(TRADE, loaded_at=TIMESTAMP)
TRADE_RESPONSES = schema(
    response_id=LONG, address=TEXT, fetched_at=TIMESTAMP, status=INT, body=TEXT
)
HOLDING_PAGES = schema(owner_address=TEXT, run_ts=TIMESTAMP, page_no=INT, body=TEXT)
OWNER_PAGES = schema(contract=TEXT, run_ts=TIMESTAMP, page_no=INT, body=TEXT)
HOLDING = schema(
    owner_address=TEXT,
    collection_name=TEXT,
    opensea_slug=TEXT,
    opensea_floor_price=TEXT,
    external_url=TEXT,
    twitter_username=TEXT,
    discord_url=TEXT,
    contract=TEXT,
    total_balance=DOUBLE,
    num_distinct_tokens_owned=DOUBLE,
    is_spam=BOOLEAN,
    display_nft=TEXT,
    image=TEXT,
    data_created_at=TIMESTAMP,
)
BLACKLIST = schema(participant=TEXT, written_date=DATE)
USAGE_LEDGER = schema(address=TEXT, owner=TEXT, usage=LONG)

INPUT_TABLES = {
    "trades": TRADES,
    "trade_responses": TRADE_RESPONSES,
    "holding_pages": HOLDING_PAGES,
    "owner_pages": OWNER_PAGES,
    "holding_history": schema(HOLDING, side=TEXT),
    "tracked_contracts": schema(contract=TEXT),
    "blacklist": BLACKLIST,
    "usage_ledger": USAGE_LEDGER,
    "date_ranges": schema(range_id=LONG, start_date=DATE, end_date=DATE),
}

WASH_PAIRS = schema(
    start_date=DATE,
    end_date=DATE,
    nft_contract_address=TEXT,
    token_id=TEXT,
    participant1=TEXT,
    participant2=TEXT,
    trade_count=LONG,
)
WHALES = schema(
    date=TIMESTAMP,
    address=TEXT,
    total_bought_amount=DOUBLE,
    total_sold_amount=DOUBLE,
    sold_rank=LONG,
    bought_rank=LONG,
)
HOLDINGS = schema(HOLDING, contract_address=TEXT, floor_price=DOUBLE)
# A holding's source position, plus a map of undeclared field names to their JSON values.
HOLDING_EXTRAS = schema(page_no=INT, element_no=INT, undeclared=MapType(TEXT, TEXT))
CONTRACT_OWNERS = schema(owner_address=TEXT, contract=TEXT, data_created_at=TEXT)

CONTRACT = "nft_contract_address"
TOKEN_KEYS = (CONTRACT, "token_id")
