"""Schemas, keys, defaults and storage layout of the tables shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(38,0)"
PRICE_TYPE = "decimal(18,8)"

HASH_BYTES = 32
ADDRESS_BYTES = 20
MAX_LABEL_LENGTH = 255
FLOW_SOURCE_MAX_LENGTH = 100

# Flow source values that the jobs assign or match on. The column itself is free text.
AGGREGATOR = "Aggregator"
CONTRACT = "Contract"
EOA = "EOA"
OTHER = "Other"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression for an omitted column, not for nulls."""

    name: str
    type: str
    required: bool = False
    default: str = "NULL"
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``day_of`` names the timestamp column whose UTC date partitions the table. Tables without one
    may set ``bucket_by`` to hash-partition on key columns. ``sort_by`` sorts rows within files; a
    leading minus means descending. ``bloom_filters`` speeds up lookups on additional columns.
    ``verify_key`` makes each write check key uniqueness before committing.

    ``keys_move`` means a key can move between date partitions, as when a transaction is re-mined,
    so key lookups search all partitions. ``scattered_updates`` means small updates would touch
    most partitions, so they are buffered until enough accumulate to justify a rewrite.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    day_of: str | None = None
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    verify_key: bool = False
    keys_move: bool = False
    scattered_updates: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CREATED_AT = Field("created_at", "timestamp", default="current_timestamp()")
UPDATED_AT = Field("updated_at", "timestamp", default="current_timestamp()")
FETCHED_AT = Field("fetched_at", "timestamp", required=True)

LOG_KEY = ("tx_hash", "log_index")

RAW_SWAPS = TableSpec(
    "raw_swaps",
    (
        Field("block_time", "timestamp", required=True),
        Field("block_number", "bigint", required=True),
        Field("tx_hash", "binary", required=True),
        Field("log_index", "int", required=True),
        Field("pool_address", "binary", required=True),
        Field("token0", "binary", required=True),
        Field("token1", "binary", required=True),
        Field("amount0", AMOUNT_TYPE, required=True),
        Field("amount1", AMOUNT_TYPE, required=True),
        Field("sender", "binary", required=True),
        Field("origin", "binary"),
        CREATED_AT,
    ),
    key=LOG_KEY,
    day_of="block_time",
    sort_by=("pool_address", "block_time"),
    bloom_filters=("sender",),
    keys_move=True,
)

TX_GAS = TableSpec(
    "tx_gas",
    (
        Field("tx_hash", "binary", required=True),
        Field("gas_used", "bigint", required=True),
        Field("gas_price", "bigint"),
        CREATED_AT,
    ),
    key=("tx_hash",),
)

ADDRESS_LABELS = TableSpec(
    "address_labels",
    (
        Field("address", "binary", required=True),
        Field("label", "string", max_length=MAX_LABEL_LENGTH),
        Field(
            "flow_source",
            "string",
            default=f"'{OTHER}'",
            max_length=FLOW_SOURCE_MAX_LENGTH,
        ),
        Field("is_contract", "boolean", default="false"),
        CREATED_AT,
        UPDATED_AT,
    ),
    key=("address",),
    bucket_by=("address",),
    scattered_updates=True,
)

TOKEN_PRICES = TableSpec(
    "token_prices",
    (
        Field("price_date", "date", required=True),
        Field("token_address", "binary", required=True),
        Field("price_usd", PRICE_TYPE),
        CREATED_AT,
    ),
    key=("price_date", "token_address"),
    sort_by=("-price_date", "token_address"),
    verify_key=True,
)

SWAP_FACTS = TableSpec(
    "swap_facts",
    (
        Field("block_time", "timestamp", required=True),
        Field("tx_hash", "binary", required=True),
        Field("log_index", "int", required=True),
        Field("pool_address", "binary", required=True),
        Field("token0", "binary", required=True),
        Field("token1", "binary", required=True),
        Field("amount0", AMOUNT_TYPE, required=True),
        Field("amount1", AMOUNT_TYPE, required=True),
        Field("price0_usd", PRICE_TYPE, default="0"),
        Field("price1_usd", PRICE_TYPE, default="0"),
        Field("trader", "binary", required=True),
        Field("is_contract", "boolean", default="false"),
        Field(
            "flow_source",
            "string",
            default=f"'{OTHER}'",
            max_length=FLOW_SOURCE_MAX_LENGTH,
        ),
        Field("hop_index", "int", default="1"),
        Field("gas_used", "bigint"),
        CREATED_AT,
    ),
    key=LOG_KEY,
    day_of="block_time",
    sort_by=("pool_address", "trader", "block_time"),
    verify_key=True,
    keys_move=True,
)

# The 15 columns of every export, in the order that consumers expect.
FACT_COLUMNS = [name for name in SWAP_FACTS.columns if name != CREATED_AT.name]

POOLS = TableSpec(
    "pools",
    (
        Field("pool_address", "binary", required=True),
        Field("token0", "binary", required=True),
        Field("token1", "binary", required=True),
        Field("fee_bps", "int"),
        Field("hooks", "binary"),
        Field("is_target", "boolean", required=True),
    ),
    key=("pool_address",),
)

TOKENS = TableSpec(
    "tokens",
    (
        Field("address", "binary", required=True),
        Field("symbol", "string"),
        Field("name", "string"),
        Field("decimals", "int"),
        Field("base_price_usd", PRICE_TYPE),
    ),
    key=("address",),
)

POOL_EVENTS = TableSpec(
    "pool_events",
    (
        Field("chain_id", "int", required=True),
        Field("contract", "binary", required=True),
        Field("event_name", "string", required=True),
        Field("block_time", "timestamp", required=True),
        Field("block_number", "bigint", required=True),
        Field("tx_hash", "binary", required=True),
        Field("log_index", "int", required=True),
        Field("pool_address", "binary"),
        Field("origin", "binary"),
        Field("params", "string"),
    ),
)

_LOOKUP_FIELDS = (
    Field("tx_hash", "binary", required=True),
    Field("body", "string"),
    FETCHED_AT,
)

RECEIPTS = TableSpec("receipts", _LOOKUP_FIELDS)

TXS = TableSpec("txs", _LOOKUP_FIELDS)

ACCOUNT_CODE = TableSpec(
    "account_code",
    (Field("address", "binary", required=True), Field("code", "binary"), FETCHED_AT),
)

LABELS_CSV = TableSpec(
    "labels_csv",
    (Field("line_id", "bigint", required=True), Field("line", "string", required=True)),
    key=("line_id",),
)

SWAPS_JSON = TableSpec(
    "swaps_json",
    (
        Field("response_id", "bigint", required=True),
        Field("body", "string"),
        FETCHED_AT,
    ),
    key=("response_id",),
)


def _swap_fields(*names: str) -> tuple[Field, ...]:
    return tuple(field for field in RAW_SWAPS.fields if field.name in names)


REORG_LOGS = TableSpec(
    "reorg_logs",
    (
        Field("delivery_id", "bigint", required=True),
        Field("block_hash", "binary", required=True),
        Field("removed", "boolean", required=True),
        *(field for field in RAW_SWAPS.fields if field != CREATED_AT),
    ),
    key=("delivery_id",),
)

LIQUIDITY_CHANGES = TableSpec(
    "liquidity_changes",
    (
        *_swap_fields("block_time", "block_number", *LOG_KEY, "pool_address"),
        Field("provider", "binary", required=True),
        Field("tick_lower", "int", required=True),
        Field("tick_upper", "int", required=True),
        Field("liquidity_delta", AMOUNT_TYPE, required=True),
        Field("tick", "int", required=True),
    ),
)

SWAP_STATES = TableSpec(
    "swap_states",
    (
        *_swap_fields(
            "block_time", "block_number", *LOG_KEY, "pool_address", "amount0", "amount1"
        ),
        Field("tick", "int", required=True),
        Field("fee_ppm", "int"),
        Field("active_liquidity", AMOUNT_TYPE),
    ),
    key=LOG_KEY,
)
