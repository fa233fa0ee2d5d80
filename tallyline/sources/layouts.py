"""Positional schemas for the exports."""

from dataclasses import dataclass

from tallyline.functions.amounts import AMOUNT_TYPE
from tallyline.functions.dates import TIME_BOUNDS

LINE_SCHEMA = "line_no bigint, file_name string, received_at timestamp_ntz, line string"

# Sort key that orders lines by arrival.
ARRIVAL_ORDER = ("received_at", "line_no")


@dataclass(frozen=True)
class Field:
    """A field in a comma-separated line: a string, or an integer of type ``sql_type``."""

    name: str
    sql_type: str = "string"
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Layout:
    """An export's text file prefix, line table name and schema.

    ``checked`` lists the numeric fields that at least one published report requires to be valid.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    checked: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        """The number of fields in a well-formed line."""
        return len(self.fields)

    def position(self, name: str) -> int:
        """Return the zero-based index of the named field."""
        for position, field in enumerate(self.fields):
            if field.name == name:
                return position
        raise ValueError(f"{self.name} have no field {name!r}")


TRANSACTIONS = Layout(
    name="transactions",
    table="transaction_lines",
    fields=(
        Field("hash"),
        Field("nonce", "bigint"),
        Field("block_hash"),
        Field("block_number", "bigint"),
        Field("transaction_index", "bigint"),
        Field("from_address"),
        Field("to_address"),
        Field("value", AMOUNT_TYPE),
        Field("gas", "bigint"),
        Field("gas_price", AMOUNT_TYPE),
        Field("input"),
        Field("block_timestamp", "bigint", TIME_BOUNDS),
        Field("max_fee_per_gas"),
        Field("max_priority_fee_per_gas"),
        Field("transaction_type"),
    ),
    checked=("value", "gas", "gas_price", "block_timestamp"),
)

BLOCKS = Layout(
    name="blocks",
    table="block_lines",
    fields=(
        Field("number", "bigint"),
        Field("hash"),
        Field("parent_hash"),
        Field("nonce"),
        Field("sha3_uncles"),
        Field("logs_bloom"),
        Field("transactions_root"),
        Field("state_root"),
        Field("receipts_root"),
        Field("miner"),
        Field("difficulty", AMOUNT_TYPE),
        Field("total_difficulty", AMOUNT_TYPE),
        Field("size", "bigint"),
        Field("extra_data"),
        Field("gas_limit", "bigint"),
        Field("gas_used", "bigint"),
        Field("timestamp", "bigint", TIME_BOUNDS),
        Field("transaction_count", "bigint"),
        Field("base_fee_per_gas"),
    ),
    checked=("size",),
)

CONTRACTS = Layout(
    name="contracts",
    table="contract_lines",
    fields=(
        Field("address"),
        Field("bytecode"),
        Field("function_sighashes"),
        Field("is_token"),
        Field("is_collectible"),
        Field("block_number", "bigint"),
    ),
)

SCAMS = Layout(
    name="scams",
    table="scam_lines",
    fields=(
        Field("id", "bigint"),
        Field("name"),
        Field("url"),
        Field("coin"),
        Field("category"),
        Field("subcategory"),
        Field("address"),
        Field("status"),
    ),
    checked=("id",),
)

RECEIPTS = Layout(
    name="receipts",
    table="receipt_lines",
    fields=(
        Field("hash"),
        Field("block_hash"),
        Field("gas_used", "bigint"),
        Field("status", "bigint"),
        Field("contract_address"),
    ),
    checked=("gas_used", "status"),
)

# Source exports for the published reports.
EXPORTS = (TRANSACTIONS, BLOCKS, CONTRACTS, SCAMS)

# Expected digit counts for the two large hex fields of a block.
BULKY_FIELDS = {"sha3_uncles": 64, "logs_bloom": 512}
