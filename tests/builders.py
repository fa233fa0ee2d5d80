"""Builders for small test ledgers. All lines, addresses and malformed records are synthetic."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.sources.layouts import (
    BLOCKS,
    CONTRACTS,
    RECEIPTS,
    SCAMS,
    TRANSACTIONS,
    Layout,
)

AUGUST_2017 = 1_501_545_600
DAY_SECONDS = 86_400

_LINE_TABLE_SCHEMA = pa.schema(
    [
        ("line_no", pa.int64()),
        ("file_name", pa.string()),
        ("received_at", pa.timestamp("us")),
        ("line", pa.string()),
    ]
)
_OWNER_TABLE_SCHEMA = pa.schema(
    {"entry_no": pa.int64(), "address": pa.string(), "owner": pa.string()}
)
_METHODS = {
    "0xa9059cbb": "transfer(address,uint256)",
    "0x0000FEED": "transfer(address,uint256)",
    None: "transfer(address,uint256)",
    "0x095ea7b3": "approve(address,uint256)",
}


@dataclass(frozen=True)
class Line:
    """A raw line with its arrival time (in epoch seconds) and source file name."""

    text: str | None
    arrived: float = AUGUST_2017
    file: str = "delivery.csv"


Lines = Sequence[Line | str | None]


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def header(layout: Layout) -> str:
    return ",".join(field.name for field in layout.fields)


def transaction(**fields: object) -> str:
    defaults = {
        "hash": "0xt",
        "block_hash": "0xb",
        "from_address": "0xfrom",
        "to_address": "0xto",
    }
    return _line(
        TRANSACTIONS,
        defaults | {"input": "0x", "block_timestamp": AUGUST_2017} | fields,
    )


def block(**fields: object) -> str:
    defaults = {
        "hash": "0xb",
        "sha3_uncles": "0x" + "1" * 64,
        "logs_bloom": "0x" + "0" * 512,
    }
    return _line(
        BLOCKS, defaults | {"miner": "0xminer", "timestamp": AUGUST_2017} | fields
    )


def contract(address: str, **fields: object) -> str:
    return _line(CONTRACTS, {"address": address, "bytecode": "0x60"} | fields)


def scam(address: str, **fields: object) -> str:
    return _line(
        SCAMS, {"address": address, "category": "Phishing", "status": "Active"} | fields
    )


def receipt(transaction_hash: str, **fields: object) -> str:
    return _line(RECEIPTS, {"hash": transaction_hash, "block_hash": "0xb"} | fields)


def encode_token_call(recipient: int, amount: int, method: str = "0xa9059cbb") -> str:
    """ABI-encode the calldata for a method that takes an address and an amount."""
    return f"{method}{recipient:064x}{amount:064x}"


def line_rows(lines: Lines, first_line_no: int = 1) -> pa.Table:
    """Build a line table from ``lines`` with sequential line numbers."""
    records = [line if isinstance(line, Line) else Line(line) for line in lines]
    columns = [
        range(first_line_no, first_line_no + len(lines)),
        [line.file for line in records],
        [at(line.arrived) for line in records],
        [line.text for line in records],
    ]
    return pa.table(columns, schema=_LINE_TABLE_SCHEMA)


def write_ledger(
    folder: Path,
    watched: Sequence[str | None] = (),
    owners: Sequence[tuple[str | None, str | None]] = (),
    **exports: Lines,
) -> str:
    """Write all ledger tables to ``folder``. Omitted exports are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for layout in (TRANSACTIONS, BLOCKS, CONTRACTS, SCAMS, RECEIPTS):
        pq.write_table(
            line_rows(exports.get(layout.name, [])), folder / f"{layout.table}.parquet"
        )
    addresses = pa.table({"address": pa.array(watched, pa.string())})
    pq.write_table(addresses, folder / "watched_addresses.parquet")
    entries = [
        dict(zip(_OWNER_TABLE_SCHEMA.names, (n, *entry)))
        for n, entry in enumerate(owners)
    ]
    pq.write_table(
        pa.Table.from_pylist(entries, _OWNER_TABLE_SCHEMA),
        folder / "address_owners.parquet",
    )
    methods = pa.table({"method": list(_METHODS), "signature": list(_METHODS.values())})
    pq.write_table(methods, folder / "method_signatures.parquet")
    return str(folder)


def write_odd_ledger(folder: Path, seed: int = 0) -> str:
    """Write a ledger with skewed keys, ties, boundary timestamps and malformed data."""
    builder = _EdgeCaseLedgerBuilder(random.Random(seed))
    transactions = [builder.transaction() for _ in range(1_500)]
    return write_ledger(
        folder,
        watched=[
            None,
            "0xhot",
            "0xhot",
            "0xnowhere",
            *builder.strange,
            *builder.plain[:4],
        ],
        transactions=builder.delivered(
            TRANSACTIONS, transactions + builder.deposits() + builder.creations()
        ),
        blocks=builder.delivered(BLOCKS, [builder.block() for _ in range(300)]),
        contracts=builder.delivered(CONTRACTS, [builder.contract() for _ in range(60)]),
        scams=builder.delivered(SCAMS, [builder.scam() for _ in range(120)]),
        receipts=builder.delivered(
            RECEIPTS, [builder.receipt(transactions) for _ in range(2_000)]
        ),
        owners=[builder.owner() for _ in range(80)],
    )


class _EdgeCaseLedgerBuilder:
    plain = [f"0x{number:03x}" for number in range(60)]
    strange = [
        "",
        " 0x001",
        "0X002\t",
        "0x00A",
        'q"uo\\te',
        "a/b=c%",
        "É😀",
        "Ａ",
        "address",
    ]
    strange += ["a\0b", "a\0c"]
    files = ["a.csv", "b.csv", "c d.csv", "", "ü/x=1.csv", "_e.csv", "2018"]

    def __init__(self, rng: random.Random):
        self.rng = rng

    def transaction(self) -> str:
        pick = self.rng.choice
        return transaction(
            hash=pick(
                ["0xcopied", "", "hash"] + [f"0x{self.rng.getrandbits(11):x}"] * 9
            ),
            nonce=self.number(self.rng.randrange(-2, 40)),
            block_hash=pick(
                ["0xb7", self.block_hash(self.rng.randrange(130)), self.block_hash(9)]
            ),
            block_number=self.number(self.rng.randrange(100)),
            transaction_index=self.number(self.rng.randrange(5)),
            from_address=self.address(),
            to_address=self.address(),
            value=self.number(
                pick([0, 5, 5, 7, -3, 10**34 + 1, self.rng.getrandbits(80)])
            ),
            gas=self.number(pick([21_000, 0, -1, self.rng.randrange(10**6)])),
            gas_price=self.number(
                pick([10, 10, 100, 101, 0, -4, self.rng.getrandbits(70)])
            ),
            input=self.call_input(),
            block_timestamp=self.number(self.time()),
        )

    def call_input(self) -> str:
        pick = self.rng.choice
        calldata = encode_token_call(
            recipient=pick([0, 1, 2, 2**160 - 1, 2**160]),
            amount=pick(
                [0, 5, 10**36 + 1, 10**38, 2**256 - 1, self.rng.getrandbits(70)]
            ),
            method=pick(["0xa9059cbb"] * 3 + ["0x095ea7b3"]),
        )
        edge_cases = [
            "0x",
            "",
            "0xa9059cbb00",
            "0xA9059CBB",
            "0xa9059cb",
            "0x12345678é",
        ]
        return pick([*edge_cases, calldata, calldata, calldata[:-1] + "g"])

    def deposits(self) -> list[str]:
        pick = self.rng.choice
        transfers = [(self.address(), f"0xdeposit{pick(range(30))}") for _ in range(40)]
        transfers += [
            (f"0xdeposit{n % 30}", pick(["0xhot", "0x007", "0xbank"]))
            for n in range(40)
        ]
        return [
            transaction(
                hash=n,
                from_address=payer,
                to_address=payee,
                block_timestamp=self.time(),
            )
            for n, (payer, payee) in enumerate(transfers)
        ]

    def receipt(self, transactions: list[str]) -> str:
        pick = self.rng.choice
        transaction_hash, _, block_hash, *_ = pick(transactions).split(",")
        return receipt(
            transaction_hash,
            block_hash=pick([block_hash] * 9 + ["0xelsewhere"]),
            gas_used=self.number(pick([0, 21_000, -2, 10**9])),
            status=self.number(pick([1, 1, 1, 0, 0, 2])),
            contract_address=pick(["", "", "0xnew", " "]),
        )

    def owner(self) -> tuple[str | None, str | None]:
        pick = self.rng.choice
        return pick([None, *[self.address()] * 9]), pick(
            [None, "", "Börse", "pool", "Pool"]
        )

    def creations(self) -> list[str]:
        return [
            transaction(
                from_address=self.address(),
                to_address="",
                input=code,
                block_number=number,
            )
            for number in range(140)
            for code in self.rng.choices(["0x60", "0x6a"], k=number % 3)
        ]

    def block(self) -> str:
        pick = self.rng.choice
        number = pick(
            [self.rng.randrange(-3, 120)] * 9 + [10**12 + self.rng.randrange(6)]
        )
        return block(
            number=self.number(number),
            hash=self.block_hash(number),
            parent_hash=self.block_hash(number - pick([1] * 19 + [2])),
            sha3_uncles=pick(["0x" + "1" * 64, "", "😀é"]),
            miner=pick(["0xpool"] * 4 + [self.address(), ""]),
            total_difficulty=self.number(10**30),
            size=self.number(pick([500, 500, -20, 0])),
            gas_limit=self.number(pick([0, 100])),
            gas_used=self.number(pick([0, 60])),
            timestamp=self.number(self.time()),
            transaction_count=self.number(self.rng.randrange(-1, 5)),
        )

    def contract(self) -> str:
        pick = self.rng.choice
        return contract(
            self.address(),
            bytecode=pick(["", "0x", "0x60", "0x60", "0x6A", "0x6a", "0xé"]),
            function_sighashes=pick(
                [
                    "",
                    "none",
                    "0xa9059cbb;0x12345678",
                    "0xA9059CBB",
                    '"a,b"',
                    '"a,b,c"',
                    '"a,"b"',
                ]
            ),
            is_token=pick(["True", "False", "true", ""]),
            is_collectible=pick(["True", "False", ""]),
            block_number=self.number(pick([7, self.rng.randrange(140)])),
        )

    def scam(self) -> str:
        pick = self.rng.choice
        index = self.rng.randrange(12)
        return scam(
            (
                pick(["0xhot", "0xHOT", "", " 0x001"])
                if index < 4
                else pick(self.plain[index:][:2])
            ),
            id=self.number(index * 7 - 7),
            name=pick(["", "wället"]),
            category=pick(
                ["Scamming", "Phishing", "Fake ICO", "phishing", "Phishing ", ""]
            ),
            status=pick(["Active", "Active", "Offline", ""]),
        )

    def delivered(self, layout: Layout, lines: list[str]) -> list[Line]:
        malformed = [None, "", " ", lines[0][:9], lines[1] + ",", lines[2] + lines[3]]
        empty_fields = "," * (layout.width - 1)
        duplicates = self.rng.sample(lines, len(lines) // 10)
        raw_lines = [
            *lines,
            *duplicates,
            *malformed,
            empty_fields,
            header(layout),
            header(layout),
        ]
        self.rng.shuffle(raw_lines)
        return [
            Line(
                text,
                self.time() + self.rng.choice([0, 0, 0.5]),
                self.rng.choice(self.files),
            )
            for text in raw_lines
        ]

    def address(self) -> str:
        return self.rng.choice(["0xhot"] * 35 + self.plain + self.strange)

    def block_hash(self, number: int) -> str:
        return self.rng.choice([f"0xb{number}"] * 30 + [f"0xfork{number}"] * 5 + [""])

    def time(self) -> int:
        # Offset 222 is the DST transition (2:00 to 3:00) in the test time zone.
        day_offset = self.rng.choice(
            [-400, -1, 0, 0, 0, 1, 2, 6, 7, 31, 61, 153, 222, 365]
        )
        return (
            AUGUST_2017
            + day_offset * DAY_SECONDS
            + self.rng.choice([-1, 0, 0, 1, 900, 1_800, 3_601, 9_000])
        )

    def number(self, value: int) -> str:
        padded = [f" {value}\t", f"\x0b{value}\r", f"{value:+}", f"{value:045}"]
        invalid = ["", "1.5", "1e3", "0x10", "1_000", "٣", '"12"', "1\u0085", "- 1"]
        return self.rng.choice([str(value)] * 150 + padded * 3 + invalid)


def _line(layout: Layout, overrides: dict[str, object]) -> str:
    field_values = [
        "" if field.sql_type == "string" else "1" for field in layout.fields
    ]
    for name, value in overrides.items():
        field_values[layout.position(name)] = str(value)
    return ",".join(field_values)
