"""Small source datasets for tests. All data is synthetic, and some of it is intentionally malformed."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.models.rules import ORDER_STATUSES, PAYMENT_TYPES
from martwright.sources.tables import MONEY, TABLES, TEXT, TIME
from martwright.storefront.export import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    TRANSLATION_FIELDS,
)
from martwright.storefront.records import HEADERS, column_types

ARROW_TYPES = {
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
    "date": pa.date32(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}
STRING_PARSERS = {
    TIME: datetime.fromisoformat,
    "date": date.fromisoformat,
    MONEY: Decimal,
}
TABLE_SCHEMAS = {
    **{
        f"src_{name}": {**table.stamped_columns, "committed_at": TIME}
        for name, table in TABLES.items()
    },
    "export_orders": dict.fromkeys(ORDER_FIELDS, TEXT),
    "export_customers": dict.fromkeys(CUSTOMER_FIELDS, TEXT),
    "export_category_translation": dict.fromkeys(TRANSLATION_FIELDS, TEXT),
    "export_records": {"record_id": "bigint", "dataset": TEXT, "record": TEXT},
    "user_region": {"email": TEXT, "state": TEXT},
}

at = datetime.fromisoformat


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class SyntheticDataset:
    def __init__(self):
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, *values: object, **others: object) -> None:
        """Append a row from positional values in schema order and keyword values by column name.

        Omitted columns are null. Timestamps, dates and decimals may be passed as strings.
        """
        schema = TABLE_SCHEMAS[table]
        row = dict(zip(schema, values)) | others
        for name, value in row.items():
            if isinstance(value, str) and schema[name] in STRING_PARSERS:
                row[name] = STRING_PARSERS[schema[name]](value)
        self.tables[table].append(row)

    def version(
        self, name: str, timestamp: datetime | str, *values: object, **others: object
    ) -> None:
        """Append a row version to a change feed. Creation, update and commit times default to `timestamp`."""
        self.add(
            f"src_{name}",
            *values,
            **dict.fromkeys(("created_at", "updated_at", "committed_at"), timestamp)
            | others,
        )

    def sale(
        self,
        order_id: str,
        customer: str,
        timestamp: str,
        price: str = "10.00",
        **overrides: object,
    ) -> None:
        """Add a fully paid, single-item order, approved by default."""
        defaults = {"order_status": "approved", "purchased_at": timestamp}
        self.version(
            "orders",
            timestamp,
            order_id,
            f"for {order_id}",
            customer,
            **defaults | overrides,
        )
        self.version(
            "order_items",
            timestamp,
            order_id,
            1,
            "kettle",
            "shop",
            timestamp,
            price,
            "0.00",
        )
        self.version("order_payments", timestamp, order_id, 1, "boleto", 1, price)

    def write(self, data_dir: Path) -> str:
        for table in TABLE_SCHEMAS:
            write_table(data_dir / f"{table}.parquet", table, self.tables[table])
        return str(data_dir)


def make_valid_dataset() -> SyntheticDataset:
    """Build a dataset that passes every data test: two customers, one seller and two orders in January 2017."""
    dataset = SyntheticDataset()
    dataset.version("category_translation", "2017-01-01", "cozinha", "kitchen")
    dataset.version("products", "2017-01-01", "kettle", "cozinha")
    dataset.version("sellers", "2017-01-01", "shop", "01001", "vila nova", "sp")
    for customer in ("ana", "bo"):
        dataset.version(
            "customers",
            "2017-01-01",
            customer,
            "01001",
            "vila nova",
            "SP",
            "2017-01-01",
        )
    dataset.sale("o1", "ana", "2017-01-10", "10.00")
    dataset.sale("o2", "bo", "2017-01-20", "25.50")
    dataset.version("order_reviews", "2017-01-25", "r1", "o1", sent_at="2017-01-25")
    return dataset


# Job cutoff timestamps, times that fall in daylight saving gaps, and dates at or beyond the calendar bounds.
BOUNDARY_TIMESTAMPS = [
    at(day)
    for day in (
        "2017-09-01",
        "2018-01-01",
        "2018-06-01",
        "2018-08-01",
        "2018-09-01",
        "2019-01-01",
    )
]
EDGE_CASE_TIMESTAMPS = list(
    map(
        at,
        [
            "2017-10-15T00:30",
            "2018-11-04",
            "2016-01-01",
            "2020-01-01",
            "1890-05-05",
            "2150-03-01",
        ],
    )
)
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0.000001, -0.000001, 0.25, -2, -60, -602, -603, 600)
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t",
    " são  joão ",
    "RIVA D'ÁGUA-sol 2a",
    'a,"b"',
    "x\r\ny\n",
    "\r",
    "back\\",
    "#1",
    "NULL",
    "😀é😀a",
]
STATES = ["SP", "SP", "SP", "sp", "RJ", "mg", " SP", "", "all"]
PRICES = ["0.00", "0.01", "-3.50", "10.00", "10.00", "19.99", "9999999999.99"]
MALFORMED_VALUES = {
    TIME: [
        "2018-02-30 10:00:00",
        "2018-01-01",
        "2018-01-01 24:00:00",
        "2018-01-01 10:00:60",
        "2018-01-01T10:00:00",
        " ",
    ],
    "int": ["+1", "1.0", "1234567890", " 1", "01", "-0", "١"],
    MONEY: ["1.234", ".5", "5.", "1e3", "12,5", "12345678901", "-0.5"],
    TEXT: EDGE_CASE_STRINGS,
}


class _RandomValueGenerator(Random):
    def maybe(self, value: object, blank: float = 0.08) -> object:
        return None if self.random() < blank else value

    def pick(self, values: list) -> object:
        return self.maybe(self.choice(values))

    def some(self, prefix: str, count: int) -> str:
        """Return an ID numbered from 0 to `count` + 1, skewed so that about a third of the draws are ID 0."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + 2)}"

    def time(self, odd: float = 0.1) -> datetime:
        if self.random() < 0.3:
            return self.choice(
                EDGE_CASE_TIMESTAMPS if self.random() < odd * 3 else BOUNDARY_TIMESTAMPS
            ) + self.choice(TIME_OFFSETS)
        return at("2016-10-01") + timedelta(
            days=self.randrange(800), seconds=self.randrange(86_400)
        )

    def after(self, timestamp: datetime) -> datetime | None:
        """Return `timestamp` plus a random, usually positive offset, or None.

        Offsets are multiples of 36 seconds so that durations often produce rounding ties.
        """
        return self.maybe(
            timestamp + timedelta(seconds=36 * self.randrange(-3_000, 60_000)),
            blank=0.2,
        )


def _add_source_records(dataset: SyntheticDataset, rng: _RandomValueGenerator) -> None:
    def add_versions(
        name: str, key: tuple, make_values, count: int | None = None
    ) -> None:
        timestamps = sorted(
            {rng.time(odd=0) for _ in range(count or rng.randint(1, 3))}
        )
        for timestamp in timestamps:
            delay = timedelta(seconds=rng.choice([0, 1, 1, 1, 3, 600, 601, 4e6, -5]))
            row = make_values()
            for _ in range(rng.choice([1] * 8 + [2, 5])):
                dataset.version(
                    name,
                    timestamp,
                    *key,
                    *row,
                    created_at=timestamps[0],
                    committed_at=timestamp + delay,
                )

    def make_address() -> tuple:
        return (
            rng.pick(["01001", "01001", "00020", ""]),
            rng.pick(EDGE_CASE_STRINGS),
            rng.pick(STATES),
        )

    def make_order() -> tuple:
        purchased_at = rng.time()
        status = rng.pick([*ORDER_STATUSES, *["delivered"] * 14, "Canceled"])
        stage_times = (rng.after(purchased_at) for _ in range(3))
        estimated_delivery = rng.maybe(
            purchased_at.date() + timedelta(days=rng.randrange(30))
        )
        return (
            "c",
            rng.maybe(rng.some("u", 80)),
            status,
            rng.maybe(purchased_at),
            *stage_times,
            estimated_delivery,
        )

    def make_item() -> tuple:
        ids = rng.maybe(rng.some("p", 25)), rng.maybe(rng.some("s", 20))
        return *ids, rng.maybe(rng.time()), rng.pick(PRICES), rng.pick(PRICES[:-1])

    def make_review() -> tuple:
        sent_at = rng.time()
        score = rng.pick([0, 1, 2, 3, 4, 5, 5, 6, None])
        return (
            score,
            rng.pick(EDGE_CASE_STRINGS),
            rng.pick(EDGE_CASE_STRINGS),
            rng.maybe(sent_at),
            rng.after(sent_at),
        )

    def make_payment() -> tuple:
        return (
            rng.pick([*PAYMENT_TYPES, "Voucher", ""]),
            rng.pick([-1, 0, 1, 24, 25]),
            rng.pick(PRICES),
        )

    def make_product() -> tuple:
        return rng.maybe(rng.some("k", 14)), *(
            rng.pick([0, -2, 30, 70_000, 2**31 - 1]) for _ in range(7)
        )

    for n in range(12):
        english_names = [f"kind {n}", f"kind {n}", "k13", "Zeta"]
        add_versions(
            "category_translation",
            (f"k{n}",),
            lambda names=english_names: (rng.pick(names),),
        )
    for n in range(80):
        add_versions(
            "customers",
            (f"u{n}",),
            lambda: (*make_address(), rng.maybe(rng.time())),
            count=60 if n == 0 else None,
        )
    for n in range(20):
        add_versions("sellers", (f"s{n}",), make_address)
    for n in range(25):
        add_versions("products", (f"p{n}",), make_product)
    for n in range(700):
        add_versions("orders", (f"o{n}",), make_order)
    for n in range(900):
        add_versions("order_items", (rng.some("o", 700), n - 5), make_item)
        add_versions("order_payments", (rng.some("o", 700), n), make_payment)
    for key in sorted({(rng.some("r", 600), rng.some("o", 700)) for _ in range(900)}):
        add_versions("order_reviews", key, make_review)


def _add_export_records(dataset: SyntheticDataset, rng: _RandomValueGenerator) -> None:
    def serialize_or_corrupt(dtype: str, value: object) -> str | None:
        if rng.random() < 0.08:
            return rng.choice(MALFORMED_VALUES[dtype])
        return value and (f"{value:%Y-%m-%d %H:%M:%S}" if dtype == TIME else str(value))

    def make_csv_field(name: str, dtype: str) -> str:
        id_specs = {
            "order_id": ("e", 150),
            "review_id": ("v", 40),
            "product_id": ("p", 60),
            "seller_id": ("s", 60),
        }
        samples = {
            TIME: rng.time(),
            "int": rng.randint(1, 5),
            MONEY: rng.choice(PRICES),
            TEXT: rng.choice(EDGE_CASE_STRINGS),
        }
        text = (
            serialize_or_corrupt(
                dtype,
                rng.maybe(
                    rng.some(*id_specs[name]) if name in id_specs else samples[dtype]
                ),
            )
            or ""
        )
        must_quote = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < (0.97 if must_quote else 0.1)
            else text
        )

    for n in range(150):
        purchased_at = rng.time(odd=0.03)
        timestamps = [
            serialize_or_corrupt(TIME, ts)
            for ts in (
                rng.maybe(purchased_at),
                *(rng.after(purchased_at) for _ in range(4)),
            )
        ]
        order = (
            f"e{n}",
            rng.maybe(rng.some("c", 150)),
            rng.pick(ORDER_STATUSES),
            *timestamps,
        )
        address = (
            rng.pick(["1001", "01001", "01001", "12345678", ""]),
            rng.pick(["vila"] * 5 + EDGE_CASE_STRINGS[:1]),
            "SP",
        )
        customer = f"c{n}", rng.maybe(rng.some("u", 25)), *address
        for _ in range(rng.choice([1] * 8 + [3])):
            dataset.add("export_orders", *order)
            dataset.add("export_customers", *customer)

    records = [
        ("notes", "a,b"),
        ("order_reviews", 'long,e1,5,,"' + 'so ""good"",\n' * 20_000 + '",,'),
    ]
    for table, header in HEADERS.items():
        records += [(table, header), (table, ""), (table, header)]
        for _ in range(120):
            record = ",".join(
                make_csv_field(name, dtype)
                for name, dtype in column_types(table).items()
            )
            malformed_records = [record[:-9], record + ",", record + '"', record + "\n"]
            records.append((table, rng.choice([record] * 15 + malformed_records)))
    for record_id, record in enumerate(records):
        dataset.add("export_records", record_id, *record)


def make_edge_case_dataset(seed: int = 1) -> SyntheticDataset:
    """Build a dataset with nulls, duplicates, ties, hot keys and boundary values. Only keys are guaranteed valid."""
    dataset = SyntheticDataset()
    rng = _RandomValueGenerator(seed)
    _add_source_records(dataset, rng)
    _add_export_records(dataset, rng)
    for _ in range(15):
        dataset.add(
            "user_region",
            rng.pick(["a@x.invalid", "A@X.invalid", "b@x.invalid"]),
            rng.pick(STATES),
        )
    for rows in dataset.tables.values():
        rng.shuffle(rows)
    for name, english_name in [*zip(EDGE_CASE_STRINGS, [None, *EDGE_CASE_STRINGS])] * 2:
        dataset.add("export_category_translation", name, english_name)
    return dataset
