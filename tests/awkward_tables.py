"""Small synthetic input tables with a high density of edge cases, generated for the tests.

Values are drawn from small pools, so keys collide and timestamps tie or fall on period boundaries.
The receipt partition ranges have a gap and an overlap, and the data is skewed: one conversation
and one device account for a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.sources.tables import SCHEMAS
from tests.support import DATA, END, ERROR

ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}

INT_MAX = 2**31 - 1
DEVICES = [777, 777, 777, 0, 1, 2, 3, 4, 99, None]

RECEIPT_MEMBERS = [
    ("stored_receipts_2013_07_10", date(2013, 7, 15), date(2013, 11, 1)),
    ("stored_receipts_2014_01_06", date(2014, 1, 1), date(2014, 7, 1)),
    ("stored_receipts_2014_07_01", date(2014, 7, 1), date(2015, 1, 22)),
    ("Odd name/with 'signs' = 100% ${x}", date(2015, 1, 1), date(2015, 4, 1)),
    ("stored_receipts_2015_07_12", date(2015, 7, 1), date(2016, 1, 1)),
    ("stored_receipts_2016_01_06", date(2016, 1, 1), date(2016, 6, 20)),
]
UNLISTED_MEMBERS = ["import", "Import", "other_2014_01_06", "Übernahme", ""]
# The name that the receipt view's next member will get.
UNLISTED_MEMBERS += ["stored_receipts_2016_07_12"]

# Deliberately malformed timestamps and message bodies.
BAD_TIMES = (
    "2016-02-30T00:00:00",
    "2016-01-01 00:00:00",
    "2016-01-01T24:00:00",
    "2016-01-01",
)
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "plain text",
    "<Data><Sales></Data>",
    "<Data><Sales/></Data><Data/>",
    "<Data><Sales/></Data>junk",
    "<Data><Sales>a & b</Sales></Data>",
    "<Data><Sales>&nbsp;</Sales></Data>",
    "<Data><Sales a='1' a='2'/></Data>",
    "<Data><Sales>\x01</Sales></Data>",
    "<!DOCTYPE Data [<!ENTITY e '7'>]><Data><Params><D>&e;</D></Params><Sales/></Data>",
    "<data><Params><D>7</D></Params><Sales/></data>",
    "<Error><Code>1</Code></Error>",
    "<Data/>",
]


def write(output_dir: Path, seed: int, size: int = 300) -> str:
    """Write all input tables as Parquet and return the directory. Size 0 gives empty tables."""
    generator = _TestDataGenerator(Random(seed), size)
    for table, columns in ALL_SCHEMAS.items():
        columns = columns.replace("timestamp_ntz", "timestamp").replace(
            "array<string>", "string[]"
        )
        with duckdb.connect() as conn:
            conn.execute(f"CREATE TABLE shape ({columns})")
            schema = conn.table("shape").to_arrow_table().schema
        rows = list(getattr(generator, table)()) if size else []
        generator.random.shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


class _TestDataGenerator:
    def __init__(self, rng: Random, size: int):
        self.random = rng
        self.numbers = range(size)
        self.sale_times = [self.moment() for _ in range(24)] + [
            datetime(2016, 3, 13, 2, 30)
        ]
        self.handles = [f"c{i}" for i in range(size // 2)] + ["C1", "c1 ", ""]

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives, chance: float = 0.15):
        return self.pick(*alternatives) if self.random.random() < chance else default

    def moment(self, years=(2013, 2014, 2015, 2016, 2016)) -> datetime:
        month_start = datetime(self.pick(*years), self.random.randint(1, 12), 1)
        offset = self.pick(
            0, 0, -1e-6, -1, -86400, -86399, 1, self.random.randrange(28 * 86400)
        )
        return month_start + timedelta(seconds=offset)

    def key(self) -> tuple:
        return self.mostly(self.random.randint(1, 8), 1, chance=0.3), self.pick(
            *self.sale_times
        )

    def loose_key(self) -> tuple:
        return tuple(self.mostly(part, None, chance=0.05) for part in self.key())

    def receipt_values(self) -> tuple:
        return (
            self.pick(*DEVICES),
            self.pick(1, 1, 2, 3, 4, -5, None),
            self.pick("card", "CARD", " card", "", "(none)", None),
            self.pick(100, 100, 250, 0, -70, 4 * 10**12, None),
            self.pick(None, "", "two\nlines"),
        )

    def stored_receipts(self):
        rows = {}
        for _ in self.numbers[::2]:
            key = self.key()
            matching = [
                name
                for name, start, end in RECEIPT_MEMBERS
                if start <= key[1].date() < end
            ]
            fallbacks = [name for name, _, _ in RECEIPT_MEMBERS[1:]] + UNLISTED_MEMBERS
            member = self.mostly(
                self.pick(*matching or fallbacks), *fallbacks, chance=0.3
            )
            rows[key, member] = (*key, *self.receipt_values(), member)
        return rows.values()

    def receipt_backup(self):
        for i in self.numbers[:60]:
            sold_at = self.mostly(
                self.pick(*self.sale_times), None, datetime(2015, 7, 1), chance=0.3
            )
            yield i, sold_at, *self.receipt_values()

    def receipt_uploads(self):
        for i in self.numbers:
            delay_days = self.pick(0, 0, -30, 2.5) + 400 * (i == len(self.numbers) - 20)
            received_at = datetime(2016, 6, 1) + timedelta(
                days=i / 8 + delay_days, microseconds=i
            )
            row = (
                i * 1000 - 5000,
                received_at,
                *self.loose_key(),
                *self.receipt_values(),
            )
            yield from [row] * self.mostly(1, 2, 3)

    def receipt_corrections(self):
        for i in self.numbers[::2]:
            key = self.loose_key()
            new_sold_at = self.pick(
                None, None, key[1], self.moment(), self.moment(), self.key()[1]
            )
            operation = self.mostly("update", "delete", "delete", "UPDATE", chance=0.3)
            yield i, self.moment(), operation, *key, new_sold_at, self.pick(None, 1, -2)

    def view_members(self):
        yield from (
            (name, "stored_receipts", start, end)
            for name, start, end in RECEIPT_MEMBERS
        )
        yield "twice_2016_08_01", "twice", date(2016, 8, 1), date(2017, 2, 1)
        yield "other_2014_01_06", "other", date(2014, 1, 1), date(2014, 7, 1)
        yield "stored_receipts_2017_01_06", "other", date(2017, 1, 1), date(2017, 7, 1)
        for i in range(30):
            start = self.moment((2015, 2016)).date()
            end = start + timedelta(days=self.pick(0, 30, 31, 61, 200))
            yield f"m{i}", self.pick("v0", "v1", "v2", "V1", "twice"), start, end

    def view_control(self):
        yield 1, "stored_receipts", 4, date(2016, 6, 19)
        yield 2, "twice", 3, date(2016, 7, 31)
        yield 3, "twice", 1, date(2016, 1, 31)
        yield 4, "twice", 2, date(2016, 1, 15)
        yield 5, "not_yet", 3, date(2016, 8, 1)
        yield 6, "long_overdue", 18, date(1990, 2, 28)
        for i in range(12):
            last_date = self.mostly(self.moment().date(), None)
            yield 10 + i, f"v{i}", self.pick(1, 5, 12, 0, -1, None), last_date

    def split_requests(self):
        targets = [
            ("device_sessions", "created_on"),
            ("device_sessions", "closed_on"),
            ("stored_receipts", "sold_at"),
            ("queue_messages", "enqueued_at"),
            ("app_log", "logged_at"),
            ("app_log", None),
            ("App_log", "logged_at"),
            (None, "sold_at"),
        ]
        for i in self.numbers[::4]:
            start = self.moment((2013, 2014, 2015))
            end = self.mostly(
                self.moment(), start, start.replace(day=1), None, chance=0.3
            )
            width = self.mostly(self.pick(1, 2, 5, 12, 18), 0, -1, None)
            yield i, *self.pick(*targets), width, self.mostly(
                start, None, chance=0.05
            ), end

    def period_requests(self):
        for i in self.numbers:
            yield (
                i,
                self.pick(*DEVICES),
                self.mostly(self.pick(1, 3, 5, 12, 13), 0, -3, None, 1200, INT_MAX),
                self.mostly(
                    self.pick(2014, 2015, 2016), 1752, 1753, 9999, 10000, -INT_MAX, None
                ),
                self.mostly(self.pick(0, 1, 2, 3), -2, 13, INT_MAX, -INT_MAX - 1, None),
            )

    def devices(self):
        for device_id in (777, 1, 2, 3, 4, 2**40):
            firmware = self.pick("1.0", "2.0", "(none)", None)
            depot = self.pick("North", "north", "Süd", "(none)", None)
            yield device_id, "model", firmware, depot, None, self.pick(
                None, date(2016, 3, 12)
            )

    def device_sessions(self):
        for i in self.numbers:
            created_on = self.mostly(self.moment(), None, datetime(2036, 2, 29))
            closed_on = self.mostly(self.moment(), None, datetime(2036, 2, 29))
            stops = self.pick(None, [], ["A", None])
            yield i, created_on, self.pick(*DEVICES), closed_on, 5, Decimal(
                "1.50"
            ), stops, None

    def orders(self):
        prices = (10.005, 0.125, -0.125, 2.675, 1e9, float("nan"), float("inf"), None)
        for i in self.numbers:
            yield i, self.pick(*prices), self.mostly(
                self.moment(range(1995, 1999)), None
            )

    def app_log(self):
        fragments = [
            "lock",
            "Lock",
            " ",
            "\t\r\n",
            "'",
            "'a 1'",
            "42",
            "٤٢",
            " ",
            "😀",
            "a1b",
        ]
        fragments.append("0A1b2c3d-0000-1111-2222-abcdefABCDEF")
        for i in self.numbers:
            text = "".join(self.random.choices(fragments, k=self.random.randrange(4)))
            module = self.pick("listener", "Listener", "(none)", None)
            yield i, self.moment(), module, self.mostly(text, None)

    def dialog_endpoints(self):
        for i, handle in enumerate(["hot", *self.handles]):
            edge_case_parents = (None, handle, "hot", *self.handles[::40])
            retry_of = self.mostly(self.handles[i - 2], *edge_case_parents)
            expires_at = self.pick(None, datetime(2016, 7, 22), self.moment())
            link_type = self.pick("wifi", "radio", None)
            if self.mostly(True, False, chance=0.04):
                yield handle, self.pick(*DEVICES), link_type, self.moment(
                    (2016,)
                ), expires_at, retry_of

    def queue_messages(self):
        clock = datetime(2016, 2, 29, 23, 40)
        seq = -40
        num_messages = 4 * len(self.numbers)
        for i in range(num_messages):
            seq += self.pick(1, 1, 1, 10**12)
            clock += timedelta(
                minutes=self.mostly(self.pick(0, 0, 1, 5), 1440, 10080, chance=0.01)
            )
            if i == num_messages // 10:
                clock = datetime(2016, 3, 13, 1, 50)
            lag = self.mostly(0, 1e-6, 600, 3600, 3600.000001, 20 * 86400)
            in_burst = i % 200 > 190
            handle = self.mostly(
                self.pick(*self.handles), "hot", chance=0 if in_burst else 1 / 3
            )
            fault_rate = 0 if handle == "hot" and i < num_messages * 0.9 else 0.04
            message_type = self.mostly(
                self.mostly(DATA, ERROR, ERROR, "devicemessage"), END, chance=fault_rate
            )
            if in_burst:
                message_type, fault_rate = DATA, 0.8
            body = {END: None, ERROR: self.error_body()}.get(
                message_type, self.data_body(fault_rate)
            )
            yield seq, clock - timedelta(seconds=lag), handle, message_type, body

    def error_body(self) -> str | None:
        codes = [
            "-7",
            "-7",
            " 8\n",
            "+9",
            "1",
            "2",
            "3",
            "",
            "E1",
            "2147483648",
            "0" * 60 + "5",
        ]
        parts = [
            f"<Code>{self.pick(*codes)}</Code>",
            f"<e:Code>{self.pick(*codes)}</e:Code>",
            f"<Description>{self.pick(' a &gt; <b>100%s</b> ', '', '😀' * 2100)}</Description>",
            "<code>5</code>",
        ]
        inner_xml = "".join(self.random.sample(parts, self.random.randint(1, 4)))
        return self.mostly(
            f'<Error xmlns="urn:broker:error">{inner_xml}</Error>', *MALFORMED_BODIES
        )

    def data_body(self, fault_rate: float) -> str | None:
        edge_case_ids = [
            "",
            " \n",
            " +3 ",
            "-0",
            "7<x>7</x>&#55;",
            "<![CDATA[2]]>",
            "4" + " " * 49 + "x",
        ]
        invalid_ids = ["4.2", "2147483648", "٤", "1 2", " 1", "+"]
        parseable_id = self.mostly(self.pick(*DEVICES[:-1]), *edge_case_ids)
        device_id = self.mostly(parseable_id, *invalid_ids, chance=fault_rate)
        params = f"<Params><Unit>{device_id}</Unit><DeviceID>5</DeviceID></Params>"
        parts = [
            self.mostly(
                params, "", f"<p:Params/>{params}", f"{params}<Params><D>x</D></Params>"
            ),
            self.payload(fault_rate)
            + self.mostly("", self.payload(0.5), "<!--<A/>--><?b c?>text"),
        ]
        inner_xml = "".join(self.mostly(parts, parts[::-1]))
        declaration = self.mostly("", '<?xml version="1.0" encoding="UTF-16"?>\n')
        return self.mostly(
            f"{declaration}<Data>{inner_xml}</Data>\n",
            *MALFORMED_BODIES,
            chance=fault_rate,
        )

    def payload(self, fault_rate: float) -> str:
        def make_element(tag, children=(), **attrs):
            present_keys = [
                key for key in attrs if self.mostly(True, False, chance=fault_rate)
            ]
            attrs_xml = "".join(f' {key}="{attrs[key]}"' for key in present_keys)
            tag = self.mostly(tag, f"v:{tag}")
            return f"<{tag}{attrs_xml}>{''.join(children)}</{tag}>"

        def fuzz_number(value):
            edge_cases = ("", " 1", "1&#10;", "1.0", "+01", 2**63, "9" * 30)
            return self.mostly(value, *edge_cases, chance=fault_rate)

        def fuzz_timestamp(value=None):
            value = value or self.pick(*self.sale_times)
            return self.mostly(
                value.isoformat(timespec="seconds"), *BAD_TIMES, chance=fault_rate
            )

        def make_children(factory):
            return [factory() for _ in range(self.random.randrange(4))] + [
                self.mostly("", "<Note/>")
            ]

        def make_item(tag):
            cents = fuzz_number(self.mostly(50, 2**63 - 1))
            sku = self.pick("a", "A", "", " a&amp;\n")
            return make_element(
                tag, sku=sku, qty=fuzz_number(self.random.randrange(99)), cents=cents
            )

        def make_sale():
            receipt_id, sold_at = self.key()
            attrs = {
                "session": fuzz_number(1),
                "pay": self.pick("card", ""),
                "cents": fuzz_number(100),
            }
            lines = make_children(lambda: make_item("Line"))
            return make_element(
                "Sale",
                lines,
                id=fuzz_number(receipt_id),
                at=fuzz_timestamp(sold_at),
                **attrs,
            )

        def make_session():
            session_id = fuzz_number(self.random.randint(-30, 30))
            return make_element(
                "Session",
                id=session_id,
                opened=fuzz_timestamp(),
                closed=fuzz_timestamp(),
            )

        known_payload = self.pick(
            make_element("Sales", make_children(make_sale)),
            make_element("Sessions", make_children(make_session)),
            make_element("Stock", make_children(lambda: make_item("Item"))),
            make_element(
                "Status",
                at=fuzz_timestamp(),
                battery=fuzz_number(50),
                signal=fuzz_number(-70),
            ),
            '<Status xmlns="urn:s" xmlns:v="urn:v" at="2016-01-01T00:00:00" v:at="7"/>',
        )
        unknown_payloads = (
            "<Refunds/>",
            "<Refunds/>",
            "<sales/>",
            "<params/>",
            f"<{'Ü' * 60}/>",
            "",
        )
        return self.mostly(known_payload, *unknown_payloads, chance=2 * fault_rate)
