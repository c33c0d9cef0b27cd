"""Pure-Python reference implementation of the queue jobs, processing one message at a time.

It shares no code with the library: message bodies are parsed by its own small XML tokenizer, and
every rule is a sequential loop over the queue.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import cache
from itertools import groupby

from tests.support import DATA, END, ERROR, read_records

NOW = datetime(2016, 7, 22)
LOADERS = ("Sales", "Sessions", "Status", "Stock")
FAILURE_OUTCOMES = ("malformed_xml", "bad_device_id", "no_payload", "no_handler")
TERMINAL_OUTCOMES = ("end_dialog", "loader_failed", *FAILURE_OUTCOMES)

NAME_PATTERN = r"[^\W\d][\w:.-]*"
ATTRIBUTE_RE = re.compile(rf"""\s+({NAME_PATTERN})\s*=\s*("[^"<]*"|'[^'<]*')""")
TOKEN_RE = re.compile(
    rf"<!--.*?-->|<\?.*?\?>|<!\[CDATA\[(?P<cdata>.*?)\]\]>|</(?P<close>{NAME_PATTERN})\s*>"
    rf"|<(?P<open>{NAME_PATTERN})(?P<attributes>(?:{ATTRIBUTE_RE.pattern})*)\s*(?P<empty>/?)>|(?P<text>[^<]+)",
    re.DOTALL,
)
ESCAPES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    @property
    def name(self):
        return self.tag.split(":")[-1]

    @property
    def text(self):
        return "".join(
            part if isinstance(part, str) else part.text for part in self.content
        )

    def children(self, name=None):
        elements = (part for part in self.content if isinstance(part, Node))
        return [element for element in elements if name in (None, element.name)]

    def integer(self, attribute):
        return integer(self.attributes.get(attribute))

    def time(self, attribute):
        return time(self.attributes.get(attribute))


def unescape(text):
    def resolve_reference(match):
        if char_ref := re.fullmatch(r"&#(x?)([0-9a-fA-F]+);", match[0]):
            return chr(int(char_ref[2], 16 if char_ref[1] else 10))
        return ESCAPES[match[0]]

    return re.sub(r"&[^;&]*;?", resolve_reference, text)


def parse_xml(body):
    """Return the root element, or None if the body is not well-formed XML."""
    if not body or re.search("[\x00-\x08\x0b\x0c\x0e-\x1f]", body):
        return None
    body = re.sub("\r\n?", "\n", body)
    position = 0
    stack = [Node("")]
    try:
        while token := TOKEN_RE.match(body, position):
            position = token.end()
            if token["open"]:
                pairs = ATTRIBUTE_RE.findall(token["attributes"])
                attributes = {
                    name: unescape(re.sub("[\t\n]", " ", raw[1:-1]))
                    for name, raw in pairs
                }
                if len(attributes) < len(pairs):
                    return None
                stack[-1].content.append(node := Node(token["open"], attributes))
                if not token["empty"]:
                    stack.append(node)
            elif token["close"] and stack.pop().tag != token["close"]:
                return None
            elif token["cdata"] or token["text"]:
                stack[-1].content.append(token["cdata"] or unescape(token["text"]))
    except KeyError:
        return None
    top_level = [
        part
        for part in stack[0].content
        if isinstance(part, Node) or part.strip(" \t\n")
    ]
    is_complete = position == len(body) and len(stack) == 1 and len(top_level) == 1
    return top_level[0] if is_complete and isinstance(top_level[0], Node) else None


def integer(text, bits=64):
    if text is None or not re.fullmatch("[+-]?[0-9]+", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def parse_padded_int(text):
    return None if text is None else integer(text.strip(" \t\r\n") or "0", 32)


def time(text):
    try:
        value = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return value if len(text) == 19 and value.isoformat() == text else None


def month(timestamp):
    return date(timestamp.year, timestamp.month, 1)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@dataclass
class Message:
    seq: int
    enqueued_at: datetime
    conversation_id: str
    message_type: str
    body: str | None
    root: Node | None = None
    raw_id: str | None = None
    payloads: tuple = ()
    device_id: int | None = None
    entity: str | None = None
    outcome: str = ""
    closed_by: int | None = None

    @property
    def id_status(self):
        if self.raw_id is None:
            return "missing" if self.root else "malformed"
        if not self.raw_id.strip(" \t\r\n"):
            return "blank"
        return "bad" if self.device_id is None else "ok"

    @property
    def destination(self):
        destinations = {"routed": "loaded", "error": "control", "end_dialog": "control"}
        return destinations.get(self.outcome, "quarantined")


@cache
def judged(data_dir, loaders=LOADERS, strict=False):
    records = sorted(
        read_records(data_dir, "queue_messages"), key=lambda record: record["seq"]
    )
    return [_classify_message(Message(**record), loaders, strict) for record in records]


def _classify_message(m, loaders, strict):
    m.root = parse_xml(m.body)
    if m.message_type != DATA:
        return replace(
            m, outcome={END: "end_dialog", ERROR: "error"}.get(m.message_type, "other")
        )
    if m.root is None:
        return replace(m, outcome="malformed_xml")
    if m.root.name == "Data":
        parameters = [
            p for params in m.root.children("Params") for p in params.children()
        ]
        m.raw_id = parameters[0].text[:50] if parameters else None
        m.device_id = parse_padded_int(m.raw_id)
        m.payloads = [child for child in m.root.children() if child.name != "Params"]
        m.entity = m.payloads[0].name[:50] if m.payloads else None
    if m.id_status == "bad":
        return replace(m, outcome="bad_device_id")
    if m.entity not in loaders:
        return replace(m, outcome="no_handler" if m.entity else "no_payload")
    sales = m.payloads[0].children("Sale") if strict and m.entity == "Sales" else []
    has_invalid_sale = any(
        None in (s.integer("id"), s.integer("cents"), s.time("at")) for s in sales
    )
    return replace(m, outcome="loader_failed" if has_invalid_sale else "routed")


def consume_messages(data_dir, loaders=LOADERS, strict=False):
    end_seqs = {}
    for m in judged(data_dir, loaders, strict):
        if m.conversation_id in end_seqs:
            m = replace(m, outcome="after_close", device_id=None, entity=None)
            m.closed_by = end_seqs[m.conversation_id]
        elif m.outcome in TERMINAL_OUTCOMES:
            end_seqs[m.conversation_id] = m.seq
        yield m


def get_data_messages(data_dir):
    return [m for m in judged(data_dir) if m.message_type == DATA]


def iter_loaded_children(data_dir, entity, child_name):
    for m in consume_messages(data_dir):
        if (m.outcome, m.entity) == ("routed", entity):
            yield from (
                (m, *entry)
                for entry in enumerate(m.payloads[0].children(child_name), 1)
            )


def read_records_by_key(data_dir, table):
    return {
        next(iter(record.values())): record for record in read_records(data_dir, table)
    }


def validate_xml(data_dir):
    return [
        (m.seq, bool(m.root))
        for m in judged(data_dir)
        if m.message_type in (DATA, ERROR)
    ]


def extract_device_id(data_dir):
    return [
        (m.seq, m.raw_id, m.device_id, m.id_status) for m in get_data_messages(data_dir)
    ]


def extract_route(data_dir):
    return [(m.seq, m.entity, m.entity in LOADERS) for m in get_data_messages(data_dir)]


def message_outcomes(data_dir):
    return [(m.seq, m.outcome, m.device_id, m.entity) for m in judged(data_dir)]


def _iter_broker_errors(data_dir):
    for m in judged(data_dir):
        if m.message_type == ERROR:
            root = m.root if m.root and m.root.name == "Error" else Node("")
            codes = root.children("Code")
            descriptions = root.children("Description")
            code = parse_padded_int(codes[0].text) if codes else None
            yield m, code, descriptions[0].text[:2000] if descriptions else None


def parse_errors(data_dir):
    for m, code, description in _iter_broker_errors(data_dir):
        detail = ":".join(
            "(null)" if part is None else str(part) for part in (code, description)
        )
        yield m.seq, code, description, f"Service broker error received. Error {detail}. (%PROC%)"


def top_error_codes(data_dir):
    errors_with_code = [
        error for error in _iter_broker_errors(data_dir) if error[1] is not None
    ]
    for month_start, errors in group_by_key(
        errors_with_code, lambda error: month(error[0].enqueued_at)
    ).items():
        by_code = group_by_key(errors, lambda error: error[1])
        for rank, code in enumerate(
            sorted(by_code, key=lambda c: (-len(by_code[c]), c))[:5], 1
        ):
            conversation_ids = {m.conversation_id for m, _, _ in by_code[code]}
            yield month_start, rank, code, len(by_code[code]), len(
                conversation_ids
            ), by_code[code][-1][2]


def ignored_payloads(data_dir):
    for m in get_data_messages(data_dir):
        for payload_no, payload in enumerate(m.payloads[1:], 2):
            yield m.seq, payload_no, payload.name[:50], m.entity, len(
                payload.children()
            )


def payload_schema_profile(data_dir):
    def walk(node, path):
        path = f"{path}/{node.name}"
        yield path, None
        for name, value in node.attributes.items():
            if name.split(":")[0] != "xmlns":
                yield f"{path}/@{name.split(':')[-1]}", value
        for child in node.children():
            yield from walk(child, path)

    entries = [
        (m.seq, *entry)
        for m in get_data_messages(data_dir)
        if m.root
        for entry in walk(m.root, "")
    ]
    for path, occurrences in group_by_key(entries, lambda entry: entry[1]).items():
        counts = Counter(seq for seq, _, _ in occurrences)
        type_counts = (
            sum(parse(entry[2]) is not None for entry in occurrences)
            for parse in (integer, time)
        )
        yield path, len(counts), len(occurrences), max(counts.values()), min(
            counts
        ), *type_counts


def audit_device_ids(data_dir):
    devices = read_records_by_key(data_dir, "devices")
    endpoints = read_records_by_key(data_dir, "dialog_endpoints")
    for m in get_data_messages(data_dir):
        peer_id = endpoints.get(m.conversation_id, {}).get("peer_id")
        retired_on = devices.get(m.device_id, {}).get("retired_on")
        findings = {
            m.id_status: m.id_status != "ok",
            "unknown_device": m.device_id not in devices,
            "wrong_peer": peer_id not in (None, m.device_id),
            "retired": retired_on and m.enqueued_at.date() > retired_on,
        }
        if m.root and any(findings.values()):
            yield m.seq, next(filter(findings.get, findings)), m.device_id, peer_id


def dispatch(data_dir):
    routed = (m for m in judged(data_dir) if m.outcome == "routed")
    return [(m.seq, m.entity, m.device_id, m.body) for m in routed]


def ingest_batch(data_dir):
    for m in consume_messages(data_dir):
        yield m.seq, m.conversation_id, m.outcome, m.device_id, m.entity, m.destination


ingest_stream = ingest_batch


def ingest_loader_failures(data_dir):
    for m in consume_messages(data_dir, strict=True):
        has_sales = (m.outcome, m.entity) == ("routed", "Sales")
        loaded_sales = m.payloads[0].children("Sale") if has_sales else []
        yield m.seq, m.conversation_id, m.outcome, len(loaded_sales)


def replay_dead_letters(data_dir):
    for old, new in zip(
        consume_messages(data_dir),
        consume_messages(data_dir, (*LOADERS, "Refunds")),
        strict=True,
    ):
        if old.destination == "quarantined":
            yield old.seq, old.conversation_id, old.outcome, new.outcome, new.destination


def quarantine(data_dir):
    for m in consume_messages(data_dir):
        if m.destination == "quarantined":
            yield m.seq, m.conversation_id, m.message_type, m.body, m.outcome, m.closed_by


def conversation_state(data_dir):
    for conversation_id, messages in group_by_key(
        consume_messages(data_dir), lambda m: m.conversation_id
    ).items():
        after_close_count = sum(m.outcome == "after_close" for m in messages)
        final_state = ("open", None, None, None)
        for m in messages:
            if m.outcome == "end_dialog":
                final_state = ("closed", m.seq, m.enqueued_at, None)
            elif m.outcome in FAILURE_OUTCOMES:
                final_state = ("errored", m.seq, m.enqueued_at, m.outcome)
        yield conversation_id, *final_state, len(messages), after_close_count


def stream_conversation_state(data_dir):
    last_seqs = {m.conversation_id: m.seq for m in judged(data_dir)}
    for (
        conversation_id,
        state,
        end_seq,
        _,
        failure,
        count,
        after_close_count,
    ) in conversation_state(data_dir):
        yield conversation_id, state, end_seq, failure, last_seqs[
            conversation_id
        ], count, after_close_count


def error_replies(data_dir):
    endpoints = read_records_by_key(data_dir, "dialog_endpoints")
    for (
        conversation_id,
        _,
        end_seq,
        _,
        failure,
        _,
        after_close_count,
    ) in conversation_state(data_dir):
        if failure and conversation_id in endpoints:
            yield conversation_id, endpoints[conversation_id][
                "peer_id"
            ], end_seq, failure, after_close_count


def error_log(data_dir):
    for entry in read_records(data_dir, "app_log"):
        yield "old", entry["log_id"], entry["module_name"], entry["log_text"]
    for m in consume_messages(data_dir):
        if m.outcome in FAILURE_OUTCOMES:
            yield "ingest", m.seq, "listener", m.outcome
    for request in read_records(data_dir, "split_requests"):
        if None in request.values():
            yield "split", request["split_id"], "split", "missing_argument"
        elif request["interval_months"] < 1:
            yield "split", request["split_id"], "split", "bad_width"
        elif request["split_end"] <= datetime(
            *month(request["split_start"]).timetuple()[:3]
        ):
            yield "split", request["split_id"], "split", "empty_range"


def load_sales(data_dir):
    for m, sale_no, sale in iter_loaded_children(data_dir, "Sales", "Sale"):
        key = (sale.integer("id"), sale.integer("session"), sale.time("at"))
        yield m.seq, sale_no, m.device_id, *key, sale.attributes.get(
            "pay"
        ), sale.integer("cents")


def load_sale_lines(data_dir):
    for m, sale_no, sale in iter_loaded_children(data_dir, "Sales", "Sale"):
        amounts = [line.integer("cents") for line in sale.children("Line")]
        is_balanced = None not in amounts and sum(amounts) == sale.integer("cents")
        for line_no, line in enumerate(sale.children("Line"), 1):
            values = (
                line.attributes.get("sku"),
                line.integer("qty"),
                line.integer("cents"),
            )
            yield m.seq, sale_no, line_no, sale.integer("id"), *values, is_balanced


def load_status(data_dir):
    return _extract_status_readings(consume_messages(data_dir))


def _extract_status_readings(messages):
    return [
        (
            m.device_id,
            status.time("at"),
            m.seq,
            status.integer("battery"),
            status.integer("signal"),
        )
        for m in messages
        if (m.outcome, m.entity) == ("routed", "Status") and m.device_id is not None
        if (status := m.payloads[0]).time("at")
    ]


def merge_sessions(data_dir):
    existing = read_records_by_key(data_dir, "device_sessions")
    sessions = {
        key: (row["created_on"], row["closed_on"], row["device_id"], "kept")
        for key, row in existing.items()
    }
    for m, _, update in iter_loaded_children(data_dir, "Sessions", "Session"):
        if (key := update.integer("id")) is not None:
            action = "updated" if key in existing else "inserted"
            new = (update.time("opened"), update.time("closed"), m.device_id, action)
            old = sessions.get(key, [None] * 4)
            sessions[key] = tuple(
                o if n is None else n for o, n in zip(old, new, strict=True)
            )
    return [(key, *values) for key, values in sessions.items()]


def merge_stock(data_dir):
    stock = {}
    for m, _, item in iter_loaded_children(data_dir, "Stock", "Item"):
        key, qty = (m.device_id, item.attributes.get("sku")), item.integer("qty")
        if None not in (*key, qty):
            previous_qty, _, _, count = stock.get(key, (None, None, None, 0))
            stock[key] = (qty, m.seq, previous_qty, count + 1)
    return [(*key, *values) for key, values in stock.items()]


class ReceiptView:
    """In-memory model of the partitioned receipts view that applies inserts one at a time."""

    def __init__(self, data_dir):
        all_members = read_records(data_dir, "view_members")
        self.members = [
            tuple(m.values())
            for m in all_members
            if m["view_name"] == "stored_receipts"
        ]
        receipts = read_records(data_dir, "stored_receipts")
        self.keys = {(row["receipt_id"], row["sold_at"]) for row in receipts}

    def insert(self, receipt_id, sold_at):
        if None in (receipt_id, sold_at):
            return "null_key", None
        matching_members = [
            name
            for name, _, start, end in self.members
            if start <= sold_at.date() < end
        ]
        if not matching_members:
            return "no_period", None
        if (receipt_id, sold_at) in self.keys:
            return "duplicate_key", None
        self.keys.add((receipt_id, sold_at))
        return "inserted", min(matching_members)

    def roll(self, today):
        while self.members:
            last_day = max(end for *_, end in self.members) - timedelta(days=1)
            if (last_day - today).days >= 10:
                return
            start = month(month(last_day) + timedelta(days=31))
            end = month(start + timedelta(days=190))
            name = f"stored_receipts_{start:%Y_%m}_{end - timedelta(days=1):%m}"
            self.members.append((name, "stored_receipts", start, end))


def ingest_sales_to_periods(data_dir):
    view = ReceiptView(data_dir)
    for seq, sale_no, _, receipt_id, _, sold_at, _, _ in load_sales(data_dir):
        yield seq, sale_no, receipt_id, *view.insert(receipt_id, sold_at)


def stream_live_tables(data_dir):
    member_names = {member[0] for member in ReceiptView(data_dir).members}
    receipts = read_records(data_dir, "stored_receipts")
    sales = zip(ingest_sales_to_periods(data_dir), load_sales(data_dir), strict=True)
    replies = list(error_replies(data_dir))
    conversation_by_failure_and_peer = {
        (r[3], r[1]): r[0] for r in replies if r[1] is not None
    }
    tables = {
        "receipts": [
            *(
                (r["member_name"], r["total_cents"])
                for r in receipts
                if r["member_name"] in member_names
            ),
            *(
                (insert_result[-1], sale[-1])
                for insert_result, sale in sales
                if insert_result[-1]
            ),
        ],
        "sessions": [
            (s[1] and f"{s[1]:%Y-%m}", bool(s[2])) for s in merge_sessions(data_dir)
        ],
        "stock": [row[1:3] for row in merge_stock(data_dir)],
        "outbox": [
            (r[3], conversation_by_failure_and_peer.get((r[3], r[1])) == r[0])
            for r in replies
        ],
        "log": [
            (e[2], e[3] is not None) for e in error_log(data_dir) if e[0] != "split"
        ],
    }
    for name, rows in tables.items():
        for group_key, group_rows in group_by_key(
            rows, lambda r: "(none)" if r[0] is None else r[0]
        ).items():
            yield name, group_key, len(group_rows), sum(
                amount or 0 for _, amount in group_rows
            )


def stream_append_and_roll(data_dir):
    view = ReceiptView(data_dir)
    for upload_no, upload in sorted(
        read_records_by_key(data_dir, "receipt_uploads").items()
    ):
        view.roll(upload["received_at"].date())
        yield upload_no, *view.insert(upload["receipt_id"], upload["sold_at"])


def reconcile_sales(data_dir):
    queued = {
        (s[3], s[5]): s[7] for s in load_sales(data_dir) if None not in (s[3], s[5])
    }
    receipts = sorted(
        read_records(data_dir, "stored_receipts"), key=lambda r: r["member_name"]
    )
    stored = {
        (r["receipt_id"], r["sold_at"]): r["total_cents"] for r in reversed(receipts)
    }
    for month_start, keys in group_by_key(
        {*queued, *stored}, lambda key: month(key[1])
    ).items():
        common_keys = [key for key in keys if key in queued and key in stored]
        mismatches = [key for key in common_keys if queued[key] != stored[key]]
        missing_counts = (
            sum(key not in side for key in keys) for side in (stored, queued)
        )
        diff_cents = sum((queued[key] or 0) - (stored[key] or 0) for key in mismatches)
        yield month_start, len(common_keys) - len(mismatches), len(
            mismatches
        ), *missing_counts, diff_cents


def poison_runs(data_dir):
    for is_failure, messages in groupby(
        judged(data_dir), lambda m: m.outcome in FAILURE_OUTCOMES
    ):
        if is_failure and len(run := list(messages)) >= 5:
            conversation_ids = {m.conversation_id for m in run}
            yield run[0].seq, run[-1].seq, len(run), len(conversation_ids), run[4].seq


def failure_rates(data_dir):
    devices = read_records_by_key(data_dir, "devices")
    endpoints = read_records_by_key(data_dir, "dialog_endpoints")

    def get_group_key(m):
        endpoint = endpoints.get(m.conversation_id, {})
        device = devices.get(endpoint.get("peer_id"), {})
        labels = (device.get("firmware"), endpoint.get("link_kind"))
        quarter = date(m.enqueued_at.year, (m.enqueued_at.month - 1) // 3 * 3 + 1, 1)
        return quarter, *("(none)" if label is None else label for label in labels)

    for key, messages in group_by_key(
        get_data_messages(data_dir), get_group_key
    ).items():
        counts = [
            sum(m.outcome == failure for m in messages) for failure in FAILURE_OUTCOMES
        ]
        yield *key, len(messages), *counts, sum(counts) / len(messages)


def device_silences(data_dir):
    valid_id_messages = [m for m in get_data_messages(data_dir) if m.id_status == "ok"]
    for device_id, messages in group_by_key(
        valid_id_messages, lambda m: m.device_id
    ).items():
        timestamps = sorted({m.enqueued_at for m in messages})
        for start, end in zip(timestamps, [*timestamps[1:], None], strict=True):
            if (gap := (end or NOW) - start) > timedelta(hours=168):
                yield device_id, start, end, gap // timedelta(seconds=1)


def stale_conversations(data_dir):
    by_conversation = group_by_key(judged(data_dir), lambda m: m.conversation_id)
    for conversation_id, endpoint in read_records_by_key(
        data_dir, "dialog_endpoints"
    ).items():
        outcomes = [m.outcome for m in by_conversation[conversation_id]]
        if (endpoint["expires_at"] or NOW) < NOW and not set(outcomes) & set(
            TERMINAL_OUTCOMES
        ):
            last_active_at = max(
                (m.enqueued_at for m in by_conversation[conversation_id]),
                default=endpoint["opened_at"],
            )
            idle_days = (NOW.date() - last_active_at.date()).days
            yield conversation_id, endpoint["peer_id"], len(outcomes), outcomes.count(
                "error"
            ), last_active_at, idle_days


def stream_device_status(data_dir):
    readings = _extract_status_readings(judged(data_dir))
    return [
        (*max(group), len(group))
        for group in group_by_key(readings, lambda reading: reading[0]).values()
    ]


def stream_hourly_outcomes(data_dir):
    hourly_totals = defaultdict(Counter)
    max_event_time = datetime.min
    for m in judged(data_dir):
        is_late = max_event_time - m.enqueued_at > timedelta(hours=1)
        hour = m.enqueued_at.replace(minute=0, second=0, microsecond=0)
        hourly_totals[hour, m.outcome].update(
            count=1, late=int(is_late), size=len((m.body or "").encode())
        )
        max_event_time = max(max_event_time, m.enqueued_at)
    return [
        (*key, totals["count"], totals["late"], totals["size"])
        for key, totals in hourly_totals.items()
    ]
