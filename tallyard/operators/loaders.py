"""Loaders for the four payload types that sales devices send."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyard.functions.bodies import shape
from tallyard.functions.values import parse_integer, parse_timestamp
from tallyard.operators.conversations import resolve_close_events, apply_close_events
from tallyard.operators.messages import (
    TERMINAL_OUTCOMES,
    ListenerSettings,
    Loader,
    judge_messages,
)
from tallyard.operators.ordered import top_n_per_group
from tallyard.sources.scratch import stage

# The session columns that devices report, and the key of a stock record.
REPORTED_COLUMNS = ("created_on", "closed_on", "device_id")
STOCK_KEY = ["device_id", "sku"]


def load_entity(
    messages: DataFrame, settings: ListenerSettings, loader: Loader
) -> DataFrame:
    """Load one entity's typed rows directly from a queue, excluding after_close messages.

    A single parse validates the message and extracts its payload, so no body is stored or shuffled.
    """
    validated = judge_messages(
        messages, settings.with_loader(loader), payload_of=loader.entity
    )
    is_routed = (col("outcome") == "routed") & (col("entity") == loader.entity)
    relevant = stage(
        validated.where(is_routed | col("outcome").isin(*TERMINAL_OUTCOMES)).drop(
            "body"
        )
    )
    return loader.load(
        apply_close_events(relevant, resolve_close_events(relevant)).where(is_routed)
    )


def sale_rows(routed: DataFrame) -> DataFrame:
    """Return one receipt per Sale. Missing or unparseable values become null; the row is kept."""
    sale = col("sale")
    return _explode_children(routed, "payload.Sale", "sale").select(
        "seq",
        "sale_no",
        "device_id",
        parse_integer(sale["id"]).alias("receipt_id"),
        parse_integer(sale["session"]).alias("session_id"),
        parse_timestamp(sale["at"]).alias("sold_at"),
        sale["pay"].alias("pay_method"),
        parse_integer(sale["cents"]).alias("total_cents"),
    )


def has_unreadable_sale(payload: Column) -> Column:
    """Return whether any Sale has a missing or unparseable id, timestamp or amount."""
    return exists(
        payload["Sale"],
        lambda sale: parse_integer(sale["id"]).isNull()
        | parse_timestamp(sale["at"]).isNull()
        | parse_integer(sale["cents"]).isNull(),
    )


def sale_line_rows(routed: DataFrame) -> DataFrame:
    """Return one row per Line; ``sale_balanced`` is true if its sale's lines sum to the total."""
    sale, line = col("sale"), col("line")
    # Accumulate as a decimal, because a sum of 64-bit amounts can overflow.
    lines_total = aggregate(
        sale["Line"]["cents"],
        lit(0).cast("decimal(38, 0)"),
        lambda acc, cents: acc + parse_integer(cents),
    )
    sales = _explode_children(routed, "payload.Sale", "sale").withColumns(
        {
            "receipt_id": parse_integer(sale["id"]),
            "sale_balanced": coalesce(
                lines_total == parse_integer(sale["cents"]), lit(False)
            ),
        }
    )
    return _explode_children(sales, "sale.Line", "line").select(
        "seq",
        "sale_no",
        "line_no",
        "receipt_id",
        line["sku"].alias("sku"),
        parse_integer(line["qty"]).alias("qty"),
        parse_integer(line["cents"]).alias("line_cents"),
        "sale_balanced",
    )


def session_reports(routed: DataFrame) -> DataFrame:
    """Return one row per session report; ``session_id`` is null if ``raw_id`` is unparseable."""
    report = col("report")
    return _explode_children(routed, "payload.Session", "report").select(
        "seq",
        "report_no",
        report["id"].alias("raw_id"),
        parse_integer(report["id"]).alias("session_id"),
        parse_timestamp(report["opened"]).alias("created_on"),
        parse_timestamp(report["closed"]).alias("closed_on"),
        col("device_id").cast("long").alias("device_id"),
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each session's latest non-null values as ``(seq, report_no, value)`` structs."""

    def latest_non_null(column: str) -> Column:
        versioned_value = struct("seq", "report_no", col(column).alias("value"))
        return F.max(when(isnotnull(column), versioned_value)).alias(column)

    valid_reports = reports.dropna(subset="session_id")
    return valid_reports.groupBy("session_id").agg(
        *map(latest_non_null, REPORTED_COLUMNS)
    )


def upsert_sessions(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into the session table; ``origin`` is inserted, updated or kept.

    Each column takes its latest non-null reported value, or keeps its existing value if there is none.
    """
    latest_reports = get_latest_reports(reports).select(
        "session_id", struct("*").alias("_latest")
    )
    origin = when(isnull("_latest"), "kept").when(col("_stored"), "updated")
    return (
        sessions.withColumn("_stored", lit(True))
        .join(latest_reports, "session_id", "full")
        .withColumns(
            {name: coalesce(f"_latest.{name}.value", name) for name in REPORTED_COLUMNS}
        )
        .select(*sessions.columns, origin.otherwise("inserted").alias("origin"))
    )


def stock_counts(routed: DataFrame) -> DataFrame:
    """Return one row per Item that has a device, a SKU and a parseable quantity."""
    qty = parse_integer(col("item.qty")).alias("qty")
    items = _explode_children(routed, "payload.Item", "item")
    return items.select("seq", "item_no", "device_id", "item.sku", qty).dropna()


def get_current_stock(counts: DataFrame) -> DataFrame:
    """Return the latest quantity, previous quantity and report count for each device and SKU."""
    return flatten_stock_summaries(summarize_stock(counts))


def summarize_stock(counts: DataFrame) -> DataFrame:
    """Return the ``last_two`` counts, newest first, and the ``report_count`` per device and SKU."""

    def count_at_rank(rank: int) -> Column:
        # Unlike a list, numeric columns can be aggregated without sorting.
        has_rank = col("place") == rank
        fields = ("seq", "item_no", "qty")
        return struct(
            *(F.max(when(has_rank, col(name))).alias(name) for name in fields)
        )

    last_two = (
        top_n_per_group(counts, STOCK_KEY, [desc("seq"), desc("item_no")], 2, "place")
        .groupBy(*STOCK_KEY)
        .agg(
            _latest_two_counts(
                F.slice(array(count_at_rank(1), count_at_rank(2)), 1, F.max("place"))
            )
        )
    )
    return last_two.join(
        counts.groupBy(*STOCK_KEY).agg(count("*").alias("report_count")), STOCK_KEY
    )


def merge_stock_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the stock summaries of a bounded number of batches."""
    return summaries.groupBy(*STOCK_KEY).agg(
        _latest_two_counts(flatten(collect_list("last_two"))),
        F.sum("report_count").alias("report_count"),
    )


def flatten_stock_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten summaries into ``qty``, ``last_seq``, ``previous_qty`` and ``report_count``."""
    latest = get("last_two", 0)
    previous = get("last_two", 1)
    return summaries.select(
        *STOCK_KEY,
        latest["qty"].alias("qty"),
        latest["seq"].alias("last_seq"),
        previous["qty"].alias("previous_qty"),
        "report_count",
    )


def status_readings(routed: DataFrame) -> DataFrame:
    """Return one row per Status message that has a device and a parseable timestamp."""
    status = col("payload")
    return routed.select(
        "device_id",
        parse_timestamp(status["at"]).alias("status_at"),
        "seq",
        parse_integer(status["battery"]).alias("battery"),
        parse_integer(status["signal"]).alias("signal_level"),
    ).dropna(subset=["device_id", "status_at"])


def _latest_two_counts(counts: Column) -> Column:
    return F.slice(sort_array(counts, asc=False), 1, 2).alias("last_two")


def _explode_children(df: DataFrame, array_column: str, name: str) -> DataFrame:
    """Explode an array into column ``name``, with each element's 1-based position in ``<name>_no``."""
    exploded = df.select("*", posexplode(array_column).alias(f"{name}_no", name))
    return exploded.withColumn(f"{name}_no", col(f"{name}_no") + 1)


SALES = Loader(
    "Sales", shape(Sale=shape("id", "session", "at", "pay", "cents")), sale_rows
)
STRICT_SALES = replace(SALES, refuses=has_unreadable_sale)
SALE_LINES = Loader(
    "Sales",
    shape(Sale=shape("id", "cents", Line=shape("sku", "qty", "cents"))),
    sale_line_rows,
)
SESSIONS = Loader(
    "Sessions", shape(Session=shape("id", "opened", "closed")), session_reports
)
STATUS = Loader("Status", shape("at", "battery", "signal"), status_readings)
STOCK = Loader("Stock", shape(Item=shape("sku", "qty")), stock_counts)

# Stores the raw messages of all four payload types; use ``with_loader`` to get typed rows as well.
DEVICE_SETTINGS = ListenerSettings(
    tuple(map(Loader, ("Sales", "Sessions", "Status", "Stock")))
)

# Produces the typed rows that feed the live receipts, sessions and stock tables.
LIVE_SETTINGS = (
    DEVICE_SETTINGS.with_loader(SALES).with_loader(SESSIONS).with_loader(STOCK)
)
