"""Data quality audits and schema profiling for device messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    substring,
    to_date,
    when,
)

from tallyard.functions import bodies
from tallyard.functions.values import parse_integer, parse_timestamp
from tallyard.operators.messages import (
    MAX_NAME_CHARS,
    DEFAULT_MESSAGE_TYPES,
    MessageTypes,
    extract_device_id,
    filter_by_type,
)
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage


def ignored_payloads(
    messages_df: DataFrame, types: MessageTypes = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Return every payload after the first in each message; loaders never process these."""
    data_messages_df = filter_by_type(messages_df, types.data)
    parsed_df = bodies.with_parsed_column(
        data_messages_df, "payloads", bodies.list_payloads(col("body"))
    )
    return (
        parsed_df.where(size("payloads") > 1)
        .withColumn("first", get("payloads", 0)["name"])
        .select("seq", "first", posexplode("payloads").alias("index", "payload"))
        .where(col("index") > 0)
        .select(
            "seq",
            (col("index") + 1).alias("payload_no"),
            substring("payload.name", 1, MAX_NAME_CHARS).alias("payload_name"),
            substring("first", 1, MAX_NAME_CHARS).alias("first_name"),
            "payload.child_count",
        )
    )


def payload_schema_profile(
    messages_df: DataFrame, types: MessageTypes = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Count occurrences, integer values and timestamp values per XML element and attribute path."""
    nodes_df = filter_by_type(messages_df, types.data).select(
        "seq", inline(bodies.list_nodes(col("body")))
    )
    value_count = size("values").cast("long")
    integer_count = size(
        F.filter("values", lambda value: parse_integer(value).isNotNull())
    )
    timestamp_count = size(
        F.filter("values", lambda value: parse_timestamp(value).isNotNull())
    )
    return nodes_df.groupBy("node_path").agg(
        count("*").alias("message_count"),
        F.sum(value_count).alias("occurrences"),
        F.max(value_count).alias("max_per_message"),
        F.min("seq").alias("first_seq"),
        F.sum(integer_count).alias("integer_values"),
        F.sum(timestamp_count).alias("time_values"),
    )


def audit_device_ids(
    messages_df: DataFrame,
    devices_df: DataFrame,
    endpoints_df: DataFrame,
    types: MessageTypes = DEFAULT_MESSAGE_TYPES,
) -> DataFrame:
    """Return the well-formed data messages that fail sender validation.

    ``finding`` is the first failed check: missing, blank or bad for the ID itself, then
    unknown_device, wrong_peer or retired.
    """
    senders_df = stage(
        extract_device_id(messages_df, types)
        .where(col("id_status") != "malformed")
        .select(
            "seq",
            "conversation_id",
            "id_status",
            col("device_id").cast("long").alias("device_id"),
            to_date("enqueued_at").alias("day"),
        )
    )
    device_lookup_df = devices_df.select(
        "device_id", "retired_on", lit(True).alias("registered")
    )
    peers_df = endpoints_df.select("conversation_id", "peer_id")
    with_device_df = skew_aware_join(
        senders_df, device_lookup_df, ["device_id"], ["seq"]
    )
    with_peer_df = skew_aware_join(
        with_device_df, peers_df, ["conversation_id"], ["seq"], count_on=senders_df
    )
    finding = (
        when(col("id_status") != "ok", col("id_status"))
        .when(isnull("registered"), "unknown_device")
        .when(col("peer_id") != col("device_id"), "wrong_peer")
        .when(col("day") > col("retired_on"), "retired")
    )
    return with_peer_df.select(
        "seq", finding.alias("finding"), col("device_id").cast("int"), "peer_id"
    ).dropna(subset="finding")
