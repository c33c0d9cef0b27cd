"""Validate, classify and route individual queued messages.

Except for :func:`next_messages`, these transformations are stateless and do not shuffle, so they
also work on streaming DataFrames. Each one parses a message body at most once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tallyard.functions import bodies
from tallyard.functions.values import parse_padded_int
from tallyard.operators.ordered import top_n_per_group

QUEUE_COLUMNS = ("seq", "enqueued_at", "conversation_id", "message_type", "body")

# Outcomes that count as failures, and outcomes that end a conversation.
FAILURE_OUTCOMES = (
    "malformed_xml",
    "bad_device_id",
    "no_payload",
    "no_handler",
    "loader_failed",
)
TERMINAL_OUTCOMES = ("end_dialog", *FAILURE_OUTCOMES)

# Field lengths and message text defined by the message protocol.
MAX_NAME_CHARS = 50
MAX_DESCRIPTION_CHARS = 2000
BROKER_ERROR_FORMAT = "Service broker error received. Error %s:%s. (%%PROC%%)"
NULL_PLACEHOLDER = "(null)"


@dataclass(frozen=True)
class MessageTypes:
    """The three message type names the listener recognizes, compared by exact match."""

    data: str = "DeviceMessage"
    error: str = "Broker/Error"
    end_dialog: str = "Broker/EndDialog"


DEFAULT_MESSAGE_TYPES = MessageTypes()


@dataclass(frozen=True)
class Loader:
    """Handler for messages whose first payload is named ``entity``.

    By default, messages are stored as is. If a schema is given in ``shape``, the payload is parsed
    into a ``payload`` struct column. ``refuses`` is then a predicate on that column that rejects
    the whole message, and ``load`` transforms accepted messages into typed rows.
    """

    entity: str
    shape: StructType | None = None
    load: Callable[[DataFrame], DataFrame] | None = None
    refuses: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(rf"\w[\w.-]{{0,{MAX_NAME_CHARS - 1}}}", self.entity):
            raise ValueError(f"{self.entity!r} cannot be the name of a payload")
        if self.shape is None and (self.load or self.refuses):
            raise ValueError(
                f"the {self.entity} loader needs a shape to read its payload with"
            )


@dataclass(frozen=True)
class ListenerSettings:
    """Listener configuration. ``loaders`` is an allowlist: a message body cannot select any other."""

    loaders: Sequence[Loader]
    types: MessageTypes = DEFAULT_MESSAGE_TYPES

    def __post_init__(self) -> None:
        if len(set(self.entities)) < len(self.entities):
            raise ValueError("an entity has at most one loader")

    @property
    def entities(self) -> list[str]:
        """The payload names that have a loader."""
        return [loader.entity for loader in self.loaders]

    def with_loader(self, loader: Loader) -> ListenerSettings:
        """Return a copy with ``loader`` added, replacing any existing loader for its entity."""
        other_loaders = (
            existing for existing in self.loaders if existing.entity != loader.entity
        )
        return replace(self, loaders=(*other_loaders, loader))


def next_messages(messages_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the oldest ``count`` messages per conversation, with the ``waiting_behind`` backlog."""
    by_conversation = messages_df.groupBy("conversation_id")
    if count == 1:
        oldest = min_by(struct(*messages_df.columns), "seq").alias("oldest")
        oldest_df = by_conversation.agg(
            oldest, (F.count("*") - 1).alias("waiting_behind")
        )
        return oldest_df.select("oldest.*", "waiting_behind")
    oldest_df = top_n_per_group(
        messages_df, ["conversation_id"], ["seq"], count, "_place"
    )
    return oldest_df.join(
        by_conversation.agg(F.count("*").alias("_size")), "conversation_id"
    ).select(
        *messages_df.columns, (col("_size") - col("_place")).alias("waiting_behind")
    )


def classify_messages(
    messages_df: DataFrame, types: MessageTypes = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Add a ``kind`` column: data, error, end_dialog or other."""
    return messages_df.withColumn("kind", message_kind(types))


def message_kind(types: MessageTypes) -> Column:
    """Return an expression that maps ``message_type`` to the message kind."""
    message_type = col("message_type")
    return (
        when(message_type == types.data, "data")
        .when(message_type == types.error, "error")
        .when(message_type == types.end_dialog, "end_dialog")
        .otherwise("other")
    )


def filter_by_type(messages_df: DataFrame, *type_names: str) -> DataFrame:
    """Return the messages whose ``message_type`` is in ``type_names``."""
    return messages_df.where(col("message_type").isin(*type_names))


def validate_xml(
    messages_df: DataFrame, types: MessageTypes = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Return data and error messages with a ``well_formed`` flag and any parse error in ``problem``."""
    return (
        filter_by_type(messages_df, types.data, types.error)
        .withColumn("problem", bodies.xml_problem(col("body")))
        .withColumn("well_formed", isnull("problem"))
    )


def extract_device_id(
    messages_df: DataFrame, types: MessageTypes = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Return data messages with the sender ID, read from the first parameter regardless of name.

    Adds ``raw_id``, ``device_id`` and ``id_status``: malformed, missing, blank (the ID is then
    0), bad or ok.
    """
    return _parse_envelope(filter_by_type(messages_df, types.data)).select(
        *messages_df.columns, "raw_id", "device_id", _id_status().alias("id_status")
    )


def extract_route(messages_df: DataFrame, settings: ListenerSettings) -> DataFrame:
    """Return data messages with ``entity`` (the first payload's name) and a ``has_loader`` flag."""
    has_loader = coalesce(col("entity").isin(settings.entities), lit(False))
    return _parse_envelope(filter_by_type(messages_df, settings.types.data)).select(
        *messages_df.columns, "entity", has_loader.alias("has_loader")
    )


def parse_errors(
    messages_df: DataFrame, types: MessageTypes = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Return broker errors with their ``error_code``, ``description`` and formatted ``notice``."""
    return _parse_envelope(filter_by_type(messages_df, types.error)).select(
        *messages_df.columns,
        "error_code",
        "description",
        _format_error_notice().alias("notice"),
    )


def judge_messages(
    messages_df: DataFrame, settings: ListenerSettings, payload_of: str | None = None
) -> DataFrame:
    """Add each message's ``outcome``, ``device_id``, ``entity`` and human-readable ``detail``.

    For non-data messages, the outcome is the message kind. For data messages, it is the first of
    ``FAILURE_OUTCOMES`` that applies, or routed if none does. If ``payload_of`` names an entity,
    its parsed ``payload`` is added as well.
    """
    schemas = {
        loader.entity: loader.shape
        for loader in settings.loaders
        if loader.refuses or loader.entity == payload_of
    }
    payloads = {entity: col(f"payload_{index}") for index, entity in enumerate(schemas)}
    kind = message_kind(settings.types)
    entity = col("entity")

    outcome = (
        when(kind != "data", kind)
        .when(isnotnull("problem"), "malformed_xml")
        .when(isnotnull("raw_id") & isnull("device_id"), "bad_device_id")
        .when(entity.isNull(), "no_payload")
        .when(~entity.isin(settings.entities), "no_handler")
    )
    for loader in settings.loaders:
        if loader.refuses:
            is_rejected = (entity == loader.entity) & loader.refuses(
                payloads[loader.entity]
            )
            outcome = outcome.when(is_rejected, "loader_failed")

    return (
        _parse_envelope(messages_df, schemas)
        .withColumn("outcome", outcome.otherwise("routed"))
        .select(
            *messages_df.columns,
            "outcome",
            when(kind == "data", col("device_id")).alias("device_id"),
            when(kind == "data", entity).alias("entity"),
            _outcome_detail().alias("detail"),
            *([payloads[payload_of].alias("payload")] if payload_of else []),
        )
    )


def run_loader(routed_df: DataFrame, loader: Loader) -> DataFrame:
    """Convert stored messages to typed rows. The loader receives full messages with their device ID."""
    envelope = bodies.read_envelope(col("body"), {loader.entity: loader.shape})
    return loader.load(
        bodies.with_parsed_column(routed_df, "payload", envelope["payload_0"])
    )


def _parse_envelope(
    messages_df: DataFrame, schemas: Mapping[str, StructType] | None = None
) -> DataFrame:
    """Parse each message's envelope and add its fields as columns."""
    envelope = bodies.read_envelope(col("body"), schemas or {})
    parsed_df = bodies.with_parsed_column(messages_df, "_envelope", envelope)
    raw_id = substring("raw_id", 1, MAX_NAME_CHARS)
    return parsed_df.select(*messages_df.columns, "_envelope.*").withColumns(
        {
            "raw_id": raw_id,
            "device_id": parse_padded_int(raw_id),
            "entity": substring("entity", 1, MAX_NAME_CHARS),
            "error_code": parse_padded_int(col("raw_code")),
            "description": substring("description", 1, MAX_DESCRIPTION_CHARS),
        }
    )


def _id_status() -> Column:
    return (
        when(isnotnull("problem"), "malformed")
        .when(isnull("raw_id"), "missing")
        .when(isnull("device_id"), "bad")
        .when(col("raw_id").rlike("[0-9]"), "ok")
        .otherwise("blank")
    )


def _format_error_notice() -> Column:
    parts = (col("error_code").cast("string"), col("description"))
    return format_string(
        BROKER_ERROR_FORMAT, *(coalesce(p, lit(NULL_PLACEHOLDER)) for p in parts)
    )


def _outcome_detail() -> Column:
    outcome = col("outcome")
    return (
        when(outcome == "error", _format_error_notice())
        .when(
            outcome == "other",
            format_string("unknown message type '%s'", "message_type"),
        )
        .when(
            outcome == "malformed_xml", format_string("not well-formed: %s", "problem")
        )
        .when(
            outcome == "bad_device_id", format_string("'%s' is no device id", "raw_id")
        )
        .when(outcome == "no_payload", "there is no payload under a Data root")
        .when(outcome == "no_handler", format_string("no loader takes '%s'", "entity"))
        .when(
            outcome == "loader_failed",
            format_string("the '%s' loader refused it", "entity"),
        )
    )
