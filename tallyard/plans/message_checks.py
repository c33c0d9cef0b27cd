"""Jobs that inspect queued messages without consuming them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import messages, payloads
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.sources.tables import read_queue, read_table


def next_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next message in each conversation and the number queued after it."""
    head_messages = messages.next_messages(
        read_table(spark, data_dir, "queue_messages")
    )
    return head_messages.select(
        "conversation_id",
        "seq",
        "enqueued_at",
        "message_type",
        "body",
        "waiting_behind",
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as data, error, end of dialog or other."""
    classified_df = messages.classify_messages(
        read_table(spark, data_dir, "queue_messages")
    )
    return classified_df.select("seq", "conversation_id", "kind")


def validate_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each data or error message body is well-formed XML and report any problem."""
    validated_df = messages.validate_xml(read_table(spark, data_dir, "queue_messages"))
    return validated_df.select("seq", "well_formed", "problem")


def extract_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw and parsed device ID from each data message."""
    device_ids = messages.extract_device_id(read_queue(spark, data_dir))
    return device_ids.select("seq", "raw_id", "device_id", "id_status")


def extract_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload name used to route each data message and flag whether it has a loader."""
    routes = messages.extract_route(read_queue(spark, data_dir), DEVICE_SETTINGS)
    return routes.select("seq", "entity", "has_loader")


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, description and notice for each broker error."""
    errors = messages.parse_errors(read_table(spark, data_dir, "queue_messages"))
    return errors.select("seq", "error_code", "description", "notice")


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listener outcome for each message, evaluated independently of other messages."""
    outcomes = messages.judge_messages(read_queue(spark, data_dir), DEVICE_SETTINGS)
    return outcomes.select("seq", "outcome", "device_id", "entity")


def ignored_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that are dropped because only the first in each message is loaded."""
    return payloads.ignored_payloads(read_queue(spark, data_dir))


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload elements and attributes to help write loaders and detect schema drift."""
    return payloads.payload_schema_profile(read_queue(spark, data_dir))


def audit_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data messages whose device ID is unparseable, unknown, retired or not the dialog peer."""
    return payloads.audit_device_ids(
        read_queue(spark, data_dir),
        read_table(spark, data_dir, "devices"),
        read_table(spark, data_dir, "dialog_endpoints"),
    )
