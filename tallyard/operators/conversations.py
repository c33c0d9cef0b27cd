"""Conversation-level processing: close events, states, dead letters and error replies.

A conversation closes at its first end-of-dialog message or failure, by ``seq``, and never reopens.
This close event (the ``ending`` column) is found by aggregation and joined back with salting, so
no step collects or sorts all messages of a conversation in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.times import timestamp_ntz_literal
from tallyard.functions.values import coalesce_zero, total
from tallyard.operators.forest import find_roots
from tallyard.operators.messages import (
    TERMINAL_OUTCOMES,
    FAILURE_OUTCOMES,
    ListenerSettings,
    judge_messages,
    message_kind,
)
from tallyard.operators.ordered import top_n_per_group
from tallyard.operators.sieve import BroadcastBloomFilter
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage


def message_close_event() -> Column:
    """Return a close event struct, sortable by ``seq``, for a message with a terminal outcome."""
    fields = struct("seq", "enqueued_at", "outcome", "detail")
    return when(col("outcome").isin(*TERMINAL_OUTCOMES), fields)


def extract_close_events(validated: DataFrame) -> DataFrame:
    """Return the ``conversation_id`` and ``ending`` of every message with a terminal outcome."""
    return validated.where(col("outcome").isin(*TERMINAL_OUTCOMES)).select(
        "conversation_id", message_close_event().alias("ending")
    )


def resolve_close_events(
    validated: DataFrame, prior_events: DataFrame | None = None
) -> DataFrame:
    """Return the ``ending`` and ``ended_earlier`` flag of every closed conversation.

    Close events in ``prior_events`` have already been processed, so they take precedence even over
    a late-arriving message with a lower ``seq``.
    """
    close_events = extract_close_events(validated).withColumn("is_new", lit(True))
    if prior_events is not None:
        existing = prior_events.select("conversation_id", "ending", lit(False)).dropna()
        close_events = close_events.union(existing)
    earliest = F.min(struct("is_new", "ending")).alias("first")
    first_events = close_events.groupBy("conversation_id").agg(earliest)
    return first_events.selectExpr(
        "conversation_id", "first.ending", "NOT first.is_new AS ended_earlier"
    )


def with_close_event(messages: DataFrame, close_events: DataFrame) -> DataFrame:
    """Join each message to its conversation's ``ending``, which is null for open conversations."""
    return skew_aware_join(
        messages, close_events, ["conversation_id"], spread_by=["seq"]
    )


def is_after_close() -> Column:
    """Return whether a message follows its conversation's close event, by ``seq`` or by arrival."""
    return coalesce(col("ended_earlier") | (col("seq") > col("ending.seq")), lit(False))


def apply_close_events(validated: DataFrame, close_events: DataFrame) -> DataFrame:
    """Mark messages that follow a close event as after_close, and add ``closed_by_seq``.

    Only conversations with messages after their close event need the join; the rest avoid the
    shuffle. ``validated`` is read more than once, so it should be staged.
    """
    is_late = is_after_close()
    max_seqs = validated.groupBy("conversation_id").agg(F.max("seq").alias("seq"))
    events_to_apply = stage(
        close_events.join(max_seqs, "conversation_id").where(is_late).drop("seq"),
        "overrun",
    )
    affected, unaffected = BroadcastBloomFilter(
        events_to_apply.select("conversation_id")
    ).split(validated)
    masked_columns = {
        name: when(~is_late, col(name)) for name in ("device_id", "entity", "detail")
    }
    return (
        with_close_event(affected, events_to_apply)
        .withColumns(
            {
                "outcome": when(is_late, "after_close").otherwise(col("outcome")),
                "closed_by_seq": when(is_late, col("ending.seq")),
                **masked_columns,
            }
        )
        .drop("ending", "ended_earlier")
        .unionByName(unaffected, allowMissingColumns=True)
    )


def aggregate_conversations(messages: DataFrame) -> DataFrame:
    """Aggregate :func:`with_close_event` output into partial results for :func:`merge_tallies`.

    A conversation has one close event, so adding it to the grouping key keeps this a hash aggregate.
    """
    return messages.groupBy("conversation_id", "ending").agg(
        *_message_count_aggs(is_after_close())
    )


def aggregate_finalized(finalized: DataFrame) -> DataFrame:
    """Like :func:`aggregate_conversations`, for :func:`apply_close_events` output and only its close events."""
    counts = finalized.groupBy("conversation_id").agg(
        *_message_count_aggs(col("outcome") == "after_close")
    )
    aggregates = counts.join(extract_close_events(finalized), "conversation_id", "left")
    return aggregates.select("conversation_id", "ending", *counts.columns[1:])


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge the partial conversation aggregates of separate batches."""
    return tallies.groupBy("conversation_id").agg(
        F.min("ending").alias("ending"),
        F.max("last_seq").alias("last_seq"),
        F.sum("message_count").alias("message_count"),
        F.sum("after_close_count").alias("after_close_count"),
    )


def derive_conversation_states(tallies: DataFrame) -> DataFrame:
    """Derive ``state`` (open, closed or errored) and the ``failure`` reason from aggregates."""
    close_event = col("ending")
    is_failure = close_event.outcome.isin(*FAILURE_OUTCOMES)
    return tallies.select(
        "conversation_id",
        when(close_event.isNull(), "open")
        .when(is_failure, "errored")
        .otherwise("closed")
        .alias("state"),
        close_event.seq.alias("end_seq"),
        close_event.enqueued_at.alias("ended_at"),
        when(is_failure, close_event.outcome).alias("failure"),
        close_event.detail.alias("detail"),
        "last_seq",
        "message_count",
        "after_close_count",
    )


def conversation_state(messages: DataFrame, settings: ListenerSettings) -> DataFrame:
    """Return the state of every conversation in a queue; see :func:`derive_conversation_states`."""
    return derive_conversation_states(_aggregate_queue(messages, settings))


def find_dead_letters(messages: DataFrame, settings: ListenerSettings) -> DataFrame:
    """Return unprocessable messages with all their columns, plus ``reason`` and ``closed_by_seq``."""
    close_event = col("ending")
    reason = (
        when(is_after_close(), "after_close")
        .when(
            (col("seq") == close_event.seq)
            & close_event.outcome.isin(*FAILURE_OUTCOMES),
            close_event.outcome,
        )
        .when(message_kind(settings.types) == "other", "other")
    )
    return (
        with_close_event(
            messages, resolve_close_events(judge_messages(messages, settings))
        )
        .withColumns(
            {"reason": reason, "closed_by_seq": when(is_after_close(), close_event.seq)}
        )
        .where(isnotnull("reason"))
        .select(*messages.columns, "reason", "closed_by_seq")
    )


def sample_dead_letters(
    dead_letters: DataFrame, per_reason: int, seed: int = 0
) -> DataFrame:
    """Sample dead letters uniformly within each reason, adding ``group_size`` and ``weight``.

    Rows are chosen by a hash of ``seq`` and the seed, independent of row order and partitioning.
    """
    sample_order = [xxhash64("seq", lit(seed)), "seq"]
    group_sizes = dead_letters.groupBy("reason").agg(count("*").alias("group_size"))
    return (
        top_n_per_group(dead_letters, ["reason"], sample_order, per_reason, "_place")
        .join(group_sizes, "reason")
        .withColumn("weight", col("group_size") / least("group_size", lit(per_reason)))
        .drop("_place")
    )


def build_failure_log_entries(close_events: DataFrame) -> DataFrame:
    """Build one error log entry for each conversation closed by a failure."""
    return close_events.where(col("ending.outcome").isin(*FAILURE_OUTCOMES)).select(
        lit("ingest").alias("origin"),
        col("ending.seq").alias("source_id"),
        lit("listener").alias("module_name"),
        col("ending.outcome").alias("log_text"),
        "ending.detail",
    )


def build_error_replies(
    close_events: DataFrame, endpoints: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Build an error reply for each failed conversation that still has a broker endpoint."""
    failures = close_events.where(col("ending.outcome").isin(*FAILURE_OUTCOMES))
    return failures.join(endpoints, "conversation_id").select(
        "conversation_id",
        "peer_id",
        col("ending.seq").alias("failed_seq"),
        col("ending.outcome").alias("error_code"),
        col("ending.detail").alias("description"),
        *extra_columns,
    )


def error_replies(
    messages: DataFrame, settings: ListenerSettings, endpoints: DataFrame
) -> DataFrame:
    """Return a queue's error replies, each with the count of messages discarded after the failure."""
    discarded_count = col("after_close_count").alias("discarded_count")
    return build_error_replies(
        _aggregate_queue(messages, settings), endpoints, discarded_count
    )


def stale_conversations(
    endpoints: DataFrame, validated: DataFrame, now: datetime
) -> DataFrame:
    """Return the conversations that expired before ``now`` and have no close event."""
    message_stats = validated.groupBy("conversation_id").agg(
        count("*").alias("message_count"),
        count_if(col("outcome") == "error").alias("error_count"),
        F.max("enqueued_at").alias("last_message_at"),
        bool_or(col("outcome").isin(*TERMINAL_OUTCOMES)).alias("ended"),
    )
    last_active = coalesce("last_message_at", "opened_at")
    return (
        endpoints.where(col("expires_at") < timestamp_ntz_literal(now))
        .join(message_stats, "conversation_id", "left")
        .where(~coalesce("ended", lit(False)))
        .select(
            "conversation_id",
            "peer_id",
            coalesce_zero("message_count").alias("message_count"),
            coalesce_zero("error_count").alias("error_count"),
            last_active.alias("last_active_at"),
            datediff(lit(now.date()), last_active).alias("idle_days"),
        )
    )


def resolve_retry_chains(endpoints: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each conversation's first attempt, retry depth, and chain size and message count.

    All of these are null for a conversation whose ``retry_of`` links lead into a cycle.
    """
    message_counts = messages.groupBy(col("conversation_id").alias("node")).count()
    edges = endpoints.select("conversation_id", "retry_of").toDF("node", "parent")
    roots = find_roots(edges)
    chain_stats = (
        roots.join(message_counts, "node", "left")
        .groupBy("root")
        .agg(count("*").alias("chain_size"), total("count").alias("chain_messages"))
    )
    return edges.join(
        skew_aware_join(roots, chain_stats, ["root"], ["node"]), "node", "left"
    ).select(
        col("node").alias("conversation_id"),
        col("root").alias("root_id"),
        "depth",
        "chain_size",
        "chain_messages",
    )


def _aggregate_queue(messages: DataFrame, settings: ListenerSettings) -> DataFrame:
    close_events = resolve_close_events(judge_messages(messages, settings))
    return aggregate_conversations(
        with_close_event(messages.select("conversation_id", "seq"), close_events)
    )


def _message_count_aggs(after_close: Column) -> list[Column]:
    return [
        F.max("seq").alias("last_seq"),
        count("*").alias("message_count"),
        count_if(after_close).alias("after_close_count"),
    ]
