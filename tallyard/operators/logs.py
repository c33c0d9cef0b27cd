"""Group error log entries into message templates and cluster them by likely root cause."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from tallyard.functions.values import fill_null_label
from tallyard.operators.forest import find_roots
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage

# (regex, replacement) pairs that mask the variable parts of a message; applied in this order.
MASK_PATTERNS = (
    ("[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", "<id>"),
    ("'[^']*'", "<name>"),
    ("[0-9]+", "<n>"),
    (r"[ \t\r\n]+", " "),
)

# Words excluded from keywords because they carry no information about the cause.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or the to was were with".split()
)


def template(text: Column) -> Column:
    """Mask UUIDs, quoted names and numbers in a log message and normalize its whitespace."""
    for pattern, replacement in MASK_PATTERNS:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def extract_log_templates(log_df: DataFrame) -> DataFrame:
    """Return one row per module and template, with its count, time range and an example log ID."""
    return (
        log_df.dropna(subset="log_text")
        .groupBy(
            fill_null_label("module_name"), template(col("log_text")).alias("template")
        )
        .agg(
            count("*").alias("entry_count"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            F.min("log_id").alias("example_log_id"),
        )
    )


def cluster_log_messages(
    log_df: DataFrame, new_since: date, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster log entries with non-null text by likely root cause, across all modules.

    Entries are grouped by template, templates by signature (their frequent keywords), and similar
    signatures are merged into clusters. A cluster's ID is its minimum ``log_id`` and its label is
    its most frequent template. ``is_new`` flags the clusters that first appeared on or after
    ``new_since``.
    """
    template_col = template(col("log_text")).alias("template")
    non_null_df = log_df.dropna(subset="log_text")
    entries_df = stage(
        non_null_df.select("log_id", "logged_at", "module_name", template_col)
    )
    templates_df = entries_df.groupBy("template").agg(
        count("*").alias("entries"),
        F.min("log_id").alias("wording_id"),
        F.min("logged_at").alias("first_seen_at"),
    )
    templates_df = stage(_with_signature(stage(templates_df)))
    roots_df = find_roots(
        stage(_link_similar_signatures(templates_df, min_similarity))
    ).withColumnRenamed("node", "signature")
    template_roots_df = stage(
        skew_aware_join(templates_df, roots_df, ["signature"], ["wording_id"])
    )

    frequency_order = struct("entries", -col("wording_id"))
    clusters_df = template_roots_df.groupBy("root").agg(
        F.min("wording_id").alias("cluster_id"),
        max_by("template", frequency_order).alias("cluster_label"),
        F.sum("entries").alias("cluster_size"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    template_clusters_df = skew_aware_join(
        template_roots_df.select("template", "root"),
        clusters_df,
        ["root"],
        ["template"],
    )
    return skew_aware_join(
        entries_df, template_clusters_df, ["template"], ["log_id"]
    ).select(
        "log_id",
        "module_name",
        *clusters_df.columns[1:],
        (col("first_seen_at") >= lit(new_since)).alias("is_new"),
    )


def _extract_keywords(template_col: Column) -> Column:
    normalized = lower(regexp_replace(template_col, "<(?:id|name|n)>", " "))
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]{2,}"), 0)
    return array_except(words, lit(STOP_WORDS))


def _with_signature(templates_df: DataFrame) -> DataFrame:
    """Add a ``signature`` column containing each template's frequent keywords.

    The static words of a message have similar frequencies in the log, while words from free text
    are much rarer. One or two words may be shared with more common messages, so the baseline is
    the frequency of the third most frequent word. Words with at least half that frequency are kept.
    """
    word = explode(_extract_keywords(col("template"))).alias("word")
    template_words_df = templates_df.select("wording_id", "entries", word)
    word_counts_df = template_words_df.groupBy("word").agg(
        F.sum("entries").alias("frequency")
    )
    ranked_words = sort_array(collect_list(struct("frequency", "word")), asc=False)
    baseline_frequency = array_min(F.slice("ranked.frequency", 1, 3))
    frequent_words = F.filter(
        "ranked", lambda entry: entry.frequency * 2 >= col("measure")
    )
    signatures_df = (
        skew_aware_join(template_words_df, word_counts_df, ["word"], ["wording_id"])
        .groupBy("wording_id")
        .agg(ranked_words.alias("ranked"))
        .withColumn("measure", baseline_frequency)
        .select(
            "wording_id",
            array_join(sort_array(frequent_words["word"]), " ").alias("signature"),
        )
    )
    return templates_df.join(signatures_df, "wording_id", "left").fillna(
        {"signature": ""}
    )


def _link_similar_signatures(
    templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Link each signature to its best candidate with Jaccard similarity >= ``min_similarity``.

    Each word contributes one candidate (``leader``): the most frequent signature containing it.
    This takes one comparison per word and avoids an all-pairs comparison. Links always point to
    more frequent signatures, so the resulting graph is acyclic.
    """
    signatures_df = templates_df.groupBy("signature").agg(
        F.sum("entries").alias("entries")
    )
    signature_words_df = signatures_df.withColumn(
        "word", explode(split("signature", " "))
    )
    candidates_df = signature_words_df.groupBy("word").agg(
        max_by("signature", struct("entries", "signature")).alias("leader")
    )
    words = split("signature", " ")
    candidate_words = split("leader", " ")
    jaccard = size(array_intersect(words, candidate_words)) / size(
        array_union(words, candidate_words)
    )
    is_match = (col("leader") != col("signature")) & (jaccard >= min_similarity)
    return (
        skew_aware_join(signature_words_df, candidates_df, ["word"], ["signature"])
        .groupBy(col("signature").alias("node"))
        .agg(
            max_by("leader", when(is_match, struct(jaccard, "leader"))).alias("parent")
        )
    )
