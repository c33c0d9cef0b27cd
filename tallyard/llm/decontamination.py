"""Benchmark decontamination: find training documents that overlap with benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tallyard.llm.frames import document_join_key, temp_column_name
from tallyard.llm.positional_index import (
    DOCUMENT_KEY,
    build_index,
    get_indexed_documents,
    search,
    tokenize_words,
)
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage, temporary_stages


def build_item_ngrams(
    items: DataFrame, width: int, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Return ``item_id`` and ``terms`` per ``width``-word n-gram; a shorter item is one n-gram."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    tokenized = items.select(
        col(id_column).alias("item_id"), tokenize_words(text_column).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, width))
    return tokenized.where(size("words") > 0).select(
        "item_id", explode(ngrams).alias("terms")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Report each document's overlap with the benchmark items.

    The output has the id, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``items`` must have ``item_id`` and ``text``. A word is a hit if it falls within a match of any
    ``width``-word item n-gram, allowing up to ``slop`` intervening words. A document is
    contaminated if it has any hits and they make up at least ``percent`` percent of its words.

    Null texts in either input have no words. Every row gets its own result, even if its id is null
    or duplicated. ``item_ids`` is sorted and deduplicated; an item with a null id produces hits but
    is not listed. If ``items`` is empty there are no hits. Other columns are ignored.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as stage_result:
        index = stage(build_index(docs, id_column, text_column), "index")
        ngrams = build_item_ngrams(items, width)
        distinct_ngrams = ngrams.select("terms").distinct()
        queries = stage(
            distinct_ngrams.withColumn("query_id", monotonically_increasing_id()),
            "windows",
        )
        query_items = stage(
            ngrams.join(queries, "terms").select("query_id", "item_id"), "owners"
        )
        matches = stage(search(index, queries, slop), "matches")

        matched_items = (
            skew_aware_join(
                matches, query_items, ["query_id"], spread_by=DOCUMENT_KEY, how="inner"
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        n_hit = coalesce("n_hit", lit(0))
        report = (
            get_indexed_documents(index)
            .join(_count_covered_words(matches), list(DOCUMENT_KEY), "left")
            .join(matched_items, list(DOCUMENT_KEY), "left")
            .select(
                col("key.id").alias(id_column),
                "key.text_hash",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )
        return stage_result(report, "contamination")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    report = find_contamination(docs, items, id_column, text_column, **options)
    key_column = temp_column_name()
    join_key = struct(col(id_column).alias("id"), "text_hash").alias(key_column)
    contaminated = report.where("contaminated").select(join_key)
    return docs.join(
        contaminated,
        document_join_key(id_column, text_column) == col(key_column),
        "left_anti",
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by each document's match intervals, counting overlaps once."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("stop") - greatest("start", prev_max_stop), lit(0))
    return (
        matches.withColumn("added", newly_covered)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("added").alias("n_hit"))
    )
