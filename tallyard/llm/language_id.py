"""Language identification with one interpolated Kneser-Ney character model per language.

Text is normalized to lowercase letters, with each run of other characters collapsed to one space.
The language with the lowest cross-entropy (bits per character) is predicted, and the text is
rejected if that cross-entropy exceeds the language's calibrated threshold.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)

from tallyard.llm.arrays import SLICE_SIZE, RaggedArray, look_up, mix
from tallyard.llm.frames import (
    ColumnBatch,
    map_batches,
    temp_column_name,
    sanitize_text,
    with_arrow_columns,
)
from tallyard.session import collect_bounded
from tallyard.sources.scratch import stage, temporary_stages

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# An n-gram packs NGRAM_ORDER symbols into a 64-bit integer, with the last in the lowest bits.
NGRAM_ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")
_CALIBRATION_INTERVAL = 5
# Length in symbols at which sampling noise affects cross-entropy as much as the topic does.
_SHORT_TEXT_LENGTH = 50


@dataclass(frozen=True)
class CharNgramModel:
    """Character n-gram model: ``P(c | h) = share(hc) + reserve(h) * P(c | h[1:])``.

    ``shares`` holds the discounted probabilities and ``reserves`` the backoff weights for all
    orders, aligned with the sorted hash arrays ``grams`` and ``contexts`` respectively.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    reserves: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> CharNgramModel:
        """Build a smoothed model from highest-order counts; lower orders use continuation counts."""
        discounted_probs, backoff_weights = [], []
        for order in range(NGRAM_ORDER, 0, -1):
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
            )
            contexts, context_idx, n_successors = np.unique(
                grams >> np.uint64(SYMBOL_BITS), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.append((grams, (counts - discount) / totals[context_idx]))
            backoff_weights.append((contexts, discount * n_successors / totals))
            grams, counts = np.unique(
                _ngram_suffix(grams, order - 1), return_counts=True
            )
        return cls(*_sort_by_hash(discounted_probs), *_sort_by_hash(backoff_weights))

    def probabilities(self, levels: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        """Return the probability of each n-gram's last symbol, given :func:`build_suffix_levels` output."""
        probs = np.array([0.5**SYMBOL_BITS])
        for grams, contexts, suffix_idx in levels:
            backoff = look_up(self.contexts, self.reserves, contexts, 1)
            probs = (
                look_up(self.grams, self.shares, grams, 0) + backoff * probs[suffix_idx]
            )
        return probs


@dataclass(frozen=True)
class LanguageModels:
    """Models returned by :func:`fit_language_models`, stored as plain arrays so they can be pickled.

    For each language, ``usual`` is the median cross-entropy of held-out texts and ``margins`` is
    the maximum excess allowed for a long text. ``sharpness`` is the inverse temperature used to
    convert cross-entropy differences into scores.
    """

    languages: tuple[str, ...]
    models: tuple[CharNgramModel, ...]
    usual: np.ndarray
    margins: np.ndarray
    sharpness: float = 1.0

    def cross_entropies(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's symbol count and its bits per symbol under each language model."""
        grams = extract_char_ngrams(texts)
        encoded = pa.array(mix(grams.values)).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        unique_grams = np.empty(len(encoded.dictionary), np.uint64)
        unique_grams[indices] = grams.values

        levels = build_suffix_levels(unique_grams)
        bits = np.empty((len(texts), len(self.models)))
        for lang_idx, model in enumerate(self.models):
            bits[:, lang_idx] = grams.sums(
                (-np.log2(model.probabilities(levels)))[indices], float
            )
        return grams.lengths, bits / np.maximum(grams.lengths, 1)[:, None]

    def judge(self, texts: RaggedArray) -> ColumnBatch:
        """Return each text's predicted language, score, cross-entropy and rejection flag."""
        sizes, entropies = self.cross_entropies(texts)
        is_empty = sizes == 0
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                is_empty,
            )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        scores = _compute_posteriors(sizes, entropies, self.sharpness).max(axis=1)
        is_outlier = (
            _excess_entropy(sizes, min_entropy, self.usual[best_idx])
            > self.margins[best_idx]
        )
        predictions = np.array([*self.languages, UNDETERMINED], object)[
            np.where(is_empty, -1, best_idx)
        ]
        return (
            predictions,
            np.where(is_empty, 0, scores),
            pa.array(min_entropy, mask=is_empty),
            is_empty | is_outlier,
        )


def fit_language_models(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 2_000,
    grams_per_language: int = 100_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Train one model per label, then calibrate scores and rejection thresholds on held-out texts.

    At most ``texts_per_language`` distinct, untruncated texts are sampled per label by text hash,
    so duplicate rows carry no extra weight. Each model keeps its ``grams_per_language`` most
    frequent n-grams, which bounds the data sent to the executors.

    Each language's threshold rejects at most roughly ``false_rejection_rate`` of its own texts.
    The threshold is also no lower than twice their median cross-entropy, or the midpoint between
    that median and the closest other language's, whichever is smaller. Rows with a null label or
    no letters do not contribute to training. Empty input produces models with no languages.
    """
    rows = labelled.select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).where(col("lang").isNotNull())
    with temporary_stages(labelled.sparkSession):
        sample = stage(
            _sample_per_language(rows, texts_per_language), "language-sample"
        )
        is_holdout = col("place") % _CALIBRATION_INTERVAL == 0
        models = _train_models(sample.where(~is_holdout), grams_per_language)
        return _calibrate(models, sample.where(is_holdout), false_rejection_rate)


def identify_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits per symbol) and ``rejected``.

    Each row is classified independently on its full text, without a shuffle. Existing columns with
    these names are replaced. Ties go to the language whose name sorts first. Null texts and texts
    without letters are labelled ``und`` with score 0 and rejected. If ``models`` has no languages,
    every text is labelled ``und`` and only those without letters are rejected.
    """
    return with_arrow_columns(
        docs,
        sanitize_text(text),
        lambda column: map(
            models.judge, RaggedArray.from_bytes(column).slices(2 * SLICE_SIZE)
        ),
        "lang_pred string, score double, cross_entropy double, rejected boolean",
    )


def drop_rejected(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Filter out rows rejected by :func:`identify_language`, leaving all columns unchanged."""
    struct_col = temp_column_name()
    packed = docs.select(struct("*").alias(struct_col), col(text).alias("text"))
    return (
        identify_language(packed, models)
        .where(~col("rejected"))
        .select(f"{struct_col}.*")
    )


def extract_char_ngrams(texts: RaggedArray) -> RaggedArray:
    """Return the n-gram ending at each symbol of each text; texts without letters have none."""
    symbols = _extract_symbols(texts)
    grams = symbols.values.astype(np.uint64)
    starts = symbols.offsets[:-1][symbols.lengths > 0]
    lagged = symbols.values
    for lag in range(1, NGRAM_ORDER):
        lagged = np.roll(lagged, 1)
        lagged[starts] = _SPACE
        grams |= lagged.astype(np.uint64) << np.uint64(lag * SYMBOL_BITS)
    return RaggedArray(grams, symbols.offsets)


def build_suffix_levels(grams: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Build one level per n-gram order, lowest order first.

    Each level holds n-gram hashes, context hashes and each suffix's index in the previous level.
    """
    levels = []
    for order in range(NGRAM_ORDER, 0, -1):
        suffixes, suffix_idx = np.unique(
            _ngram_suffix(grams, order - 1), return_inverse=True
        )
        levels.insert(0, (mix(grams), mix(grams >> np.uint64(SYMBOL_BITS)), suffix_idx))
        grams = suffixes
    return levels


def _extract_symbols(texts: RaggedArray) -> RaggedArray:
    """Return each text's lowercased letters and combining marks, with a space after each run."""
    padded_bytes = np.insert(texts.values, texts.offsets[1:], _SPACE).tobytes()
    code_points = np.frombuffer(
        padded_bytes.decode().encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    counts = np.bincount(code_points)
    symbol_lookup = np.full(len(counts), _SPACE, np.uint16)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lower = ord(chr(code_point).lower()[0])
            # Map letters outside the BMP into the surrogate range, which valid text never uses.
            symbol_lookup[code_point] = (
                lower if lower <= 0xFFFF else 0xD800 + lower % 0x800
            )
            is_letter[code_point] = category == "L"

    lengths = pc.utf8_length(texts.to_bytes().view(pa.string())).to_numpy() + 1
    symbols = RaggedArray.from_lengths(symbol_lookup[code_points], lengths)
    has_letter = np.logical_or.reduceat(is_letter[code_points], symbols.offsets[:-1])
    in_word = symbols.values != _SPACE
    return symbols.where(
        (in_word | np.roll(in_word, 1)) & np.repeat(has_letter, lengths)
    )


def _ngram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & np.uint64((1 << length * SYMBOL_BITS) - 1)


def _sort_by_hash(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*parts))
    hashes = mix(keys)
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _excess_entropy(
    sizes: np.ndarray, entropies: np.ndarray, baseline: np.ndarray | float
) -> np.ndarray:
    """Return the cross-entropy in excess of ``baseline``, scaled down for short texts."""
    return (entropies - baseline) / np.sqrt(
        1 + _SHORT_TEXT_LENGTH / np.maximum(sizes, 1)
    )


def _compute_posteriors(
    sizes: np.ndarray, entropies: np.ndarray, sharpness: float
) -> np.ndarray:
    entropy_gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * np.sqrt(sizes)[:, None] * entropy_gaps)
    return odds / odds.sum(axis=1, keepdims=True)


def _sample_per_language(rows: DataFrame, max_texts: int) -> DataFrame:
    """Sample and rank up to ``max_texts`` distinct texts per language; only sampled texts are shuffled."""
    distinct_counts = rows.groupBy("lang").agg(approx_count_distinct("text"))
    totals = collect_bounded(distinct_counts, MAX_LANGUAGES, "languages")
    rates = [
        lit(value) for lang, total in totals for value in (lang, max_texts / total)
    ]
    rate = try_element_at(create_map(*rates), "lang") if rates else lit(0)
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    rank = row_number().over(Window.partitionBy("lang").orderBy(hash_fraction, "text"))
    sampled = rows.where(hash_fraction < rate).distinct()
    return sampled.withColumn("place", rank).where(col("place") <= max_texts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for texts in RaggedArray.from_bytes(lang_texts).slices(2 * SLICE_SIZE):
                grams, counts = np.unique(
                    extract_char_ngrams(texts).values, return_counts=True
                )
                yield pa.repeat(lang, len(grams)), grams.view(np.int64), counts


def _train_models(sample: DataFrame, grams_per_language: int) -> LanguageModels:
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    counts = (
        map_batches(sample, _count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= grams_per_language)
        .toArrow()
    )
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    tables = (counts.filter(pc.equal(counts["lang"], lang)) for lang in languages)
    models = tuple(
        CharNgramModel.from_counts(
            table["gram"].to_numpy().view(np.uint64), table["count"].to_numpy()
        )
        for table in tables
    )
    return LanguageModels(
        languages, models, np.zeros(len(models)), np.full(len(models), np.inf)
    )


def _compute_cross_entropies(
    models: LanguageModels, column: pa.Array
) -> Iterator[ColumnBatch]:
    for texts in RaggedArray.from_bytes(column).slices(2 * SLICE_SIZE):
        sizes, entropies = models.cross_entropies(texts)
        yield sizes, entropies.tolist()


def _calibrate(
    models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Fit rejection thresholds and sharpness; a language with no held-out texts rejects nothing."""
    known_rows = holdout.where(col("lang").isin(*models.languages))
    scored = (
        with_arrow_columns(
            known_rows,
            col("text"),
            partial(_compute_cross_entropies, models),
            "n int, bits array<double>",
        )
        .where(col("n") > 0)
        .select("lang", "n", "bits")
        .toArrow()
    )
    if not scored.num_rows:
        return models
    sizes = scored["n"].to_numpy()
    entropies = pc.list_flatten(scored["bits"]).to_numpy().reshape(len(sizes), -1)
    labels = pc.index_in(scored["lang"], pa.array(models.languages)).to_numpy()

    medians = models.usual.copy()
    margins = models.margins.copy()
    unique_labels = np.unique(labels)
    for lang_idx in unique_labels:
        is_lang, bits = labels == lang_idx, entropies[:, lang_idx]
        medians[lang_idx] = np.median(bits[is_lang])
        other_medians = [
            np.median(bits[labels == other])
            for other in unique_labels
            if other != lang_idx
        ]
        min_margin = min(
            medians[lang_idx],
            (min(other_medians, default=np.inf) - medians[lang_idx]) / 2,
        )
        excess = _excess_entropy(sizes[is_lang], bits[is_lang], medians[lang_idx])
        margins[lang_idx] = max(
            np.quantile(excess, 1 - false_rejection_rate, method="higher"), min_margin
        )

    def log_loss(sharpness: float) -> float:
        label_probs = _compute_posteriors(sizes, entropies, sharpness)[
            np.arange(len(labels)), labels
        ]
        # The last term is a prior that keeps scores finite when no held-out text is misclassified.
        return -np.log(label_probs + 1e-9).sum() + sharpness

    sharpness = float(min(np.geomspace(0.01, 10, 31), key=log_loss))
    return replace(models, usual=medians, margins=margins, sharpness=sharpness)
