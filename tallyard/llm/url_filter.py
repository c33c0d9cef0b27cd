"""URL filtering with explicit allow/block rules and a trained classifier as the fallback."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    upper,
    when,
)

from tallyard.llm.frames import ascii_lower, temp_column_name, sanitize_text

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``example.com/de/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a lowercase host and a path."""
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 2)


def fit_url_model(
    labelled_df: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    num_features: int = 1 << 16,
    reg_param: float = 0.001,
) -> LogisticRegressionModel:
    """Fit a logistic regression on the hashed character n-grams of host and path.

    ``label_column`` is boolean or 0/1, with true meaning blocked. Rows with a null URL or label are
    dropped. If no rows remain the model blocks nothing, and if all have the same label it always
    predicts that label. The model has ``num_features`` weights regardless of input size, and can be
    persisted with ``save``.
    """
    df = labelled_df.select(
        col(url_column).alias("url"), col(label_column).cast("double").alias("label")
    ).dropna()
    if df.isEmpty():
        df = df.sparkSession.range(1).select(
            lit("").alias("url"), lit(0.0).alias("label")
        )
    train_df = _with_ngram_features(
        df, extract_host("url"), extract_path("url"), num_features, "features"
    )
    return LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30
    ).fit(train_df)


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``, without a shuffle.

    The longest matching rule takes precedence; ties go to the longer host, then to the block rule.
    If no rule matches, ``rule`` is null and the URL is blocked when its probability is at least
    ``threshold``. A null URL, or one without ``://``, is classified with an empty host and path.
    Rows are classified independently, and existing columns with these names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host = col("host")
    path = col("path")
    features_column = temp_column_name()
    probability_column = temp_column_name()
    parsed_df = pages.withColumns(
        {"host": extract_host(url_column), "path": extract_path(url_column)}
    )
    column_params = {
        model.featuresCol: features_column,
        model.probabilityCol: probability_column,
    }
    disabled_outputs = {model.rawPredictionCol: "", model.predictionCol: ""}
    scored_df = model.transform(
        _with_ngram_features(parsed_df, host, path, model.numFeatures, features_column),
        {**column_params, **disabled_outputs},
    )

    probability = vector_to_array(col(probability_column))[1]
    model_verdict = when(probability >= threshold, BLOCK).otherwise(ALLOW)
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    rule_conditions = [(rule.fits(host, path), rule) for rule in sorted_rules]
    no_rule = lit(None).cast("string")
    return scored_df.withColumns(
        {
            "rule": coalesce(
                *(when(matches, rule.name) for matches, rule in rule_conditions),
                no_rule,
            ),
            "block_probability": probability,
            "verdict": coalesce(
                *(when(matches, rule.verdict) for matches, rule in rule_conditions),
                model_verdict,
            ),
        }
    ).drop(features_column, probability_column)


def _with_ngram_features(
    df: DataFrame, host: Column, path: Column, num_features: int, output_column: str
) -> DataFrame:
    """Add a feature vector of hashed character n-grams from the host and path.

    Host and path share a feature space, so weights learned on one also apply to the other. Host
    n-grams are repeated in uppercase so the model can still tell which part a word occurs in.
    """
    padded_host = concat(lit("."), host, lit("."))
    parts = [padded_host, upper(padded_host), lower(concat(path, lit("/")))]
    ngram_patterns = [lit(f"(?s)(?=(.{{{length}}}))") for length in NGRAM_SIZES]
    ngrams_column = temp_column_name()
    ngram_arrays = [
        regexp_extract_all(part, pattern)
        for part in parts
        for pattern in ngram_patterns
    ]
    hashing_tf = HashingTF(
        numFeatures=num_features,
        binary=True,
        inputCol=ngrams_column,
        outputCol=output_column,
    )
    return hashing_tf.transform(
        df.withColumn(ngrams_column, concat(*ngram_arrays))
    ).drop(ngrams_column)
