"""Train and apply a model that predicts the failure risk of newly opened conversations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyard.functions.values import NULL_PLACEHOLDER
from tallyard.operators.messages import FAILURE_OUTCOMES
from tallyard.operators.skew import skew_aware_join
from tallyard.session import create_local_df

FEATURES = ("firmware", "link_kind")


def build_conversation_features(
    endpoints_df: DataFrame, devices_df: DataFrame
) -> DataFrame:
    """Join endpoints to their peer devices to get the features known when a conversation opens."""
    peers_df = devices_df.withColumnRenamed("device_id", "peer_id")
    return skew_aware_join(
        endpoints_df, peers_df, ["peer_id"], ["conversation_id"]
    ).fillna(NULL_PLACEHOLDER)


def label_failures(conversations_df: DataFrame, endings_df: DataFrame) -> DataFrame:
    """Add the ``failed`` label, which is true if the conversation ended in a failure."""
    is_failure = coalesce(col("ending.outcome").isin(*FAILURE_OUTCOMES), lit(False))
    labelled_df = conversations_df.join(
        endings_df, "conversation_id", "left"
    ).withColumn("failed", is_failure)
    return labelled_df.drop("ending")


def train_risk_model(
    labelled_df: DataFrame, model_path: str, feature_columns: Sequence[str] = FEATURES
) -> None:
    """Fit a logistic regression on categorical string features and save it to a new path.

    Conversations with the same features and label are aggregated into one weighted row, so the full
    table is scanned once rather than once per iteration.
    """
    weighted_df = labelled_df.groupBy(
        *feature_columns, col("failed").cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    # A featureless pseudo-count of 0.5 per label keeps the fit defined if one label never occurs.
    pseudo_counts = [(0.0, 0.5), (1.0, 0.5)]
    prior_df = create_local_df(
        labelled_df.sparkSession, pseudo_counts, "label double, weight double"
    )
    training_df = weighted_df.unionByName(prior_df, allowMissingColumns=True).orderBy(
        *feature_columns, "label"
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(feature_columns),
                outputCol="features",
                numFeatures=1 << 15,
            ),
            LogisticRegression(
                weightCol="weight", regParam=0.01, tol=1e-4, family="binomial"
            ),
        ]
    )
    pipeline.fit(training_df).save(model_path)


def score_risk(conversations_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the failure probability predicted by the model saved at ``model_path``."""
    scored_df = PipelineModel.load(model_path).transform(conversations_df)
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return scored_df.select(*conversations_df.columns, risk.alias("risk"))
