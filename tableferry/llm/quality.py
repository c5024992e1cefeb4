"""Score document quality with an additive model over document-level text features.

The texts are read once, by :func:`with_text_features`. Fitting and scoring need only those
features, so no text is ever shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableferry.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tableferry.llm.batches import flat_bytes, iter_text_sub_batches
from tableferry.llm.frames import (
    text_or_empty,
    hash_to_uniform,
    with_computed_columns,
    workspace,
)
from tableferry.llm.text_features import FEATURES, extract_text_features


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def with_text_features(docs: DataFrame) -> DataFrame:
    """Add ``features``, in the order of ``FEATURES``. Null or empty text produces all zeros."""

    def compute_features(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in iter_text_sub_batches(batches):
            features = extract_text_features(*flat_bytes(texts))
            yield [
                pa.ListArray.from_arrays(
                    np.arange(len(features) + 1) * len(FEATURES), features.ravel()
                )
            ]

    return with_computed_columns(
        docs, text_or_empty(), compute_features, "features array<float>"
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a binary classifier on the ``quality`` column of ``labels``, joined on ``doc_id``.

    Trains on a deterministic sample of at most ``sample_rows`` labelled documents. Labels other
    than 0 or 1, including nulls, are ignored, and duplicate rows count once. If no labels remain,
    the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    examples = (
        features_df.select("doc_id", "features").join(valid_labels, "doc_id").distinct()
    )
    with workspace(features_df.sparkSession) as store:
        examples = store(examples.withColumn("draw", hash_to_uniform("doc_id")))
        # Downsample before the limit so that each task does not send a full sample of its own.
        downsampled = examples.filter(
            col("draw") * examples.count() < 1.1 * sample_rows + 30
        )
        sample = (
            downsampled.orderBy("draw", "quality", "features")
            .limit(sample_rows)
            .toArrow()
        )
    features = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_additive_model(
        features, sample["quality"].to_numpy().astype(float), config
    )


def with_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of quality 1, and ``predicted``, 1 when ``score >= 0.5``.

    Scores depend only on ``features``, so identical texts get identical scores.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [model.probabilities(_to_feature_matrix(features))] for features in batches
        )

    scored = with_computed_columns(
        features_df, col("features"), score_batches, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
