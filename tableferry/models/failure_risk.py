"""Predict which objects are likely to fail migration, based on the migration log.

The model is a logistic regression over an object's hashed features: its type, storage location
and target. It never sees a command, status or message from the batch being scored.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    substring_index,
)

from tableferry.functions.log_rows import SUCCESS, is_real_run
from tableferry.functions.names import first_name_part
from tableferry.functions.values import lowered, or_empty
from tableferry.models.training import order_deterministically
from tableferry.operators.mapping import Policy

_NUM_HASH_FEATURES = 2**14
_RISK_DECIMALS = 4
# Regularization strength: a prior of about this many attempts in which a feature has no effect.
_PRIOR_ATTEMPTS = 2.0

# A mount or top-level directory, such as dbfs:/mnt/sales, or a scheme with its container or host.
_STORAGE_ROOT = r"\A[^/]*+(?:/[^/]*+){0,2}+"


def _build_feature_columns() -> dict[str, Column]:
    target = lower("target_table")
    action = Policy().action()
    return {
        "action": action,
        "kind": concat_ws(" ", action, "table_type", lower("table_provider")),
        "storage_root": regexp_extract(or_empty("table_location"), _STORAGE_ROOT, 0),
        "target_catalog": first_name_part(target),
        "target_database": substring_index(target, ".", 2),
    }


def train(log: DataFrame) -> PipelineModel:
    """Fit the model on the log's real-run attempts. Handles empty and single-class input."""
    features = _build_feature_columns()
    label = (col("status") != SUCCESS).cast("double").alias("label")
    weighted_examples = (
        log.filter(is_real_run())
        .withColumns(features)
        .groupBy(*features, label)
        .count()
    )
    dummy_examples = log.sparkSession.range(2).selectExpr(
        *["''"] * len(features), "double(id)", "1L"
    )
    examples = order_deterministically(weighted_examples.union(dummy_examples))
    total_weight = examples.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_ATTEMPTS / total_weight,
        standardization=False,
        maxIter=25,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model_path: str, attempts: DataFrame) -> DataFrame:
    """Return each target's predicted ``risk`` and, for comparison, whether it ``failed``."""
    risk = F.round(F.max(vector_to_array(col("probability"))[1]), _RISK_DECIMALS)
    return (
        PipelineModel.load(model_path)
        .transform(attempts.withColumns(_build_feature_columns()))
        .groupBy(lowered("target_table"))
        .agg(bool_or(col("status") != SUCCESS).alias("failed"), risk.alias("risk"))
    )


def score_latest_batch(log: DataFrame, model_path: str) -> DataFrame:
    """Train on all batches before the latest real-run batch, save the model, and score that batch.

    ``model_path`` must not exist yet. Later runs can pass it to :func:`score` to reuse the model.
    """
    attempts = log.filter(is_real_run())
    batch_id = col("batch_id")
    latest_batch_id = lit(attempts.agg(F.max(batch_id)).first()[0])
    train(attempts.filter(batch_id < latest_batch_id)).save(model_path)
    return score(model_path, attempts.filter(batch_id == latest_batch_id))
