"""Cluster failure messages into error families using k-means over TF-IDF vectors.

Messages differ mostly in the identifiers and numbers they contain. Stripping those reduces millions
of messages to a few distinct templates, and only the templates are clustered.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    sqrt,
)

from tableferry.functions.log_rows import is_failure
from tableferry.models.training import order_deterministically
from tableferry.operators.skew import skew_aware_join
from tableferry.sources.scratch import checkpoint_reliably

_NUM_HASH_FEATURES = 2**12
_NAME_OR_NUMBER = r"(?<!\S)[^\s0-9./]*+(?:[0-9/]|\.(?=\S))\S*+"


def tokenize_message(description: Column | str) -> Column:
    """Return a message's sorted, distinct words, excluding dotted names, paths and numbers."""
    text = regexp_replace(lower(description), _NAME_OR_NUMBER, "")
    return sort_array(array_distinct(regexp_extract_all(text, lit(r"[\p{L}_]++"), 0)))


def _cluster_messages(templates: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    num_clusters = min(num_clusters, templates.count())
    if num_clusters < 2:
        return templates.withColumn("cluster_id", lit(0))
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(
            k=num_clusters, seed=seed, weightCol="weight", predictionCol="cluster_id"
        ),
    ]
    return Pipeline(stages=stages).fit(templates).transform(templates)


def cluster_failures(
    log: DataFrame, num_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return each distinct failure message with its ``failures`` count and ``cluster_id``."""
    messages = checkpoint_reliably(
        log.filter(is_failure() & (col("description") != ""))
        .groupBy("description")
        .agg(count("*").alias("failures"))
        .withColumn("words", tokenize_message("description"))
    )
    # Square-root weighting favors common templates without letting them dominate rare ones.
    templates = messages.groupBy("words").agg(sqrt(count("*")).alias("weight"))
    clustered = _cluster_messages(
        order_deterministically(templates), num_clusters, seed
    )
    return skew_aware_join(
        messages, clustered.select("words", "cluster_id"), "words"
    ).drop("words")
