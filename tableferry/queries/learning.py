"""Machine learning reports based on the migration log and the current mapping."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.models import catalog_suggestion, error_families, failure_risk
from tableferry.operators.mapping import get_valid_moves
from tableferry.sources.datasets import read_dataset, read_datasets
from tableferry.sources.scratch import generate_scratch_path


def failure_risk_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train a failure risk model on earlier batches, save it and score the latest batch."""
    log = read_dataset(spark, data_dir, "migration_log")
    return failure_risk.score_latest_batch(
        log, model_folder or generate_scratch_path(spark, "risk_model")
    )


def error_clusters(spark: SparkSession, data_dir: str, families: int = 16) -> DataFrame:
    """Cluster free-text error messages so that each root cause is triaged once."""
    return error_families.cluster_failures(
        read_dataset(spark, data_dir, "migration_log"), families
    )


def target_catalog_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target catalog for every object to fill mapping gaps and flag anomalies."""
    mapping, listing = read_datasets(spark, data_dir, "table_mapping", "object_listing")
    return catalog_suggestion.suggest_catalogs(get_valid_moves(mapping), listing)
