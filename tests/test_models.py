"""Tests for the ML models: holdout accuracy, reproducibility and target leakage."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tableferry.models.catalog_suggestion import suggest_catalogs
from tableferry.models.error_families import cluster_failures
from tableferry.models.failure_risk import score, score_latest_batch
from tableferry.operators.mapping import to_moves
from tableferry.queries import learning
from tableferry.schemas import MAPPING, MIGRATION_LOG, OBJECT_LISTING
from tableferry.sources.datasets import read_dataset
from tests.support import to_multiset, create_df, make_log_row, move, run_sql


def compute_auc(scored_pdf: pd.DataFrame) -> float:
    failure_count = scored_pdf.failed.sum()
    ranks = scored_pdf.risk.rank()
    concordant_pairs = (
        ranks[scored_pdf.failed].sum() - failure_count * (failure_count + 1) / 2
    )
    return concordant_pairs / failure_count / (len(scored_pdf) - failure_count)


def test_risk_model_ranks_latest_batch_without_target_leakage(
    spark, data_dir, tmp_path
):
    scored_df = learning.failure_risk_model(spark, data_dir)
    scored_pdf = scored_df.toArrow().to_pandas()
    assert compute_auc(scored_pdf) > 0.85
    assert ((scored_pdf.risk - scored_pdf.failed) ** 2).mean() < scored_pdf.failed.var(
        ddof=0
    )

    log_df = read_dataset(spark, data_dir, "migration_log")
    is_latest_batch = (
        col("batch_id") == log_df.where("NOT dry_run").agg(F.max("batch_id")).first()[0]
    )
    masked_columns = {
        name: when(is_latest_batch, "hidden").otherwise(col(name))
        for name in ("status", "command", "description")
    }
    masked_scores_df = score_latest_batch(
        log_df.withColumns(masked_columns).repartition(3), str(tmp_path / "model")
    )
    assert to_multiset(masked_scores_df.drop("failed")) == to_multiset(
        scored_df.drop("failed")
    )


def test_model_without_training_data_is_saved_and_scores_unseen_rows(spark, tmp_path):
    log_df = create_df(
        spark, MIGRATION_LOG, make_log_row("Odd Name", "ERROR", 1, table_type=None)
    )
    model_dir = str(tmp_path / "model")
    assert score_latest_batch(log_df, model_dir).collect() == [("odd name", True, 0.5)]
    unseen_df = create_df(
        spark, MIGRATION_LOG, make_log_row("c.d.t", "SUCCESS", 2, table_location="x:/y")
    )
    assert score(model_dir, unseen_df).collect() == [("c.d.t", False, 0.5)]


def test_error_clusters_match_error_codes_and_are_deterministic(spark, data_dir):
    clustered_df = learning.error_clusters(spark, data_dir)
    message_counts_sql = """
        SELECT description, count(*) FROM migration_log
        WHERE status NOT IN ('SUCCESS', 'DRY_RUN', '') AND description <> '' GROUP BY ALL
    """
    assert to_multiset(clustered_df.drop("cluster_id")) == to_multiset(
        run_sql(data_dir, message_counts_sql)
    )

    clustered_pdf = clustered_df.toArrow().to_pandas()
    assert clustered_pdf.cluster_id.between(0, 15).all()
    code_counts = clustered_pdf.groupby(
        ["cluster_id", clustered_pdf.description.str.extract(r"\[([A-Z_]+)\]")[0]]
    ).size()
    assert code_counts.groupby("cluster_id").max().sum() > 0.8 * code_counts.sum()

    repartitioned_df = read_dataset(spark, data_dir, "migration_log").repartition(3)
    assert to_multiset(cluster_failures(repartitioned_df)) == to_multiset(clustered_df)


def test_error_clustering_handles_few_or_no_messages(spark):
    messages = ("disk full", "disk full 7", "access denied", "no such table", "42")
    log_df = create_df(
        spark,
        MIGRATION_LOG,
        *(
            make_log_row("c.d.t", "ERROR", 1, description=message)
            for message in messages
        ),
    )
    cluster_ids = {
        row.description: row.cluster_id for row in cluster_failures(log_df).collect()
    }
    assert (
        len(set(cluster_ids.values())) == 4
        and cluster_ids["disk full"] == cluster_ids["disk full 7"]
    )

    tokenless_row = make_log_row("c.d.t", "ERROR", 1, description="42 a.b")
    assert cluster_failures(
        create_df(spark, MIGRATION_LOG, tokenless_row, tokenless_row)
    ).collect() == [("42 a.b", 2, 0)]
    assert cluster_failures(
        create_df(spark, MIGRATION_LOG, make_log_row("c.d.t", "ERROR", 1))
    ).isEmpty()


def test_catalog_suggestions_meet_accuracy_threshold(spark, data_dir):
    suggestions_pdf = (
        learning.target_catalog_suggestion(spark, data_dir).toArrow().to_pandas()
    )
    mapped_pdf = suggestions_pdf.dropna(subset="mapped_catalog")
    assert (mapped_pdf.suggested_catalog == mapped_pdf.mapped_catalog).mean() > 0.9
    assert suggestions_pdf.suggested_catalog.isin(mapped_pdf.mapped_catalog).all()
    assert suggestions_pdf.confidence.between(0, 1).all()


def get_suggestions(spark, catalogs: dict[str, str | None]) -> dict[str, tuple]:
    listing_df = create_df(
        spark, OBJECT_LISTING, *((*name.split("."), False) for name in catalogs)
    )
    mapping_rows = (
        move(name, f"{catalog}.{name}") for name, catalog in catalogs.items() if catalog
    )
    suggestions = suggest_catalogs(
        to_moves(create_df(spark, MAPPING, *mapping_rows)), listing_df
    ).collect()
    return {f"{row.db_name}.{row.table_name}": row[3:] for row in suggestions}


def test_suggestion_excludes_own_mapping_and_uses_database_names(spark):
    base_mapping = {
        "pay_eu.a": "finance",
        "pay_us.a": "finance",
        "web_eu.a": "growth",
        "web_us.a": "growth",
        "web_us.b": "growth",
        "web_asia.a": None,
    }
    baseline = get_suggestions(spark, {**base_mapping, "pay_asia.only": "growth"})
    relabeled = get_suggestions(spark, {**base_mapping, "pay_asia.only": "unique"})
    assert baseline["pay_asia.only"] == relabeled["pay_asia.only"]
    assert baseline["pay_asia.only"][0] == "finance"
    assert baseline["web_asia.a"][0] == "growth"


def test_sole_mapped_object_gets_no_suggestion(spark):
    suggestions = get_suggestions(spark, {"a.t": "main", "b.t": None})
    assert suggestions == {"a.t": (None, 0.0), "b.t": ("main", 1.0)}
