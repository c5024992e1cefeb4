"""Queries that run the LLM operators on a data directory and return compact per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
)

from tableferry.llm import mixing
from tableferry.llm.bpe import Vocabulary, with_tokens
from tableferry.llm.embedding_duplicates import with_embedding_groups
from tableferry.llm.frames import materialize
from tableferry.llm.language import fit_language_model, with_language
from tableferry.llm.near_duplicates import with_duplicate_classes
from tableferry.llm.pieces import LibraryEncoder
from tableferry.llm.quality import fit_quality_model, with_quality, with_text_features
from tableferry.llm.repeats import with_repeats_removed
from tableferry.llm.token_files import read_token_files, write_token_files
from tableferry.operators.skew import ensure_parallelism
from tableferry.sources.datasets import read_dataset
from tableferry.sources.scratch import create_staging_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_dataset(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate matching the third of document ids held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def compute_standard_mix_thresholds(sizes: DataFrame) -> DataFrame:
    """Compute thresholds, assigning ``SOURCE_WEIGHTS`` round-robin by source name, nulls last."""
    # The unpartitioned window is safe because there is only one row per source.
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    sources = mixing.compute_source_sizes(sizes).withColumn("weight", weight)
    return mixing.compute_hash_thresholds(
        sizes, mixing.with_targets(sources, MIX_SHARE, MAX_REPEATS)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps it."""
    classes = with_duplicate_classes(read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the labels that are not held out."""
    features_df = with_text_features(read_documents(spark, data_dir))
    features_df = materialize(features_df.select("doc_id", "features"))
    labels = read_dataset(spark, data_dir, "labels").filter(~is_held_out())
    scored = with_quality(features_df, fit_quality_model(features_df, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, and its source's target."""
    sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    return mixing.with_copy_counts(
        sizes, compute_standard_mix_thresholds(sizes)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return with_tokens(read_documents(spark, data_dir), vocabulary, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = folder or create_staging_folder(spark)
    encoder = LibraryEncoder(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    write_token_files(
        read_dataset(spark, data_dir, "documents"), folder, encoder, END_OF_DOCUMENT
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return with_repeats_removed(read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on documents that are not held out."""
    docs = read_documents(spark, data_dir)
    predictions = with_language(docs, fit_language_model(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate link count, component and representative flag."""
    groups = with_embedding_groups(read_dataset(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")
