"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from tableferry.llm.bpe import Vocabulary, with_tokens
from tableferry.llm.frames import materialize
from tableferry.llm.language import fit_language_model, filter_by_language_score
from tableferry.llm.mixing import compute_document_sizes, resample_documents
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.queries import (
    WORD_TOKENIZER,
    compute_standard_mix_thresholds,
    get_tokenizer_path,
)
from tableferry.llm.repeats import drop_repeats
from tableferry.operators.skew import ensure_parallelism
from tableferry.sources.datasets import read_dataset


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match.

    The model is trained on the ``lang`` column. If there are no labels, all documents are kept.
    """
    docs = ensure_parallelism(docs, "doc_id")
    model = fit_language_model(docs)
    return filter_by_language_score(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate passages and drop documents that become empty."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeats(ensure_parallelism(docs, "doc_id")).withColumn(
        "n_chars", length
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source meets its target share of words."""
    return resample_documents(
        docs, compute_standard_mix_thresholds(compute_document_sizes(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and a SHA-256 hash of the decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path(WORD_TOKENIZER))
    encoded_df = with_tokens(
        ensure_parallelism(docs, "doc_id"), vocabulary, decode=True
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, materializing to Parquet between stages."""
    docs = read_dataset(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
