"""Document language identification using a byte-level recurrent network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substring,
    when,
)

from tableferry.llm.batches import flat_bytes, iter_text_sub_batches
from tableferry.llm.frames import text_or_empty, hash_to_uniform, with_computed_columns
from tableferry.llm.gru import Network, TrainingConfig, train, windows

UNDETERMINED = "und"
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and its languages in label order. ``network`` is None if there are none."""

    languages: tuple[str, ...]
    network: Network | None


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(
    docs: DataFrame, sample_rows: int, excerpt_characters: int
) -> pa.Table:
    """Sample text excerpts stratified by language, with an equal quota of ``sample_rows`` each."""
    labeled_docs = docs.filter(col("lang").isNotNull())
    lang_counts = (
        labeled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    quota = max(1, sample_rows // max(1, len(lang_counts)))
    # Downsample during the scan to keep the shuffle near the sample size despite language skew.
    fractions = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([(1.2 * quota + 30) / count for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )
    text = text_or_empty()
    start = 1 + pmod(
        F.hash("doc_id"), greatest(length(text) - excerpt_characters + 1, lit(1))
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        labeled_docs.withColumn("draw", hash_to_uniform("doc_id", "text"))
        .filter(col("draw") < fractions[col("lang")])
        .select(
            "lang", "draw", substring(text, start, excerpt_characters).alias("text")
        )
        .filter(_has_letter(col("text")))
        .withColumn("place", row_number)
        .filter(col("place") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 8000,
    excerpt_characters: int = 1024,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Deterministically train a model to predict the non-null ``lang`` labels from ``text``.

    Training uses at most ``sample_rows`` documents, split equally across languages, and up to
    ``excerpt_characters`` from a random offset in each. Excerpts with no letters are skipped.
    """
    sample = _sample_excerpts(docs, sample_rows, excerpt_characters)
    if not len(sample):
        return LanguageModel((), None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    byte_windows, text_indices = windows(*flat_bytes(sample["text"].combine_chunks()))
    network = train(byte_windows, labels.indices.to_numpy()[text_indices], training)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over all bytes of the text.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und``
    and 0, as does every text if the model has no languages. Each prediction depends only on the
    row's text.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        languages = pa.array([UNDETERMINED, *model.languages])
        for texts in iter_text_sub_batches(batches):
            scores = np.zeros((len(texts), len(languages)))
            if model.network:
                scores[:, 1:] = model.network.label_texts(*flat_bytes(texts))
            yield languages.take(scores.argmax(axis=1)), np.minimum(
                scores.max(axis=1), 1
            )

    text = text_or_empty()
    input_col = when(_has_letter(text), text)
    return with_computed_columns(
        docs, input_col, predict_batches, "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose detected language scores at least ``min_score``."""
    scored_docs = with_language(docs.select("text", struct("*").alias("row")), model)
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_docs.filter(is_identified).select("row.*")
