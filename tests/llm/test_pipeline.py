"""End-to-end tests of the pipeline stages on a corpus with known defects and edge-case rows."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tableferry.llm.frames import materialize
from tableferry.llm.pieces import TOKEN_ID
from tableferry.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(999, 60)
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 150, lang), lang, "hot" if n % 2 else f"source {n % 4}", 0)
    for n, lang in enumerate(["en", "de", "fr"] * 40)
]
DIRTY_DOCUMENTS = [
    (200, None, "en", "hot"),
    (201, "", None, None),
    (202, "12 + 34 = 46", "de", "hot"),
    (203, CLEAN_DOCUMENTS[0][1], "en", "hot"),
    (204, replace_random_words(CLEAN_DOCUMENTS[3][1], 1, 0), "en", None),
    (205, f"{generate_text(205)} <{PASSAGE}>", None, None),
    (206, f"{generate_text(206)} [{PASSAGE}]", "en", None),
    (207, PASSAGE, "en", "hot"),
    (None, generate_text(208), "en", None),
    CLEAN_DOCUMENTS[5],
]


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark):
    docs = with_conflicting_columns(
        make_documents(spark, *CLEAN_DOCUMENTS, *DIRTY_DOCUMENTS)
    )
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
        assert_conflicting_columns_preserved(stage_outputs[-1])
    identified, deduplicated, trimmed, resampled, encoded = stage_outputs

    def count_ids(rows: list) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(CLEAN_DOCUMENTS + DIRTY_DOCUMENTS) - count_ids(
        identified
    ) == Counter([200, 201, 202])
    assert count_ids(identified) - count_ids(deduplicated) == Counter([5, 203, 204])
    assert count_ids(deduplicated) - count_ids(trimmed) == Counter([207])
    texts = {row.doc_id: row.text for row in trimmed}
    assert texts == {
        row.doc_id: row.text for row in deduplicated if row.doc_id != 207
    } | {206: f"{generate_text(206)} []"}
    assert all(row.n_chars == len(row.text) for row in trimmed)

    def count_words(rows: list) -> int:
        return sum(len(row.text.split()) for row in rows)

    assert set(resampled) <= set(trimmed) and max(count_ids(resampled).values()) == 2
    assert abs(count_words(resampled) - 1.5 * count_words(trimmed)) <= 4 * 75

    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert count_ids(encoded) == count_ids(resampled)
    for row in encoded:
        expected = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, TOKEN_ID).tolist() == expected


def test_run_handles_empty_input(spark, tmp_path):
    make_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
