"""Synthetic documents, edge cases and reference implementations for corpus operator tests."""

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tableferry.llm.batches import flat_bytes
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names used by the operators themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key found result score kept removed signature digest features size copies target hash "
    "threshold label rule host start a.b"
).split()

_SYLLABLES = {
    "en": "th an er ing wh ly ble on ea sh".split(),
    "de": "sch ein ung keit ü ver tz pf ä lich".split(),
    "fr": "eau é oi que ment è aux ç ier elle".split(),
    "ru": "ст но ова ие пр ль ен ть ка щи".split(),
}

_EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\0"),
    *(
        "'s",
        "'LL",
        "the",
        "aaaaa",
        "24",
        ",",
        ".",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "中文",
        "🙂",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<", "</w>"),
]
_TEXT_FRAGMENTS = (
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.just(" ") | st.text(max_size=4)
)
EDGE_CASE_TEXTS = st.lists(_TEXT_FRAGMENTS).map("".join)


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    """Generate sentences of synthetic words from the given language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, *rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def assert_conflicting_columns_preserved(rows: list, *replaced_columns: str) -> None:
    """Assert that each extra column appears once and that only ``replaced_columns`` changed."""
    assert rows
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == set(
            replaced_columns
        )


def flatten_texts(texts: Iterable[str | bytes]) -> tuple[np.ndarray, np.ndarray]:
    return flat_bytes(pa.array(list(texts), pa.binary()))


def reference_component_labels(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_repeats(texts: dict[int, str], length: int) -> dict[int, tuple]:
    """Return each document's duplicate byte spans and the bytes left after removing them."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
            seen.add(data[offset : offset + length])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results
