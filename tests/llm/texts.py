"""Synthetic texts and DataFrames for testing the text operators."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyard.session import create_local_df

SYLLABLES = {
    "en": "the ing st er on an wh ly ea ou".split(),
    "de": "sch ung ein ver ich ü ß ge heit au".split(),
    "es": "ción que ñ os as ll ado mente rr ue".split(),
}

# Fragments that tokenizers and word splitters often mishandle.
FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\u00a0\u2003\u3000'relsA1!\x00İΣß漢😀",
    *["  ", "'s", "'re", "'ll", "'S", "the", "ing", "aaaa", "23", ".."],
    *["é", "é", "̣"],
    *[
        "\u1100\u1161\u11a8",
        "=\u0338",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "oftext|>",
    ],
]


def generate_text(rng: Random, word_count: int, lang: str = "en") -> str:
    """Generate random pseudo-words from syllables typical of the given language."""
    syllables = SYLLABLES[lang]
    pseudo_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(pseudo_words)


def awkward(count: int, seed: int = 0) -> list[str]:
    """Generate short, possibly empty texts from edge-case fragments."""
    rng = Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def make_edge_case_rows(long_word_count: int = 300_000) -> list[tuple]:
    """Build rows with null and duplicate IDs, a duplicate row, and null, empty, blank and long texts."""
    rng = Random(1)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 40)
    long_text = generate_text(rng, long_word_count)
    texts = [
        None,
        "",
        " \n",
        "12 ?!",
        text_a,
        text_a,
        text_b,
        text_b,
        long_text,
        "a" * (long_word_count // 10),
    ]
    return list(zip([1, 2, 3, 4, 5, 5, 5, None, 6, 7], texts, strict=True))


def documents(spark, rows, colliding_columns: str = "") -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus a string column per colliding name."""
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return docs_df.select(
        "*", *(lit("theirs").alias(name) for name in colliding_columns.split())
    )


def make_documents_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)))


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the word n-grams of a text; 1 to ``width`` words yield a single shingle."""
    tokens = words(text)
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }
