"""Test the pair-index BPE implementation against the tokenizers library."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyard.llm import bpe
from tallyard.llm.vocabulary import read_vocabulary, tokenizer_path
from tallyard.session import create_local_df
from tests.llm.texts import awkward, documents, make_documents_df, make_edge_case_rows
from tests.support import get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return tokenizer_path("byte_bpe_50k.json", tokenizer_dir)


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_encode_matches_tokenizers_library(spark, path, vocabulary, library):
    rng = Random(0)
    code_points = [*range(0x20, 0xD800), *range(0x10000, 0x32000)]
    texts = awkward(2_000) + [
        "".join(map(chr, rng.choices(code_points, k=30))) for _ in range(100)
    ]
    texts += [library.decode(rng.choices(range(50_000), k=50)) for _ in range(200)]
    texts += [symbol * length for symbol in "-.0 \na" for length in range(70)]
    expected = [(e.ids,) for e in library.encode_batch(texts, add_special_tokens=False)]
    docs_df = make_documents_df(spark, texts)
    assert collect_rows(bpe.encode(docs_df, vocabulary), "token_ids") == expected
    assert collect_rows(bpe.encode_with_library(docs_df, path), "token_ids") == expected


def test_decode_matches_tokenizers_library_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = Random(0)
    id_lists = [
        rng.choices([*range(400), 50_256, 60_000], k=size) for size in range(200)
    ]
    tokens_df = create_local_df(
        spark, zip([*id_lists, None, [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert collect_rows(bpe.decode(tokens_df, vocabulary), "decoded") == list(
        zip(expected)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary, library):
    docs_df = documents(spark, make_edge_case_rows(), "token_ids decoded N_TOKENS")
    round_trip_df = bpe.encode_and_decode(docs_df, vocabulary, packed="<u2")
    for row, (doc_id, text) in zip(
        round_trip_df.collect(), make_edge_case_rows(), strict=True
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, row.n_tokens, row.decoded) == (doc_id, len(ids), text or "")
        assert np.frombuffer(row.token_ids, "<u2").tolist() == ids
    assert (
        get_physical_plan(round_trip_df.where("n_tokens > 0")).count("ArrowEvalPython")
        == 1
    )
    assert bpe.encode(docs_df.limit(0), vocabulary).isEmpty()
    assert collect_rows(bpe.encode(docs_df.limit(2), vocabulary), "token_ids") == [
        ([],),
        ([],),
    ]


def test_replaces_invalid_utf8(spark, vocabulary):
    # Deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr("CAST(X'61FF62' AS string) AS text")
    assert bpe.encode_and_decode(docs_df, vocabulary).first().decoded == "a\ufffdb"


def test_rejects_unsupported_dtype_and_vocabularies(
    spark, tmp_path, tokenizer_dir, path, vocabulary
):
    docs_df = make_documents_df(spark, ["a"])
    with pytest.raises(ValueError, match="do not fit"):
        bpe.encode(docs_df, vocabulary, packed="<i2")
    with pytest.raises(ValueError, match="keeps case"):
        bpe.encode(
            docs_df, read_vocabulary(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
        )

    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="after those that make its halves"):
        read_vocabulary(str(tmp_path / "reversed.json"))
