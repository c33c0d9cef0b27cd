"""Test the corpus pipeline on synthetic documents with injected bad records."""

from __future__ import annotations

import re
from importlib.resources import files
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyard.llm.vocabulary import tokenizer_path
from tallyard.session import create_local_df
from tallyard.sources.scratch import stage
from tests.llm.texts import SYLLABLES, generate_text
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_TEXT = generate_text(Random(99), 30)


@pytest.fixture
def folder(spark, tmp_path, tokenizer_dir):
    items_df = create_local_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    items_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_its_target_rows(spark, folder):
    rng = Random(0)
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    clean_rows += [
        (None, generate_text(rng, 80), None),
        (60, generate_text(rng, 100_000), "en"),
    ]
    bad_rows_by_stage = [
        [
            (100, None, "en"),
            (101, "", "de"),
            (102, "1 2 3", None),
            (103, "кто там " * 30, None),
        ],
        [
            clean_rows[0],
            (200, clean_rows[1][1], "de"),
            (201, f"{clean_rows[3][1].upper()} the end", "en"),
        ],
        [(300, f"{generate_text(rng, 100)} {BENCHMARK_TEXT}", "en")],
    ]
    colliding_columns = dict.fromkeys(
        ["score", "rejected", "key", "n_hit", "token_ids"], lit("theirs")
    )
    docs_df = create_local_df(
        spark, clean_rows + sum(bad_rows_by_stage, []), DOCUMENT_SCHEMA
    ).withColumns(colliding_columns)
    for stage_number, (_, transform) in enumerate(
        corpus_pipeline.PIPELINE_STAGES[:-1], 1
    ):
        input_dtypes = docs_df.dtypes
        docs_df = stage(transform(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(
            docs_df,
            [
                (*row, *["theirs"] * 5)
                for row in sum(bad_rows_by_stage[stage_number:], clean_rows)
            ],
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(corpus_pipeline.VOCABULARY))
    expected = [
        (n, np.array(tokenizer.encode(t).ids, "<u2").tobytes(), True)
        for n, t, _ in clean_rows
    ]
    encoded_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, folder)
    assert_same_rows(encoded_df.select("doc_id", "token_ids", "round_trip"), expected)


def test_handles_empty_corpus(spark, folder):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_readme_example_runs(spark, sample_root, tmp_path, tokenizer_dir):
    namespace = {
        "spark": spark,
        "data_dir": f"{sample_root}/sf0.001",
        "out": str(tmp_path),
    }
    readme = (files("tallyard.llm") / "README.md").read_text(encoding="utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert_same_rows(
        namespace["tokens"].select("doc_id"), namespace["docs"].select("doc_id")
    )
