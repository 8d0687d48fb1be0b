"""Test the pipeline end to end on a corpus with one injected test case per stage."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapledger.llm.queries import TRAINING_TOKENIZER
from tapledger.llm.token_store import stream_sequences
from tapledger.llm.tokenizer import tokenizer_file
from tapledger.operators.scaling import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, session_settings

BENCHMARK_QUESTION = generate_text(20, "question")
CLEAN_DOCS = [
    (doc_id, generate_text(100, doc_id), "xx", "web" if doc_id < 50 else "books")
    for doc_id in range(60)
]
INJECTED_DOCS = [
    (
        100,
        "Home | Shop | Cart | " * 3
        + "\n"
        + generate_text(25, "junk").replace(" ", "$$$ "),
        "xx",
        "web",
    ),
    (101, f"All rights reserved.\n{generate_text(100, 1)}", "xx", "web"),
    (102, f"{generate_text(100, 2)} Indeed.", "xx", "web"),
    (103, f"{generate_text(50, 'leak')} {BENCHMARK_QUESTION.upper()}", "xx", "web"),
    (104, f"Sign in\n{generate_text(100, 'menu')}", "xx", "web"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    pq.write_table(
        create_arrow_table("item_id long, text string", [(1, BENCHMARK_QUESTION)]),
        tmp_dir / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_dir / "documents.parquet"
    )
    return tmp_dir


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the pipeline and collect the output rows of each stage."""
    docs = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS)
    )
    stage_outputs = []
    with session_settings(
        spark, {corpus_pipeline.OUTPUT_SETTING: str(data_dir / "shards")}
    ):
        for _, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, str(data_dir)))
            stage_outputs.append(docs.collect())
    return stage_outputs


def test_each_filter_removes_only_expected_documents(results):
    ids_by_stage = [
        Counter(row[0] for row in rows)
        for rows in (CLEAN_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS, *results[:3])
    ]
    removed_ids = [
        set(before - after) for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{100, 9001, 9002, 9003, None}, {101, 102, 9005}, {103}]


def test_preserves_columns_and_removes_low_quality_lines(results):
    for rows in results[:-1]:
        assert rows[0].__fields__ == results[0][0].__fields__
        assert_extra_columns_preserved(rows[0])
    expected_text = generate_text(100, "menu")
    assert [(row.text, row.n_chars) for row in results[2] if row.doc_id == 104] == [
        (expected_text, len(expected_text))
    ]


def test_smallest_source_is_upsampled_most(results):
    sample_counts = Counter(row.doc_id for row in results[3])
    assert sample_counts[55] == 4 > sample_counts[5] >= 1


def test_decoded_shards_match_mixture(results, data_dir):
    sequences = np.array(list(stream_sequences(str(data_dir / "shards"))))
    slots = [
        slot
        for _, slot in sorted(
            {(segment.sequence, segment.slot) for segment in results[4]}
        )
    ]
    token_ids = sequences[slots].ravel()[
        : sum(segment.n_tokens for segment in results[4])
    ]
    decoded = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER)).decode(
        token_ids.tolist(), skip_special_tokens=False
    )
    assert Counter(decoded.split("<|endoftext|>")[:-1]) == Counter(
        row.text for row in results[3]
    )


def test_all_stages_handle_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, str(data_dir)).collect() == []
