"""Tests that token IDs and counts match the reference `tokenizers` library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tapledger.errors import BadArgument
from tapledger.llm.merges import MergeTable
from tapledger.llm.token_counts import count_tokens
from tapledger.llm.tokenizer import (
    Vocabulary,
    find_single_token_entries,
    tokenizer_file,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "The",
        "aaaaaaa",
        "'s",
        "'LL",
        "12",
        ".",
        "!!",
        "<",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        " ",
        "　",
        "\x1c",
        "\x00",
        "​",
    ),
    *(
        "İ",
        "ΟΔΟΣ",
        "ß",
        "ẞ",
        "é",
        "́",
        "Å",
        "ǅ",
        "ﬁ",
        "한",
        "하",
        "ᆫ",
        "日本",
        "😀",
        "x" * 60,
    ),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoder_and_library(request):
    path = tokenizer_file(request.param)
    return Vocabulary.load(path).encoder, Tokenizer.from_file(path)


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=4, max_size=8))
def test_ids_and_counts_match_reference_tokenizer(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    batch = pa.array(["not part of the batch ", *texts], pa.large_string())[1:]
    assert encoder.encode(batch).values.tolist() == [
        id_ for ids in expected for id_ in ids
    ]
    assert encoder.count(batch).tolist() == [len(ids) for ids in expected]


def test_single_token_entries_exclude_tokens_unreachable_by_merges():
    vocab = {token: id_ for id_, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])}
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_entries(tokenizer).keys() == vocab.keys() - {"abc"}


def test_single_token_words_skip_bpe_merges(encoder_and_library, monkeypatch):
    batch_sizes, apply = [], MergeTable.apply
    monkeypatch.setattr(
        MergeTable,
        "apply",
        lambda table, words: batch_sizes.append(len(words)) or apply(table, words),
    )
    encoder_and_library[0].count(
        pa.array(["The house of kalomizebri and the kalomizebri"], pa.large_string())
    )
    assert batch_sizes == [1]


def test_rejects_tokenizers_incompatible_with_fast_path(tmp_path):
    with pytest.raises(BadArgument, match="plain BPE"):
        Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    vocab = {
        token: id_
        for id_, token in enumerate([*pre_tokenizers.ByteLevel.alphabet(), "aĠ"])
    }
    cross_word_tokenizer = Tokenizer(models.BPE(vocab, [("a", "Ġ")]))
    cross_word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    (tmp_path / "across.json").write_text(
        json.dumps(json.loads(cross_word_tokenizer.to_str()))
    )
    with pytest.raises(BadArgument, match="neighbouring words"):
        Vocabulary.load(str(tmp_path / "across.json"))


def test_count_tokens_counts_every_row_without_truncation(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a<|endoftext|>b"), (2, "z" * 100_000)]
    reference = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(WORD_BPE)
    ).collect()
    expected = [
        (doc_id, len(reference.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert [(row.doc_id, row.n_tokens) for row in actual] == expected
    assert_extra_columns_preserved(actual[0], "n_tokens")


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), tokenizer_file(WORD_BPE)).collect() == []
