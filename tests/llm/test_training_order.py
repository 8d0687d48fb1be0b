"""Tests for token shards: the shuffle permutation, lossless round trips and resumable reads."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapledger.errors import AlreadyFinished
from tapledger.llm.feistel import FeistelPermutation
from tapledger.llm.token_store import (
    Manifest,
    read_sequences,
    shard_name,
    stream_sequences,
)
from tapledger.llm.tokenizer import tokenizer_file
from tapledger.llm.training_order import SequenceLayout, write_training_order
from tapledger.llm.workers import AtomicFileWriter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EOS_TOKEN_ID = 50256
LAYOUT = SequenceLayout(sequence_length=100, min_shards=4, waves=2)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "not the end: <|endoftext|> 😀\n\n"),
    *((number, generate_text(number, number)) for number in range(40)),
]


def write(docs_df, path):
    return write_training_order(
        docs_df, str(path), tokenizer_file("byte_bpe_50k.json"), "test key", LAYOUT
    ).collect()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "a folder"
    return output_dir, write(
        with_conflicting_columns(documents(spark, ROWS)), output_dir
    )


@pytest.fixture(scope="module")
def expected_ids():
    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    return [
        [*reference.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in ROWS
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 63, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "a")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.inverse(slots).tolist()


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    size, indices = 10**15, np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(size, key).forward(indices) for key in "ab")
    assert all(
        abs(np.corrcoef(slots_a[1:], other)[0, 1]) < 0.05
        for other in (indices[1:], slots_a[:-1], slots_b[1:])
    )
    assert 0.48 < slots_a.mean() / size < 0.52
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward([5])


def test_unshuffling_sequences_restores_document_order(stored, expected_ids):
    manifest = Manifest.read(str(stored[0]))
    sequences = np.array(list(stream_sequences(str(stored[0]))))
    slots = FeistelPermutation(manifest.n_sequences, manifest.shuffle_key).forward(
        np.arange(len(sequences))
    )
    token_stream = [id_ for ids in expected_ids for id_ in ids]
    assert manifest.n_tokens == len(token_stream) and manifest.n_shards >= 4
    assert sequences[slots].ravel().tolist() == token_stream + [EOS_TOKEN_ID] * (
        -len(token_stream) % 100
    )


def test_index_byte_offsets_locate_document_tokens(stored, expected_ids):
    output_dir, index_rows = stored
    shards = {path.name: path.read_bytes() for path in output_dir.glob("*.bin")}
    actual = []
    for span in sorted(index_rows, key=lambda span: (span.sequence, span.position)):
        content = shards[shard_name(span.shard)][
            span.byte_offset : span.byte_offset + 2 * span.n_tokens
        ]
        if span.first_token == 0:
            actual.append((span.doc_id, []))
        assert span.first_token == len(actual[-1][1])
        actual[-1][1].extend(np.frombuffer(content, "<u2").tolist())
        assert span.crc32 == zlib.crc32(content) or len(actual) == len(ROWS)
    assert actual == [(doc_id, ids) for (doc_id, _), ids in zip(ROWS, expected_ids)]


def test_reads_resume_from_any_slot(spark, stored):
    output_dir = str(stored[0])
    sequences = [sequence.tolist() for sequence in stream_sequences(output_dir)]
    per_shard = Manifest.read(output_dir).sequences_per_shard
    for slot in (1, per_shard, per_shard + 7, len(sequences)):
        assert [
            sequence.tolist() for sequence in stream_sequences(output_dir, slot)
        ] == sequences[slot:]
    assert (
        collect_sorted_tuples(read_sequences(spark, output_dir, per_shard + 7))
        == list(enumerate(sequences))[per_shard + 7 :]
    )


def test_atomic_writer_cleans_up_on_failure_and_is_idempotent(tmp_path):
    with pytest.raises(OSError, match="lost"), AtomicFileWriter(
        str(tmp_path)
    ) as failing_writer:
        failing_writer.write(b"half")
        raise OSError("lost")
    with AtomicFileWriter(str(tmp_path)) as first, AtomicFileWriter(
        str(tmp_path)
    ) as second:
        for writer in (first, second):
            writer.write(b"whole")
            writer.publish("shard")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "shard": b"whole"
    }


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    original_conf = spark.conf.getAll
    assert (
        write(documents(spark, []), tmp_path)
        == []
        == list(stream_sequences(str(tmp_path)))
    )
    assert spark.conf.getAll == original_conf
    with pytest.raises(AlreadyFinished):
        write(documents(spark, []), tmp_path)
